"""Session settings and the shared work folder.

The library never creates its own session for a caller's job; ``build_session``
is a convenience for command-line runs and tests. Jobs that must cut lineage or
keep streaming state write under the folder the cluster names in
``spark.checkpoint.dir`` (see ``work_dir``).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in this library expects. AQE re-plans joins and coalesces
# small shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stopGracefullyOnShutdown": "true",
    # Streaming state that never expires (running counts, newest event per key) stays on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tributary",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor and the driver can
    reach (HDFS, S3, ...). It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts "
            "need a shared folder for their state")
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tributary/{job}/run-{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the stages that made it, so losing an
    executor later costs a read, not a recomputation. Its size is also known
    when a join with it is planned, so a small one is broadcast before the
    other side is shuffled.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written._written_to = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from :func:`saved` that nothing will read again.

    Only such tables, made in this session, can be given.
    """
    for df in tables:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(df._written_to)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


# A table beyond this many bytes is not broadcast; the join then falls back to
# a shuffle join, which AQE may still convert or split.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows, as text, take at most ``max_bytes``.

    The frame is persisted first, so measuring it does not compute it twice.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    if size <= max_bytes:
        return F.broadcast(df)
    return df


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured root.

    ``DataFrame.checkpoint()`` uses the context setting, which is not always
    filled from the conf when the session already existed.
    """
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per Spark context.

    Decoders and sketches run Python code inside tasks. When the package is
    not installed on the executors (``--py-files`` or an environment image),
    this zips it and adds it with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tributary_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tributary-pyfiles-"), "tributary.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    sc._tributary_shipped = True
