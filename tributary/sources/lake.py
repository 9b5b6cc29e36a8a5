"""Lakehouse tables on plain Parquet folders.

Three layouts cover the writes the jobs need when no table format (Iceberg,
Delta) is installed:

* **Append tables** - a folder written by a streaming file sink. Its
  ``_spark_metadata`` log lists the committed files, so batch reads by path
  never see a half-written micro-batch.
* **Snapshot tables** (``SnapshotTable``) - catalog views over complete
  folders. A commit writes a new folder, then replaces the view. Readers see
  the old rows or the new ones, never a mix. Compaction and deletions write all
  rows anew; merges and profile upserts write a batch and fold it in on reading.
* **Changelog tables** (``ChangelogTable``) - each streaming micro-batch
  writes its rows into its own ``batch_id=<n>`` partition with dynamic
  partition overwrite, so replaying a batch replaces exactly what the first
  attempt wrote. Reads resolve the changelog (latest row per key, union of
  sketches, ...). Writes cost the batch, not the table.

File operations go through Hadoop's ``FileSystem`` API so the same code runs
on HDFS, object stores and local disk. Nothing here deletes a path it was
given; a full refresh starts a new version folder instead.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ------------------------------------------------------------ file system

def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small text file under a name that must not exist yet.

    The text is written to a hidden temporary name and renamed into place, so
    readers see the whole file or none of it. Raises if ``path`` exists.
    """
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def new_folder(base: str, prefix: str) -> str:
    """A fresh, unique folder name under ``base``."""
    return f"{base.rstrip('/')}/{prefix}{uuid.uuid4().hex}"


# --------------------------------------------------------------- catalog

def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing, at ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", replace: bool = False) -> None:
    """Register ``path`` as an external catalog table ``name`` (``db.table``).

    An existing table must have exactly ``schema``'s columns and types;
    writing a stream into a Parquet table with other columns would land rows
    that read back as NULL, so a mismatch is refused here.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if spark.catalog.tableExists(name):
        existing = [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]
        wanted = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if existing != wanted:
            raise ValueError(f"table {name} has columns {existing}, expected {wanted}")
        return
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} LOCATION '{path}'")


# ------------------------------------------------------- snapshot tables

class SnapshotTable:
    """A catalog view over complete folders, which every commit replaces in one step.

    ``commit`` writes the whole table anew. ``merge`` writes only the rows that
    are new and leaves the older folders as they are; the view then folds the
    rows of all folders, so that work and storage follow the change, not the
    table. What a commit says about itself, such as the batches merged so far,
    is a property of the view. A writer is refused if the table has moved since
    it read it; writers that may switch at the very same moment need a table
    format with ``MERGE INTO``.
    """

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, name: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.name = name or f"snapshot_{hashlib.sha256(self.base.encode()).hexdigest()[:24]}"
        self._based_on: int | None = None

    def current(self) -> tuple[int, dict] | None:
        """The version number and details of the last commit; ``data`` is the folder that it wrote."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        entry = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where("key = 'snapshot'").first()
        meta = json.loads(bytes.fromhex(entry["value"]))
        return meta["version"], meta

    def read(self) -> DataFrame:
        head = self.current()
        self._based_on = -1 if head is None else head[0]
        if head is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*head[1]["folders"])
        fold = head[1]["fold"]
        return self.spark.sql(fold, rows=rows).select(*self.schema.names) if fold else rows

    def _check_unmoved(self) -> int:
        head = self.current()
        last = -1 if head is None else head[0]
        if self._based_on not in (None, last):
            raise RuntimeError(f"{self.name} has version {last}, but this change is based on {self._based_on}")
        return last

    def commit(self, df: DataFrame, meta: dict | None = None, files: int | None = None) -> int:
        """Write ``df`` as the next version and switch to it. Returns its number."""
        return self._switch(df, meta, files, [], None)

    def merge(self, df: DataFrame, fold: str, meta: dict | None = None) -> int:
        """Add the rows of ``df``; ``fold`` is SQL that gives the table's rows from all rows written, called ``{rows}``.

        It must give the same for rows folded before as for all at once.
        """
        head = self.current()
        self._based_on = -1 if head is None else head[0]
        return self._switch(df, meta, None, head[1]["folders"] if head else [], fold)

    def _switch(self, df: DataFrame, meta: dict | None, files: int | None, older: list[str], fold: str | None) -> int:
        last = self._check_unmoved()
        folder = new_folder(self.base, "data-")
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if files is not None:
            out = out.repartition(files)
        out.write.parquet(folder)
        folders = [*older, folder]
        details = {**(meta or {}), "version": last + 1, "data": folder, "folders": folders, "fold": fold}
        if self._check_unmoved() != last:
            raise RuntimeError(f"{self.name} was changed by another writer")
        names = ", ".join(f"`{n}`" for n in self.schema.names)
        rows = " UNION ALL ".join(f"SELECT {names} FROM parquet.`{f}`" for f in folders)
        # The details are in hexadecimal digits, which need no quoting in SQL.
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('snapshot' = '{json.dumps(details).encode().hex()}') "
                       f"AS {fold.replace('{rows}', f'({rows})') if fold else rows}")
        self._based_on = last + 1
        return last + 1


# ------------------------------------------------------ changelog tables

class ChangelogTable:
    """Rows appended per micro-batch into ``batch_id`` partitions.

    ``write_batch`` replaces only its own batch's partition, so a replayed
    micro-batch overwrites its first attempt instead of adding to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(self.path))

    def read(self, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def latest_per_key(self, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Each key's row from its newest batch."""
        rows = self.read(schema)
        values = [f.name for f in schema.fields if f.name not in keys]
        newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values]))
        return (rows.groupBy(*keys).agg(newest.alias("_r"))
                .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]))
