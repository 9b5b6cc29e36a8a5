"""Starting and finishing streaming queries safely.

Exactly-once delivery comes from three things together: a replayable source
(Kafka offsets or the file source's log), a checkpoint that records each
micro-batch's input before it runs, and a sink that commits each batch id at
most once (the file sink's ``_spark_metadata`` log, or an idempotent
``foreachBatch``). The guards here refuse the combinations that would
silently lose rows with a Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tributary.sources import lake

CONTINUOUS = "continuous"
CATCH_UP = "catch_up"

# Commit cadence of continuously running ingestion.
DEFAULT_INTERVAL = "10 seconds"


def check_sink_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on a sink that already holds committed batches.

    A checkpoint that has planned a batch but not committed it is not fresh:
    that is a query stopped after it wrote its data, and it may go on.

    The file sink would treat the new query's early batch ids as already
    committed and skip their rows without an error.
    """
    sink_log = lake.list_names(spark, f"{sink_path}/_spark_metadata")
    planned = lake.list_names(spark, f"{checkpoint}/offsets")
    if sink_log and not planned:
        raise RuntimeError(
            f"{sink_path} already has committed micro-batches but {checkpoint} has no progress; "
            "use the checkpoint that wrote the table, or recreate table and checkpoint together")


def _trigger(writer, mode: str, interval: str):
    if mode == CATCH_UP:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def append_to_path(df: DataFrame, path: str, checkpoint: str, *, mode: str = CONTINUOUS,
                   interval: str = DEFAULT_INTERVAL, partition_by: list[str] | None = None,
                   fmt: str = "parquet", query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a folder with the file sink, exactly once per batch."""
    check_sink_checkpoint(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, mode, interval).start()


def append_to_table(df: DataFrame, table: str, checkpoint: str, *, mode: str = CONTINUOUS,
                    interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Append a stream to a catalog table (Iceberg or Delta where installed)."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, mode, interval).toTable(table)


def for_each_batch(df: DataFrame, fn, checkpoint: str, *, mode: str = CONTINUOUS,
                   interval: str = DEFAULT_INTERVAL, output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` per micro-batch; ``fn`` must be idempotent
    per batch id, since a batch is replayed after a failure."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(fn))
    return _trigger(writer, mode, interval).start()


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a catch-up query to end by itself and surface its failure."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
