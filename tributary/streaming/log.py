"""The message log as a stream.

On a cluster with the Kafka connector the log is a topic; everywhere else it
is a folder of Parquet files with the Kafka source's columns, appended to by
publishers. Both give the same streaming DataFrame of envelope rows, so the
jobs downstream do not care which one they read. (The Kafka branch needs the
connector on the classpath and cannot run in a container without it.)

``startingOffsets=latest`` applies to a query's first start only; after that
the checkpoint decides. For the file-backed log the same rule is kept by
recording, at first start, the newest offset of every partition next to the
checkpoint and filtering the stream to later offsets, on every restart.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.logops import from_positions, log_end_offsets
from tributary.operators.publish import event_messages, numbered_messages
from tributary.sources import lake
from tributary.sources.registry import Registry
from tributary.sources.tables import ENVELOPE_SCHEMA

START_OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_after", T.LongType()),
])


def read_log_stream(spark: SparkSession, path: str, *, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the envelope rows of a file-backed log folder, oldest files first."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic (requires the Spark Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def start_offsets(spark: SparkSession, path: str, record_at: str, glob: str | None = None) -> DataFrame:
    """The offsets a ``latest`` stream starts after, fixed at its first start.

    At first start the newest offset per topic partition currently in the log
    is recorded in the file ``record_at``; later calls read that record back
    and never look at the log's current end again. The file appears whole or
    not at all, so a start that dies before is simply the first one again. A
    partition with no messages at first start has no row, so it is read from
    its earliest offset.
    """
    if not lake.path_exists(spark, record_at):
        current = []
        if lake.list_names(spark, path):
            reader = spark.read.schema(ENVELOPE_SCHEMA)
            if glob:
                reader = reader.option("pathGlobFilter", glob)
            # One row for each topic partition, as a consumer group's positions are.
            current = [list(r) for r in reader.parquet(path).groupBy("topic", "partition").agg(F.max("offset")).collect()]
        lake.create_text(spark, record_at, json.dumps(current))
    return spark.createDataFrame([tuple(r) for r in json.loads(lake.read_text(spark, record_at))], START_OFFSETS_SCHEMA)


def after_start(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep stream rows past their partition's recorded start."""
    return from_positions(stream, starts.withColumn("start", F.col("start_after") + 1), others=True)


def append_events(events: DataFrame, registry: Registry, path: str, topic: str = "clickstream",
                  partitions: int = 3) -> None:
    """Publish events to the file-backed log at ``path``, after its last offset of each partition.

    One publisher at a time: two that start together would number from the same end.
    """
    spark = events.sparkSession
    ends = {}
    if lake.list_names(spark, path):
        log = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).where(F.col("topic") == topic)
        ends = {r["partition"]: r["log_end_offset"] for r in log_end_offsets(log).collect()}
    numbered_messages(event_messages(events, registry), topic, partitions, ends).write.mode("append").parquet(path)


def append_to_topic(events: DataFrame, registry: Registry, bootstrap: str, topic: str = "clickstream") -> None:
    """Publish events to a Kafka topic, which numbers and partitions them (requires the Spark Kafka connector)."""
    (event_messages(events, registry).select("key", "value", F.lit(topic).alias("topic"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save())
