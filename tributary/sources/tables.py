"""Schemas and readers of the clickstream tables.

Tables live as Parquet (one folder or file per table) under a root path; on a
cluster the same names may be catalog tables. Schemas are declared, never
inferred, so a reader fails fast when a table drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message log, with the columns Spark's Kafka source produces.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Typed events landed by the decode-and-append job, with their commit time.
HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Events landed by the lenient decoder: every field as text.
TEXT_EVENTS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("event_id", "user", "action", "timestamp", "company", "page")
])

# The typed click table written by click ingestion.
CLICK_TABLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("company", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

SCHEMAS = {
    "click_log": ENVELOPE_SCHEMA,
    "click_history": HISTORY_SCHEMA,
    "click_events_text": TEXT_EVENTS_SCHEMA,
    "schema_versions": REGISTRY_SCHEMA,
    "consumer_commits": COMMITS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a ``<name>.parquet`` entry)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a table's committed rows, with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def click_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_history")


def click_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_log")


def click_events_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_events_text")


def schema_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_versions")


def consumer_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_commits")
