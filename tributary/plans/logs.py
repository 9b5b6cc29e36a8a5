"""Named jobs over the message log and consumer commits.

Each job takes ``(spark, root)`` and reads its tables from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import logops, ranking
from tributary.session import work_dir
from tributary.sources import tables
from tributary.sources.registry import load_registry
from tributary.streaming.log import append_events

# Default instant for re-reading the log.
REPLAY_FROM = "2026-03-10 00:00:00+00:00"


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return logops.offset_gap_check(tables.click_log(spark, root))


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return logops.partition_skew_report(tables.click_log(spark, root))


def throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return logops.throughput_per_minute(tables.click_log(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return logops.consumer_lag(tables.consumer_commits(spark, root), tables.click_log(spark, root))


def offset_rewinds(spark: SparkSession, root: str) -> DataFrame:
    return logops.offset_rewinds(tables.consumer_commits(spark, root))


def resume_from_commits(spark: SparkSession, root: str, group: str = "clicks-ingest") -> DataFrame:
    return logops.resume_from_commits(tables.click_log(spark, root), tables.consumer_commits(spark, root),
                                      group)


def replay_from_time(spark: SparkSession, root: str, start: str = REPLAY_FROM) -> DataFrame:
    return logops.replay_from_time(tables.click_log(spark, root), start)


def compact_by_key(spark: SparkSession, root: str) -> DataFrame:
    return logops.compact_by_key(tables.click_log(spark, root))


def partition_by_key(spark: SparkSession, root: str, partitions: int = 3) -> DataFrame:
    return ranking.partition_by_key(tables.click_history(spark, root), partitions)


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish the events table to a new log and read the log back."""
    registry = load_registry(tables.schema_versions(spark, root))
    log = f"{work_dir(spark, 'publish_events')}/log"
    append_events(tables.click_history(spark, root), registry, log)
    return spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(log).drop("timestampType")
