"""Named jobs over the events table: quality, behaviour and estimates.

Each job takes ``(spark, root)`` and reads its tables from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.timefn import utc_day
from tributary.operators import analytics, behaviour, quality, sketches
from tributary.session import work_dir
from tributary.sources import tables


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tables.click_history(spark, root)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Every committed row of the events table, as stored."""
    return _history(spark, root)


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """The five click-table columns, in order."""
    return _history(spark, root).select("event_id", "user", "action", "event_time", "company")


def filter_action(spark: SparkSession, root: str, action: str = "click") -> DataFrame:
    return _history(spark, root).where(analytics.is_action(action))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    return quality.with_event_time_text(tables.click_events_text(spark, root))


def validate_text_events(spark: SparkSession, root: str) -> DataFrame:
    """Type the text table: rejected rows, with the first failing column,
    are written to a reject table; the valid rows are returned typed."""
    run = work_dir(spark, "validate_text_events")
    classified = quality.classify_text_events(tables.click_events_text(spark, root))
    quality.rejected_text_events(classified).write.parquet(f"{run}/rejects")
    return quality.valid_text_events(classified)


def text_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the text table that can't be typed, with the first column that fails."""
    classified = quality.classify_text_events(tables.click_events_text(spark, root))
    return quality.rejected_text_events(classified).withColumnRenamed("reject_column", "failing_column")


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(_history(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedup_events(_history(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_event_report(_history(spark, root))


def sessionize_users(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.sessionize_users(_history(spark, root))


def action_funnel(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.action_funnel(_history(spark, root))


def high_rate_users(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.high_rate_users(_history(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.cohort_retention(_history(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.page_transitions(_history(spark, root))


def next_page_model(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.next_page_model(behaviour.page_transitions(_history(spark, root)))


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.page_rank(spark, behaviour.page_transitions(_history(spark, root)))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.user_segments(_history(spark, root))


def traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.traffic_anomalies(_history(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    rows = _history(spark, root).select(utc_day("event_time").alias("day"), "user")
    return sketches.approx_distinct_per_group(rows, ["day"], "user")


def heavy_hitter_pages(spark: SparkSession, root: str) -> DataFrame:
    clicks = _history(spark, root).where(analytics.is_action("click") & F.col("page").isNotNull())
    return sketches.heavy_hitters(clicks, "page")
