"""Named batch jobs over the events table under a root folder.

Each job takes ``(spark, root)``, reads ``click_history`` from ``root`` and
returns the result DataFrame without running it; the caller decides whether
to collect, write or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import analytics
from tributary.sources import tables


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Click events per page."""
    return analytics.page_views(tables.click_history(spark, root))


def clicks_per_user(spark: SparkSession, root: str) -> DataFrame:
    return analytics.clicks_per_user(tables.click_history(spark, root))


def actions_per_company(spark: SparkSession, root: str) -> DataFrame:
    return analytics.actions_per_company(tables.click_history(spark, root))


def hourly_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_action_counts(tables.click_history(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_active_users(tables.click_history(spark, root))


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_pages_daily(tables.click_history(spark, root))


def click_share_by_company(spark: SparkSession, root: str) -> DataFrame:
    return analytics.click_share_by_company(tables.click_history(spark, root))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_first_last_seen(tables.click_history(spark, root))


def normalized_page_views(spark: SparkSession, root: str) -> DataFrame:
    return analytics.normalized_page_views(tables.click_history(spark, root))
