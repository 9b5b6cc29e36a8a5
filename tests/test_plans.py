"""Physical plans: filters reach the scan, decoding happens once per row,
ingestion adds no shuffle beyond spreading a single-split input."""

from __future__ import annotations

from tributary.plans import logs, metrics
from tributary.sources import tables
from tributary.sources.registry import load_registry
from tributary.streaming import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(metrics.page_views(spark, sf001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,click)]" in text
    assert "ReadSchema: struct<action:string,page:string>" in text
    # partial aggregation before the exchange
    assert text.count("HashAggregate") == 2


def test_ingestion_decodes_once_without_shuffle(spark, sf001):
    registry = load_registry(tables.schema_versions(spark, sf001))
    clicks = jobs.click_events(tables.click_log(spark, sf001), registry, on_error="mark")
    text = plan_text(clicks)
    assert text.count("MapInArrow") == 1
    assert "Exchange" not in text
    assert "ReadSchema: struct<value:binary>" in text


def test_start_positions_are_pushed_to_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        for job in (logs.replay_from_time, logs.resume_from_commits):
            text = plan_text(job(spark, sf001))
            assert "GreaterThanOrEqual(offset" in text and "Join" not in text
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
