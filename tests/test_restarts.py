"""Text patterns, tied orders, restarts and stale writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tributary.functions.timefn import parse_epoch_millis_text
from tributary.operators.analytics import page_path
from tributary.operators.behaviour import sessionize_users
from tributary.session import work_dir
from tributary.sources import tables
from tributary.sources.lake import SnapshotTable
from tributary.sources.registry import load_registry
from tributary.streaming import runner
from tributary.streaming.log import append_events


def test_text_patterns_end_at_the_end_of_the_text(spark):
    row = spark.createDataFrame([("123\n", "/a/\n")], "t string, page string").select(
        parse_epoch_millis_text("t").alias("t"), page_path(F.col("page")).alias("page")).first()
    assert (row.t, row.page) == (None, "/a/\n")


def test_sessions_with_ties_pauses_and_nulls(spark):
    gap = 1800
    times = {"u": [0, 0, gap, gap, 2 * gap + 1, 2 * gap + 1, 3 * gap], None: [gap - 1, gap + 5, 9 * gap], "n": [None, None, 7]}
    rows = [(user, t, "click", f"p{t}") for user, at in times.items() for t in at]
    events = spark.createDataFrame(rows, "user string, s long, action string, page string").withColumn("event_time", F.timestamp_seconds("s"))
    got = {(r.user, r.a, r.b, r.events, r.clicks, r.pages) for r in sessionize_users(events).withColumns(
        {"a": F.unix_seconds("session_start"), "b": F.unix_seconds("session_end")}).collect()}
    assert got == {("u", 0, gap, 4, 4, 2), ("u", 2 * gap + 1, 3 * gap, 3, 3, 2), (None, gap - 1, gap + 5, 2, 2, 2),
                   (None, 9 * gap, 9 * gap, 1, 1, 1), ("n", None, None, 2, 2, 1), ("n", 7, 7, 1, 1, 1)}


def test_restart_after_data_was_written_but_not_committed(spark):
    base = work_dir(spark, "restart-test")
    source, sink, progress = (f"{base}/{name}" for name in ("source", "sink", "progress"))
    spark.range(10).coalesce(1).write.parquet(source)

    def run():
        stream = spark.readStream.schema("id long").parquet(source)
        runner.finish(runner.append_to_path(stream, sink, progress, mode=runner.CATCH_UP))

    run()
    for name in ("0", ".0.crc"):
        os.remove(f"{progress}/commits/{name}")
    run()
    assert sorted(r.id for r in spark.read.parquet(sink).collect()) == list(range(10))
    with pytest.raises(RuntimeError):
        runner.append_to_path(spark.readStream.schema("id long").parquet(source), sink, f"{base}/other")


def test_a_stale_writer_is_refused(spark):
    base = work_dir(spark, "stale-test")
    one, other = (SnapshotTable(spark, base, spark.range(1).schema) for _ in range(2))
    one.commit(spark.range(1))
    other.read()
    one.read()
    one.commit(spark.range(2))
    with pytest.raises(RuntimeError):
        other.commit(spark.range(3))
    assert one.read().count() == 2


def test_publishing_twice_repeats_no_offset(spark, sf0001):
    registry = load_registry(tables.schema_versions(spark, sf0001))
    events = tables.click_history(spark, sf0001)
    log = work_dir(spark, "publish-test")
    append_events(events, registry, log)
    first = spark.read.parquet(log).groupBy("partition").agg(F.max("offset").alias("end")).collect()
    append_events(events, registry, log)
    rows = spark.read.parquet(log)
    assert rows.count() == 2 * events.count() == rows.select("partition", "offset").distinct().count()
    for r in first:
        assert rows.where((F.col("partition") == r["partition"]) & (F.col("offset") > r["end"])).count() > 0
