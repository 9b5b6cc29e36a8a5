"""Positions in groups of which one holds most rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tributary.operators import sequences
from tributary.operators.ranking import TASK_BITS, sorted_runs, with_positions
from tributary.operators.sequences import BUCKET, in_buckets, with_previous
from tributary.sources.tables import click_history


def test_positions_of_a_hot_group(spark):
    rows = (spark.range(0, 30_000, numPartitions=7)
            .select(F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 30 == 0, F.concat(F.lit("g"), F.col("id") % 70))
                    .alias("g"), (F.xxhash64("id") % 5000).alias("at"), "id"))
    numbered = with_positions(rows, ["g"], ["at"]).withColumn("task", F.spark_partition_id())
    groups = defaultdict(list)
    for r in numbered.collect():
        groups[r.g].append((r.position, r["at"]))
    assert sum(map(len, groups.values())) == 30_000 and len(groups) > 3 and None in groups
    for found in groups.values():
        found.sort()
        assert [p for p, _ in found] == list(range(len(found)))
        assert [a for _, a in found] == sorted(a for _, a in found)


def test_no_task_of_the_range_exchange_holds_a_hot_group(spark):
    rows = spark.range(40_000).select(F.lit("only").alias("g"), F.lit(1).alias("hour"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = sorted_runs(rows, ["g", "hour", "id"]).groupBy(F.shiftright("_at", TASK_BITS)).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in tasks) < 10_000


def test_positions_of_no_rows(spark):
    empty = spark.range(0).select(F.lit("g").alias("g"), "id")
    assert with_positions(empty, ["g"], ["id"]).collect() == []


def test_a_crowded_hour_is_cut_into_shorter_buckets(spark):
    n = 20_000
    rows = (spark.range(n).select(F.when(F.col("id") % 3 == 0, "crawler").otherwise(F.concat(F.lit("u"), F.col("id") % 50)).alias("user"),
                                  F.timestamp_seconds(1_772_323_200 + F.col("id") % 7200 / 2).alias("at"), "id"))
    cut = in_buckets(rows, "user", "at", 3_600_000_000, most=500)
    sizes = {(r.user, r[BUCKET]): r["count"] for r in cut.groupBy("user", BUCKET).count().collect()}
    assert sum(sizes.values()) == n and max(sizes.values()) <= 1000
    assert len({b for u, b in sizes if u == "u1"}) == 1 and len({b for u, b in sizes if u == "crawler"}) > 10


def test_previous_rows_do_not_depend_on_buckets(spark, monkeypatch, sf0001):
    events = click_history(spark, sf0001)
    order = ["event_time", "ingested_at", "event_id", "page"]
    want = with_previous(events, "user", order, ["page"]).drop(BUCKET)
    want = sorted(map(tuple, want.collect()), key=repr)
    monkeypatch.setattr(sequences, "BUCKET_ROWS", 2)
    got = with_previous(events, "user", order, ["page"]).drop(BUCKET)
    assert sorted(map(tuple, got.collect()), key=repr) == want
