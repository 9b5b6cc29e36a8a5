"""Exact positions in large groups.

``row_number`` over a group sorts the whole group in one task. Here rows go
once through a range exchange on group and order, whose split points Spark
samples, so a group of any size is spread over many tasks. Each task numbers
its own sorted rows, and the rows of a group in earlier tasks are added from
one count for each task and group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.logops import key_partition
from tributary.session import broadcast_if_small, saved

TASK_BITS = 33
"""``monotonically_increasing_id`` keeps the task above and the row below this bit."""


def sorted_runs(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` ordered by ``columns`` over many tasks, plus ``_at``: the task and the row's place in it."""
    keys = [F.col(c).asc_nulls_first() for c in columns]
    return saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_at", F.monotonically_increasing_id()), "positions")


def with_positions(df: DataFrame, group: list[str], order: list[str], out: str = "position") -> DataFrame:
    """``df`` plus ``out``: 0, 1, 2, ... within each ``group`` in ``order``, nulls first.

    Nulls of the group columns form groups too. Rows that tie in all of
    ``order`` are numbered in any order; only rows that tie stay in one task.
    ``df`` is read twice, once for the split points.
    """
    rows = sorted_runs(df, [*group, *order])
    task = F.shiftrightunsigned("_at", TASK_BITS)
    runs = rows.groupBy(*group, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = broadcast_if_small(runs.select(
        *[F.col(c).alias(f"_group{i}") for i, c in enumerate(group)], "_task",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    same = reduce(and_, [rows[c].eqNullSafe(starts[f"_group{i}"]) for i, c in enumerate(group)], task == starts["_task"])
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out))


def partition_by_key(events: DataFrame, partitions: int = 3, key_col: str = "user") -> DataFrame:
    """Rows spread over ``partitions`` by the CRC-32 of the key, numbered
    within each partition by ``ingested_at``, ``event_id``, ``event_time``."""
    parted = events.select(key_partition(F.encode(F.col(key_col), "UTF-8"), partitions).alias("partition"),
                           "event_id", "user", "ingested_at", "event_time")
    numbered = with_positions(parted, ["partition"], ["ingested_at", "event_id", "event_time"])
    return numbered.select("partition", "position", "event_id", "user", "ingested_at")
