"""Synthetic events as a pure function of seed and row number.

Row ``i`` draws its user, action and company by hashing ``(seed, i, column)``
into an index of the column's value list, and its event id from the MD5 of
``(seed, i)`` laid out as a version-4 UUID. Nothing depends on task order or
the wall clock, so a retried task or a different split produces the same
rows. Value lists are indexed on the cluster (a sorted, checkpointed list
numbered per partition), never collected, and are broadcast into the draw
only when their checked size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import broadcast_if_small, ensure_checkpoint_dir

# Epoch milliseconds of 2026-03-01 00:00:00 UTC, the default first timestamp.
DEFAULT_T0_MILLIS = 1_772_323_200_000


def indexed_values(values: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 0..k-1 in sorted order.

    The sorted list is checkpointed so its partitioning is fixed; each row's
    index is its partition's starting count plus its position inside the
    partition, from ``monotonically_increasing_id``.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = (values.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
                .distinct().orderBy("value").checkpoint())
    tagged = distinct.select("value", F.spark_partition_id().alias("_pid"),
                             F.monotonically_increasing_id().alias("_mid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (tagged.join(F.broadcast(starts), "_pid")
            .select((F.col("_start") + local).alias("idx"), "value"))


def uuid_text(seed: int, i: F.Column) -> F.Column:
    """A version-4 UUID in text form from the MD5 of ``(seed, i)``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), i.cast("string")))
    variant = F.substring(F.lit("89ab"), 1 + F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)), 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def draw_index(seed: int, i: F.Column, column: str, size: F.Column | int) -> F.Column:
    """A uniform index in ``[0, size)`` from the hash of ``(seed, i, column)``."""
    h = F.xxhash64(F.lit(seed), i, F.lit(column))
    return F.pmod(h, F.lit(size) if isinstance(size, int) else size)


def generate_events(spark: SparkSession, n: int, lists: dict[str, DataFrame], seed: int = 42,
                    t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """``n`` events; ``lists`` maps ``user``, ``action``, ``company`` to
    indexed value lists (``idx, value``) from ``indexed_values``."""
    return numbered_events(spark.range(0, n).withColumnRenamed("id", "i"), lists, seed, t0_millis)


def numbered_events(rows: DataFrame, lists: dict[str, DataFrame], seed: int = 42,
                    t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """The events of the row numbers ``i`` in ``rows``, whatever other rows there are."""
    sized = {}
    for name, lst in lists.items():
        size = lst.count()
        if size == 0:
            raise ValueError(f"no values to draw {name} from")
        sized[name] = (broadcast_if_small(lst), size)
    out = rows.select("i", uuid_text(seed, F.col("i")).alias("event_id"),
                      (F.lit(t0_millis) + F.lit(1000) * F.col("i")).alias("timestamp"),
                      *[draw_index(seed, F.col("i"), name, size).alias(f"_{name}")
                        for name, (_, size) in sized.items()])
    for name, (lst, _) in sized.items():
        out = (out.join(lst.select(F.col("idx").alias(f"_{name}"), F.col("value").alias(name)),
                        f"_{name}", "left").drop(f"_{name}"))
    return out.select("event_id", "user", "action", "timestamp", "company")
