"""Ordered per-user steps that survive a user holding a large share of rows.

``lag`` over ``Window.partitionBy("user")`` sorts all of a user's rows in one
task, and a crawler can hold a third of the table. These helpers split each
user's sequence into time buckets (an hour by default): the window runs per
``(user, bucket)``, and the first row of each bucket gets its predecessor from
a per-bucket summary (the bucket's last row), which is one row per bucket and
is ordered per user cheaply. An hour in which a user has very many rows is cut
into shorter buckets, more of them the more rows it has. The order columns must start with the time
column the buckets are cut from, so bucket order agrees with row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import MICROS_PER_HOUR, floor_micros
from tributary.session import broadcast_if_small

BUCKET = "_bucket"
BUCKET_ROWS = 100_000
"""About the most rows of one key in a bucket; only rows of one instant can't be cut further."""


def _order_exprs(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def in_buckets(df: DataFrame, key: str, time_col: str, bucket_micros: int, most: int | None = None) -> DataFrame:
    """Add the start of each row's time bucket; ``df`` is read once more, to count rows by key and bucket."""
    most = most or BUCKET_ROWS
    start = floor_micros(time_col, bucket_micros)
    counts = df.groupBy(F.col(key).alias("_of"), start.alias("_from")).agg(F.count("*").alias("_n")).where(F.col("_n") > most)
    crowded = broadcast_if_small(counts.select("_of", "_from", F.ceil(F.lit(bucket_micros) * most / F.col("_n")).alias("_width")))
    rows = df.withColumn(BUCKET, start)
    rows = rows.join(crowded, rows[key].eqNullSafe(crowded["_of"]) & (rows[BUCKET] == crowded["_from"]), "left")
    past = F.unix_micros(time_col) - F.unix_micros(BUCKET)
    shorter = F.timestamp_micros(F.unix_micros(time_col) - F.pmod(past, F.col("_width")))
    return rows.withColumn(BUCKET, F.when(F.col("_width").isNull(), F.col(BUCKET)).otherwise(shorter)).drop("_of", "_from", "_width")


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str],
                  bucket_micros: int = MICROS_PER_HOUR, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous
    row of the same ``key`` in ``order`` (NULLs first), NULL on a key's
    first row. ``order[0]`` must be a timestamp column."""
    time_col = order[0]
    b = in_buckets(df, key, time_col, bucket_micros)
    w = Window.partitionBy(key, BUCKET).orderBy(*_order_exprs(order))
    within = b.withColumn("_first", F.row_number().over(w) == 1)
    for c in carry:
        within = within.withColumn(f"_in_{c}", F.lag(c).over(w))
    # Last row of each bucket; struct ordering puts NULL fields first, the
    # same as the window's ``asc_nulls_first``.
    fields = list(dict.fromkeys(order + carry))
    last = (b.groupBy(key, BUCKET)
            .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_last")))
    per_key = Window.partitionBy(key).orderBy(BUCKET)
    prev_last = last.select(key, BUCKET, F.lag("_last").over(per_key).alias("_prev_last"))
    joined = within.join(prev_last, [key, BUCKET], "left")
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col(f"_prev_last.{c}"))
                             .otherwise(F.col(f"_in_{c}")))
    drop = ["_first", "_prev_last"] + [f"_in_{c}" for c in carry]
    return out.drop(*drop)
