"""Distinct counts, quantiles and heavy hitters, exact and approximate.

Approximate answers use mergeable sketches, so each task summarises its own
rows and only the summaries travel through the shuffle:

* distinct users: HyperLogLog (``hll_sketch_agg``; the sketches themselves can
  be stored and merged later, which the streaming job does),
* quantiles: ``percentile_approx`` (a mergeable quantile summary),
* heavy hitters: Misra-Gries summaries built per task with Arrow batches and
  merged by key.

Exact quantiles avoid sorting a whole group in one task: a coarse histogram
locates the bucket holding each target rank, then only the rows of those few
buckets are counted value by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tributary.session import broadcast_if_small, work_dir

# ----------------------------------------------------------- distinct counts

# log2 of the HyperLogLog register count: 2^14 registers give a standard
# error of about 0.8%, so estimates stay within 5% of the exact count.
HLL_LG_K = 14


def approx_distinct_per_group(df: DataFrame, group_cols: list[str], value_col: str,
                              out_col: str = "users_estimate") -> DataFrame:
    """HyperLogLog estimate of distinct ``value_col`` per group, as a double."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value_col, HLL_LG_K))
                 .cast("double").alias(out_col)))


def hll_sketches(df: DataFrame, group_cols: list[str], value_col: str,
                 out_col: str = "sketch") -> DataFrame:
    """One serialized HyperLogLog sketch per group, to be stored and merged."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.hll_sketch_agg(value_col, HLL_LG_K).alias(out_col)))


def merge_hll_sketches(df: DataFrame, group_cols: list[str], sketch_col: str = "sketch") -> DataFrame:
    """Union stored sketches per group (for incremental or streaming counts)."""
    return df.groupBy(*group_cols).agg(F.hll_union_agg(sketch_col, True).alias(sketch_col))


# --------------------------------------------------------------- quantiles

def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                     fractions: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with rank error about ``1/accuracy``
    of the group's count, plus the exact count as ``messages``."""
    probs = list(fractions.values())
    q = F.percentile_approx(value_col, probs, accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select(*group_cols, "messages",
                      *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(fractions)])


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    percents: dict[str, int], bucket_bits: int = 20,
                    count_col: str | None = None) -> DataFrame:
    """Exact lower quantiles per group: for each ``percent`` p, the least value
    L such that at least p% of the group's values are at most L.

    Two passes, neither of which gathers a group's rows in one task: counts
    per coarse bucket (``value >> bucket_bits``) give each target rank's
    bucket and its rank inside the bucket; then only rows in those buckets
    are counted per exact value. Ranks use integer arithmetic. ``count_col``
    says how many rows each row stands for.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("bigint")
    rows = df.select(*g, v.alias("_v"), (F.col(count_col) if count_col else F.lit(1)).alias("_w")).where(F.col("_v").isNotNull())
    rows = rows.withColumn("_b", F.shiftright("_v", bucket_bits))
    hist = rows.groupBy(*g, "_b").agg(F.sum("_w").alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w))
    totals = hist.groupBy(*g).agg(F.sum("_c").alias("_n"))
    targets = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("pct"))
                        for name, p in percents.items()])
    wanted = (totals.select(*g, "_n", F.explode(targets).alias("_t"))
              .select(*g, "_n", F.col("_t.name").alias("_name"),
                      # rank = ceil(pct * n / 100), at least 1
                      F.greatest(F.lit(1), F.floor((F.col("_n") * F.col("_t.pct") + 99) / 100))
                      .cast("bigint").alias("_rank")))
    located = (wanted.join(hist, g, "inner")
               .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
               .select(*g, "_name", "_b", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_local")))
    # ``located`` has one row per group and percent; it is broadcast once its
    # row count is checked.
    located = broadcast_if_small(located)
    buckets = located.select(*g, "_b").distinct()
    in_buckets = rows.join(buckets, g + ["_b"], "left_semi")
    values = in_buckets.groupBy(*g, "_b", "_v").agg(F.sum("_w").alias("_vc"))
    wv = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_vcum", F.sum("_vc").over(wv))
    picked = (values.join(located, g + ["_b"], "inner")
              .where((F.col("_vcum") - F.col("_vc") < F.col("_local")) & (F.col("_local") <= F.col("_vcum")))
              .groupBy(*g).pivot("_name", list(percents)).agg(F.first("_v")))
    return picked


# ------------------------------------------------------------ heavy hitters

def _misra_gries(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest from all and
    drop those that fall to zero. Each application lowers any count by at most
    the number of rows seen divided by ``k + 1``."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def heavy_hitters(df: DataFrame, key_col: str, support: float = 0.01,
                  reject_below: float = 0.005) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with estimated counts.

    Every task keeps a Misra-Gries summary of ``k`` counters over its rows
    (one pass, memory bounded by ``k``), with ``k`` chosen so the total
    under-count is at most ``(support - reject_below) / 2`` of all rows. The
    summaries are merged by key through one small shuffle. A key is reported
    when its merged estimate reaches ``support`` minus that bound, so every
    key at or above ``support`` is found and none below ``reject_below`` is.
    """
    slack = (support - reject_below) / 2.0
    k = int(1.0 / slack) + 1
    keys = df.select(F.col(key_col).alias("key"))
    key_type = keys.schema["key"].dataType
    key_arrow = to_arrow_type(key_type)
    out_schema = T.StructType([T.StructField("key", key_type),
                               T.StructField("count", T.LongType()),
                               T.StructField("is_total", T.BooleanType())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            col = batch.column(0)
            rows += len(col)
            vc = pc.value_counts(col)
            for value, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[value] = counts.get(value, 0) + n
            if len(counts) > 4 * k:
                counts = _misra_gries(counts, k)
        counts = _misra_gries(counts, k)
        keys_out = list(counts.keys()) + [None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys_out, type=key_arrow), pa.array(list(counts.values()) + [rows], type=pa.int64()),
             pa.array([False] * len(counts) + [True])],
            names=["key", "count", "is_total"])

    summaries = keys.mapInArrow(summarize, out_schema).persist(StorageLevel.MEMORY_AND_DISK)
    total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    threshold = (support - slack) * total
    return (summaries.where(~F.col("is_total") & F.col("key").isNotNull())
            .groupBy("key").agg(F.sum("count").alias("estimate"))
            .where(F.col("estimate") >= F.lit(threshold))
            .select(F.col("key").alias(key_col), F.col("estimate").cast("bigint").alias("clicks_estimate")))


# ---------------------------------------------------------------- lag stats

def exact_lag_stats(lags: DataFrame) -> DataFrame:
    """Per topic partition: count, min, exact p50 and p99, max of ``lag_ms``.

    Messages are decoded once: all figures come from a written table of how
    often each lag occurs.
    """
    g = ["topic", "partition"]
    spark, path = lags.sparkSession, work_dir(lags.sparkSession, "lag-counts")
    lags = lags.groupBy(*g, "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    lags.write.parquet(path)
    lags = spark.read.schema(lags.schema).parquet(path)
    basic = lags.groupBy(*g).agg(F.sum("n").alias("messages"),
                                 F.min("lag_ms").alias("min_lag_ms"),
                                 F.max("lag_ms").alias("max_lag_ms"))
    q = exact_quantiles(lags, g, "lag_ms", {"p50_lag_ms": 50, "p99_lag_ms": 99}, count_col="n")
    return (basic.join(q, g, "left")
            .select(*g, "messages", "min_lag_ms",
                    F.col("p50_lag_ms").cast("bigint"), F.col("p99_lag_ms").cast("bigint"),
                    "max_lag_ms"))


def approx_lag_quantiles(lags: DataFrame) -> DataFrame:
    return approx_quantiles(lags, ["topic", "partition"], "lag_ms",
                            {"p50_lag_ms": 0.5, "p90_lag_ms": 0.9, "p99_lag_ms": 0.99})
