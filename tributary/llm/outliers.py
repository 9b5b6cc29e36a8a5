"""Multivariate outliers by the minimum covariance determinant.

Each language and source has its own idea of a usual text. Within such a
stratum the estimate is the mean and covariance of the half of its points that
lie closest to it: starting from medians, every step measures all points with
the last estimate and fits the next one to the closest, which never enlarges
the determinant. Equal rows are one point, so a text copied many times does not
become the usual one. Rows far from the final estimate, by Mahalanobis
distance, are outliers. Sums and quantiles are Spark aggregates over all rows;
only one small matrix for each stratum is inverted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.statistics import with_counts
from tributary.llm.work import saved, split_join, table

SUPPORT = 0.5
STEPS = 4
MIN_POINTS = 100
FLOOR = 0.05
CUTOFF = 14.0
"""Mahalanobis distance, in deviations of a usual text, from which a text is rejected."""


def text_vector() -> list[Column]:
    """Statistics of :func:`with_counts`, transformed so that usual texts spread evenly around a centre."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words") / 4, F.log(F.greatest("word_chars", F.lit(1)) / words),
            F.sqrt(F.col("n_symbols") / words), F.sqrt(F.col("n_upper") / F.greatest("n_letters", F.lit(1))),
            F.sqrt(F.col("n_marks") / words), F.sqrt(F.col("n_repeat_words") / words) / 2]


def _name(*columns: str) -> Column:
    return F.concat_ws("\x1f", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns))


def _strata(rows: DataFrame, by: list[str], min_points: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``stratum``, and the distinct points ``stratum, x`` of every stratum in use.

    A stratum is all of ``by``, or fewer of them, from the last on, where a
    group has too few points to fit. The points of a larger group are those of
    all its rows, also of rows with a stratum of their own.
    """
    labels = [F.concat(F.lit(f"{n}\x1f"), _name(*by[:n])) if n else F.lit("") for n in range(len(by), -1, -1)]
    points = saved(rows.select(F.explode(F.array(*labels)).alias("stratum"), "x").distinct(), "outlier-points")
    large = (points.groupBy(F.col("stratum").alias("_name")).count().filter(F.col("count") >= min_points)
             .select("_name", F.col("_name").alias("_large")))
    out = rows.withColumn("stratum", F.lit(None).cast("string"))
    for label in labels[:-1]:
        out = (split_join(out.withColumn("_name", label), large, "_name", "left")
               .withColumn("stratum", F.coalesce("stratum", "_large")).drop("_name", "_large"))
    out = saved(out.withColumn("stratum", F.coalesce("stratum", F.lit(""))), "outlier-vectors")
    return out, saved(split_join(points, out.select("stratum").distinct(), "stratum"), "outlier-points")


def _inverse(moments: DataFrame, p: int) -> DataFrame:
    """``stratum, centre, inverse`` from the count, sums and sums of products of each stratum."""
    upper = np.triu_indices(p)

    def invert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            centres, inverses = [], []
            for n, sums, products in zip(part["n"], part["sums"], part["products"]):
                centre, second = np.array(sums) / n, np.zeros((p, p))
                second[upper] = np.array(products) / n
                second = second + np.triu(second, 1).T
                covariance = second - np.outer(centre, centre) + np.eye(p) * FLOOR ** 2
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(covariance).ravel().tolist())
            yield pd.DataFrame({"stratum": part["stratum"], "centre": centres, "inverse": inverses})

    return moments.mapInPandas(invert, "stratum string, centre array<double>, inverse array<double>")


def _distance(p: int) -> Column:
    gap = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(p)]
    return sum((F.get("inverse", F.lit(i * p + j)) * gap[i] * gap[j] * (1 if i == j else 2)
                for i in range(p) for j in range(i, p)), F.lit(0.0))


def mahalanobis(rows: DataFrame, vector: list[Column], by: list[str], min_points: int = MIN_POINTS) -> DataFrame:
    """``rows`` plus ``distance``, from the robust centre of its stratum.

    Strata are the values of ``by``, nulls counting as empty names; those with
    fewer than ``min_points`` distinct rows are measured by the estimate for all rows of
    their larger group. Distances
    are scaled so that the median point of a stratum lies where that of a normal
    distribution would, so they read as standard deviations.
    """
    p = len(vector)
    measured, points = _strata(rows.withColumn("x", F.array(*(v.cast("double") for v in vector))), by, min_points)
    median = [F.percentile_approx(F.get("x", F.lit(i)), 0.5, 1000).alias(f"m{i}") for i in range(p)]
    centre = points.groupBy("stratum").agg(*median).select("stratum", F.array(*(f"m{i}" for i in range(p))).alias("centre"))
    spread = split_join(points, centre, "stratum").groupBy("stratum", "centre").agg(
        *(F.percentile_approx(F.abs(F.get("x", F.lit(i)) - F.get("centre", F.lit(i))), 0.5, 1000).alias(f"s{i}")
          for i in range(p)))
    scale = [1 / (F.pow(1.4826 * F.col(f"s{i}"), 2) + FLOOR ** 2) for i in range(p)]
    fitted = spread.select("stratum", "centre", F.array(
        *(scale[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p))).alias("inverse"))
    for _ in range(STEPS):
        near = split_join(points, saved(fitted, "outlier-estimates"), "stratum").withColumn("d", _distance(p))
        cut = near.groupBy("stratum").agg(F.percentile_approx("d", SUPPORT, 1000).alias("cut"))
        closest = split_join(near.select("stratum", "x", "d"), cut, "stratum").filter("d <= cut")
        moments = closest.groupBy("stratum").agg(
            F.count("*").alias("n"), *(F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(p)),
            *(F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))).alias(f"p{i}_{j}") for i in range(p) for j in range(i, p)))
        fitted = _inverse(moments.select("stratum", "n", F.array(*(f"s{i}" for i in range(p))).alias("sums"),
                                         F.array(*(f"p{i}_{j}" for i in range(p) for j in range(i, p))).alias("products")), p)
    fitted = saved(fitted, "outlier-estimates")
    final = split_join(measured, fitted, "stratum").withColumn("d", _distance(p))
    middle = split_join(points, fitted, "stratum").withColumn("d", _distance(p)).groupBy("stratum").agg(F.percentile_approx("d", 0.5, 1000).alias("middle"))
    usual = p * (1 - 2 / (9 * p)) ** 3
    return (split_join(final, middle, "stratum")
            .withColumn("distance", F.sqrt(F.col("d") * usual / F.greatest("middle", F.lit(usual * 0.05))))
            .drop("x", "stratum", "centre", "inverse", "d", "middle"))


def text_outliers(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``doc_id, text, lang, source``. A text of fewer than ten
    words, or with more than a fifth of its words repeated, fails before the
    comparison and has no part in the estimates; a null text has no words.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = saved(with_counts(docs.select("doc_id", "lang", "source", "text")).withColumn("base_failed", failed),
                    "outlier-counts")
    good = mahalanobis(counted.filter("not base_failed"), text_vector(), ["lang", "source"])
    return (good.withColumn("kept", F.col("distance") <= cutoff).unionByName(
        counted.filter("base_failed").withColumn("kept", F.lit(False)), allowMissingColumns=True))


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its surface statistics."""
    return text_outliers(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
