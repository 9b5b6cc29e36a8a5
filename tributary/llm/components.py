"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.work import saved, split_join


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def components(links: DataFrame, job: str) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; the component is its smallest node.

    Alternating stars: every node ties its larger neighbours, then its smaller
    ones, to the smallest node it knows, until each component is one star.
    Edges never grow in number, and each step is written to the work folder.
    """
    edges = saved(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), job)
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select("v", "u"))
        large = (split_join(both, _lowest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        small = split_join(large, _lowest(large), "u")
        edges = saved(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                      .filter("u <> v").distinct(), job)
