"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import saved

__all__ = ["free_name", "saved", "split_join", "table"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(name: str, frame: DataFrame) -> str:
    """``name``, with underscores in front until no column of ``frame`` is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def split_join(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many rows of a key with the one row that ``groups``, an aggregate by ``key``, has for it.

    A hash of the key is joined on too. Both sides are then exchanged for the
    join instead of one reusing the aggregate's partitions, and adaptive
    execution can split the rows of a hot key over several tasks.
    """
    spread = F.xxhash64(F.lit(3), key)
    return (rows.withColumn("_spread", spread).join(groups.withColumn("_spread", spread), [key, "_spread"], how)
            .drop("_spread"))
