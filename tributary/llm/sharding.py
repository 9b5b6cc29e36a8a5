"""Sharding by histogram sort: near-equal bytes in every shard from one exchange.

Rows are ordered by one 64-bit key. Rounds of exact counts tell how many
bytes lie below candidate boundaries; each round puts new probes between the
nearest counted ones until every boundary is close to its target. Only then
do rows move, once. DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.llm.work import free_name, saved, table

LOWEST, HIGHEST = -(2**63), 2**63 - 1
PROBES = 32
TOLERANCE = 0.0005
RANGE_BYTES = 32 << 20
RANGES = 1 << 14
"""Most ranges, as the driver holds a few numbers for each; beyond it ranges grow with the input."""


def content_key(text: str = "text", row_id: str = "doc_id") -> Column:
    """A key that puts equal texts side by side and still tells their rows apart.

    The upper half hashes the text, the lower half the id, so a text that a
    third of all rows share spans many boundaries' worth of keys.
    """
    return F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 32))


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(known, at + step - 1) <= key), at + step).otherwise(at))


@dataclass
class Boundaries:
    """Sorted keys between ranges, the rows below each, and the shard of every range."""

    keys: list[int]
    rows_below: list[int]
    shard: list[int]


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE,
                    range_bytes: int = RANGE_BYTES) -> Boundaries:
    """Boundaries of ``shards`` shards, each cut into ranges of about ``range_bytes``, or more where
    that makes over ``RANGES`` of them.

    ``sizes`` has ``key`` and ``size``. A shard boundary is exact to
    ``tolerance`` of a shard, or to one key. The driver sees counts only: a
    few numbers for each range.
    """
    below = {LOWEST: (0, 0)}
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    below[HIGHEST] = (total[0], total[1])
    pieces = max(1, min(-(-total[0] // (shards * range_bytes)), RANGES // shards))
    targets = [(total[0] * i / (shards * pieces), i % pieces == 0) for i in range(1, shards * pieces)]
    found: list[int] = []
    while True:
        known = sorted(below)
        probes: set[int] = set()
        found, at = [], 0
        for target, shard_edge in targets:
            while at + 1 < len(known) - 1 and below[known[at + 1]][0] <= target:
                at += 1
            low, high = known[at], known[at + 1]
            best = min(low, high, key=lambda k: abs(below[k][0] - target))
            found.append(best)
            allowed = total[0] / shards * (tolerance if shard_edge else 0.1 / pieces)
            if abs(below[best][0] - target) > allowed and high - low > 1:
                probes.update(low + (high - low) * k // (PROBES + 1) for k in range(1, PROBES + 1))
        probes -= below.keys()
        if not probes:
            break
        marks = sorted(probes)
        edges = sorted(below.keys() | probes)[1:-1]
        counts = {r[0]: (r[1], r[2]) for r in sizes.groupBy(range_of(F.col("key"), edges).alias("range"))
                  .agg(F.sum("size"), F.count("*")).collect()}
        size = rows = 0
        for i, edge in enumerate(edges):
            size, rows = size + counts.get(i, (0, 0))[0], rows + counts.get(i, (0, 0))[1]
            below[edge] = (size, rows)
        assert all(m in below for m in marks)
    return Boundaries(found, [below[k][1] for k in found], [i // pieces for i in range(shards * pieces)])


def shard_by_bytes(rows: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    Shards hold near-equal sums of ``size``, and follow each other in the
    order of ``key``; rows of equal keys stay together. Fewer rows than shards
    leave shards empty. All columns of ``rows`` are kept, but for any that are
    called ``shard`` or ``slot`` already. An empty table stays one.
    """
    sizes = saved(rows.select(key.alias("key"), size.cast("long").alias("size")), "sharding-sizes")
    found = find_boundaries(sizes, shards)

    def literal(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    starts = [0, *found.rows_below]
    first = {}
    for shard, start in zip(found.shard, starts):
        first.setdefault(shard, start)
    offsets = [start - first[shard] for shard, start in zip(found.shard, starts)]
    at, part = free_name("key", rows), free_name("range", rows)
    placed = rows.withColumn(at, key).withColumn(part, range_of(F.col(at), found.keys))
    place = F.row_number().over(Window.partitionBy(part).orderBy(at)) - 1
    slot = (F.get(literal(offsets), F.col(part)) + place).alias("slot")
    shard = F.get(literal(found.shard), F.col(part)).cast("int").alias("shard")
    return placed.select(*(F.col(f"`{c}`") for c in rows.columns if c not in ("slot", "shard")), slot, shard)


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Put every document into one of eight shards of near-equal bytes.

    A document weighs the UTF-8 bytes of its text, none for a null, plus one.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = shard_by_bytes(docs, content_key(), size, shards)
    return placed.select("doc_id", size.alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
