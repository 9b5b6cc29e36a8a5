"""Near-duplicates by HyperMinHash.

A document is its set of distinct word shingles. Each shingle's hash picks one
of 128 registers, which keeps the smallest rest it has seen as a leading-zero
count and ten mantissa bits: 256 bytes a document, from one hash a shingle.

1. Documents with equal sets become one class, so exact copies cost one row.
2. Bands of four registers bring candidates together. Every member of a band
   is first paired with the band's smallest and largest id only, which is
   enough to tie a large group of near copies together.
3. Bands that still hold several components are worked through exactly, so no
   link is lost to step 2: two sets of similarity t share one of the rarest
   (1 - t) n + 1 shingles of each, whatever the order of rarity. Documents that
   merely quote the same long passage do not meet there.
4. A pair whose Jaccard estimate, corrected for accidental register matches,
   is five deviations below the threshold is set aside; every other pair is
   verified on the full sets.

Two sets of similarity 0.8 share no band with a probability of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.components import components
from tributary.llm.words import find_words, mix, text_slices, windows
from tributary.llm.work import saved, split_join, table
from tributary.session import discard

REGISTER_BITS, MANTISSA_BITS = 7, 10
REGISTERS = 1 << REGISTER_BITS
BAND = 4
EMPTY = np.uint16(0xFFFF)
MARGIN = 5 * (0.16 / REGISTERS) ** 0.5

_BUCKETS = np.arange(REGISTERS, dtype=np.uint64)
_EDGES = _BUCKETS << np.uint64(64 - REGISTER_BITS)
_DONORS = np.argsort(mix(np.arange(REGISTERS * REGISTERS) + 5).reshape(REGISTERS, REGISTERS), axis=1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer than ``size`` words is one shingle, one without words an empty set.
    """
    for first, end, data, offsets in text_slices(column):
        words = find_words(data, offsets, fold=True)
        hashes, at = windows(words, size, short=True)
        cuts = np.searchsorted(at, words.bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            ordered = np.sort(hashes[a:b])
            yield ordered[np.r_[True, ordered[1:] != ordered[:-1]]] if b > a else ordered


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted set: leading zeros, then mantissa bits, of each bucket's least hash."""
    at = np.minimum(np.searchsorted(shingles, _EDGES), len(shingles) - 1)
    least = shingles[at]
    full = (least >> np.uint64(64 - REGISTER_BITS)) == _BUCKETS
    rest = (least << np.uint64(REGISTER_BITS)) | np.uint64(1)
    zeros = 64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11
    zeros = np.minimum(zeros, 62).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return np.where(full, (zeros << np.uint64(MANTISSA_BITS)) | mantissa, EMPTY).astype(np.uint16)


def dense(found: np.ndarray) -> np.ndarray:
    """Registers for banding: an empty one takes over a full one, chosen alike for every document."""
    full = found != EMPTY
    if full.all():
        return found
    donor = np.where(full, np.arange(REGISTERS), _DONORS[np.arange(REGISTERS), full[_DONORS].argmax(1)])
    return found[donor]


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard estimates of rows of dense registers of sets with ``n`` and ``m`` members."""
    ratio = np.maximum(n, m) / np.maximum(np.minimum(n, m), 1)
    # Expected share of registers that match by accident: 0.1699 * 2^-mantissa bits * 4r / (1 + r)^2.
    accident = 0.1699 * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return ((a == b).mean(axis=1) - accident) / (1 - accident)


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: id, set size, a 128-bit hash of the set and its dense registers (null for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, found = [], [], [], []
            for members in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(members))
                one.append(members.sum(dtype=np.uint64))
                two.append(mix(members).sum(dtype=np.uint64))
                found.append(dense(registers(members)).tobytes() if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(found, pa.binary())],
                ["doc_id", "n_shingles", "set1", "set2", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
            "n_shingles long, set1 long, set2 long, registers binary").fields]))


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose estimate does not rule out ``threshold``."""
    least = threshold - MARGIN

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                            for c in ("r_a", "r_b"))
                good = estimate(one, two, *(batch.column(c).to_numpy() for c in ("n_a", "n_b"))) >= least
                yield batch.select(["a", "b"]).filter(pa.array(good))

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                          F.col("registers").alias(f"r_{side}")), side)
    return pairs.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(keep, "a long, b long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The links ``(u, v)`` among the pairs: Jaccard similarity of the full sets."""
    percent = round(100 * threshold)
    pairs = saved(pairs, "near-dedup-pairs")
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-dedup-ids")
    texts = texts.join(ids, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column("b").to_numpy()
            starts = np.flatnonzero(np.r_[True, b[1:] != b[:-1]]) if len(b) else np.zeros(0, np.int64)
            others = dict(zip(starts.tolist(), shingle_sets(batch.column("text_b").take(pa.array(starts)), shingle)))
            other, good = None, []
            for row, mine in enumerate(shingle_sets(batch.column("text_a"), shingle)):
                other = others.get(row, other)
                both = np.sort(np.concatenate([mine, other]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").toDF("u", "v")


RARITY_BITS = 18


def _rare_shingles(texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """``id, part, rare, place, n``: the rarest of the ``n`` shingles of each text, by place.

    They are enough that any two similar texts share one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for members in shingle_sets(batch.column("text"), shingle):
                total[members >> np.uint64(64 - RARITY_BITS)] += 1
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    # At most 2^18 counts, whatever the input: shingles are counted by the first bits of their hash.
    counts = (texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
              .toPandas())
    common = np.zeros(1 << RARITY_BITS, np.int64)
    common[counts["cell"]] = counts["n"]
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, sizes, full = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], []
            for members in shingle_sets(batch.column("text"), shingle):
                order = np.argsort(shared.value[members >> np.uint64(64 - RARITY_BITS)], kind="stable")
                found.append(members[order[:len(members) - int(np.ceil(threshold * len(members) - 1e-9)) + 1]])
                places.append(np.arange(len(found[-1])))
                sizes.append(len(found[-1]))
                full.append(len(members))
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("part").take(rows),
                 pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(places)),
                 pa.array(full, pa.int64()).take(rows)], ["id", "part", "rare", "place", "n"])

    return texts.select("id", "part", "text").mapInArrow(
        rarest, "id long, part long, rare long, place long, n long")


def _apart(shared: DataFrame, parts: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> tuple[DataFrame, list[DataFrame]]:
    """Candidate pairs between the components that still share a band, and the tables to discard after their use."""
    members = (shared.select("band", "id").join(parts.withColumnRenamed("node", "id"), "id", "left")
               .select("band", "id", F.coalesce("component", "id").alias("part")))
    several = (members.groupBy("band").agg(F.min("part").alias("one"), F.max("part").alias("other"))
               .filter("one < other"))
    open_ids = saved(split_join(members, several, "band").select("id", "part").distinct(), "near-dedup-ids")
    open_texts = saved(texts.join(open_ids, "id"), "near-dedup-open")
    every = saved(_rare_shingles(open_texts, shingle, threshold), "near-dedup-rare")
    discard(open_texts)
    main = (every.groupBy("rare", "part").count().groupBy("rare")
            .agg(F.max(F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
            .select("rare", F.col("main.part").alias("main")))
    # A component's own members need no comparison; the largest one meets only what lies outside it.
    rare = saved(split_join(every, main, "rare"), "near-dedup-rare")
    discard(every)
    one = rare.filter("part <> main").select("rare", *(F.col(c).alias(f"{c}_a") for c in ("id", "part", "place", "n")))
    # What two texts can share from their first common shingle on must reach the overlap that the threshold asks for.
    pairs = (one.join(rare, "rare").filter("part_a <> part")
            .filter(F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place"))
                    >= threshold / (1 + threshold) * (F.col("n_a") + F.col("n")) - 1e-6)
            .select(F.greatest("id_a", "id").alias("a"), F.least("id_a", "id").alias("b")).distinct())
    return pairs, [rare]


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per row of ``docs``.

    Documents are linked from a Jaccard similarity of ``threshold`` up, and a
    component holds all that links reach; its id is its smallest ``doc_id``,
    and that document is the one kept. A null text, or one without words, has
    an empty set and is linked with nothing. Rows that repeat an id are
    compared each by its own text. A row without an id is linked only with
    rows of the same set; it is kept if its component has no id at all.
    """
    found = saved(sketches(docs, shingle), "near-dedup-sketches")
    same = ["n_shingles", "set1", "set2"]
    sets = found.filter("n_shingles > 0")
    classes = saved(sets.filter("doc_id is not null").groupBy(*same).agg(
        F.min(F.struct(F.col("doc_id").alias("id"), "registers")).alias("first"))
        .select("first.id", "n_shingles", "set1", "set2", "first.registers"), "near-dedup-classes")
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    bands = classes.select("id", F.posexplode(F.expr(
        f"transform(sequence(0, {REGISTERS // BAND - 1}), b -> substring(registers, b * {2 * BAND} + 1, {2 * BAND}))")))
    bands = bands.select("id", F.xxhash64("pos", "col").alias("band"))
    ends = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    shared = saved(split_join(bands, ends, "band"), "near-dedup-bands")
    first = (shared.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
             .filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = saved(_verified(_likely(first, classes, threshold), texts, shingle, threshold), "near-dedup-links")

    parts = components(links, "near-dedup-components")
    rest, used = _apart(shared, parts, texts, shingle, threshold)
    more = saved(_verified(_likely(rest, classes, threshold), texts, shingle, threshold), "near-dedup-links")
    discard(shared, *used)

    ends = components(parts.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more),
                      "near-dedup-components")
    named = (classes.select(*same, "id").join(ends.withColumnRenamed("node", "id"), "id", "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    # Joined on three keys while classes are grouped by them: a hot class is split as any skewed join.
    joined = found.join(named, same, "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(table(spark, root, "documents").select("doc_id", "text"), shingle=4)


def without_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; columns as given.

    Of rows that repeat both id and text one stays; an id with several texts
    goes only if each of them copies another document. Rows without an id, and
    rows without words, are all kept, as nothing can be said to copy them.
    """
    found = saved(near_duplicates(docs, shingle, threshold), "near-dedup-result").filter("doc_id is not null")
    away = saved(found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("not kept").select("doc_id"), "near-dedup-away")
    kept = docs.join(away, "doc_id", "left_anti")
    again = saved(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "near-dedup-again")
    single = kept.join(again, "doc_id", "left_anti")
    repeated = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(*docs.columns)
