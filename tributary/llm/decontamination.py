"""Benchmark decontamination with spaced seeds.

A seed hashes five words of a short span, or four for a short item, and skips
the others, by a fixed mask, so a replaced word spoils only the seeds that look
at it. Seeds of the
documents that may be seeds of the benchmark (a filter of fixed size tells)
are joined with those of the benchmark; a hit fixes how the two texts align,
and the words around it are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import Words, find_words, mix, text_slices
from tributary.llm.work import free_name, saved, table

MASKS = ("11111", "1101101", "10110011")
"""1: a word that is hashed, 0: one that may be any."""
SHORT_MASKS = ("1111", "10111", "11011", "11101")
SHORT = 12
"""Items of fewer words have these masks instead: they find every place of one or two replaced words."""
STRETCH = 20
FILTER_BITS = 23


def _seeds(words: Words, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seed and first word of every mask at every place that its row has room for."""
    hashes = words.hashes()
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    seeds, places = [], []
    for mask in masks:
        at = np.flatnonzero(left >= len(mask))
        total = np.full(len(at), int(mask, 2), np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x100000001B3) + hashes[at + k]
        seeds.append(mix(total))
        places.append(at)
    return np.concatenate(seeds), np.concatenate(places)


def _benchmark_seeds(items: DataFrame) -> DataFrame:
    """``item_id, seed, place, n_words`` for all seeds of ``items(item_id, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, fold=True)
                for masks, is_short in ((MASKS, False), (SHORT_MASKS, True)):
                    seeds, at = _seeds(words, masks)
                    mine = (words.counts[words.rows[at]] < SHORT) == is_short
                    seeds, at = seeds[mine], at[mine]
                    rows = words.rows[at]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item_id").take(pa.array(first + rows)), pa.array(seeds.view(np.int64)),
                         pa.array(at - words.bounds[rows]), pa.array(words.counts[rows])],
                        ["item_id", "seed", "place", "n_words"])

    kind = items.schema["item_id"]
    return items.mapInArrow(find, T.StructType([kind, *T._parse_datatype_string(
        "seed long, place long, n_words long").fields]))


def _possible(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds >> np.uint64(64 - FILTER_BITS), seeds & np.uint64((1 << FILTER_BITS) - 1)


def _seed_hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, n_words``: where item and document align, ``start`` in the document's words."""
    size = 1 << FILTER_BITS
    marked = (seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS),
                                             F.col("seed").bitwiseAND(size - 1))).alias("cell"))
              .groupBy(F.shiftright("cell", 5).cast("int").alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 31 as int)))").alias("bits"))
              .toPandas())
    # The filter has 2^23 bits whatever the benchmark's size; a full one only lets more seeds through to the join.
    packed = np.zeros(size // 32, np.uint32)
    packed[marked["at"]] = marked["bits"].to_numpy(np.int64).astype(np.uint32)
    cells = np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)
    known = docs.sparkSession.sparkContext.broadcast(cells)
    masks = MASKS if seeds.filter(F.col("n_words") < SHORT).isEmpty() else MASKS + SHORT_MASKS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, fold=True)
                found, at = _seeds(words, masks)
                one, two = _possible(found)
                maybe = np.flatnonzero(known.value[one])
                maybe = maybe[known.value[two[maybe]]]
                rows = words.rows[at[maybe]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + rows)), pa.array(found[maybe].view(np.int64)),
                     pa.array(at[maybe] - words.bounds[rows])], ["doc_id", "seed", "at"])

    hits = docs.select("doc_id", "text").mapInArrow(find, T.StructType(
        [docs.schema["doc_id"], *T._parse_datatype_string("seed long, at long").fields]))
    return (hits.join(seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("start"), "n_words")
            .distinct())


def _word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, fold=True)
        hashes = words.hashes().view(np.int64)
        yield from (hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:]))


def _aligned_words(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The hits with ``found``: the hashes of the document's words that face the item's."""
    wanted = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "n_words")).alias("hits"))
    wanted = wanted.withColumnRenamed("doc_id", "_id")
    joined = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"])).select("doc_id", "text", "hits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits")
            flat, counts = hits.flatten(), np.diff(hits.offsets.to_numpy())
            starts, sizes = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n_words"))
            found, at = [], 0
            for row, hashes in enumerate(_word_hashes(batch.column("text"))):
                for start, n in zip(starts[at:at + counts[row]], sizes[at:at + counts[row]]):
                    facing = np.zeros(n, np.int64)
                    part = hashes[max(start, 0):max(start + n, 0)]
                    facing[max(-start, 0):max(-start, 0) + len(part)] = part
                    found.append(facing)
                at += counts[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                 flat.field("item_id"), flat.field("start"), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "item_id", "start", "found"])

    return joined.mapInArrow(cut, T.StructType([
        docs.schema["doc_id"], hits.schema["item_id"], *T._parse_datatype_string("start long, found array<long>").fields]))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, stretch: int = STRETCH) -> DataFrame:
    """``doc_id, item_id, start, matched, similarity`` for every item that a document quotes.

    A document quotes an item if some ``stretch`` of the item's words, or the
    whole of a shorter item, stands in it with at least ``similarity`` of the
    words in their places; case does not count. ``start`` is where the item
    would begin, in words of the document, for its best alignment. Items with
    fewer than five words, null ones included, are too short to be told from
    chance and match nothing. Rows without a ``doc_id`` count as one document.
    """
    items = items.select("item_id", "text").filter("item_id is not null").distinct()
    seeds = saved(_benchmark_seeds(items), "benchmark-seeds")
    docs = docs.select("doc_id", "text")
    aligned = _aligned_words(docs, saved(_seed_hits(docs, seeds), "benchmark-hits"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(list(_word_hashes(batch.column("text"))), pa.list_(pa.int64()))],
                ["item_id", "words"])

    words = items.mapInArrow(hashed, T.StructType([items.schema["item_id"],
                                                   T.StructField("words", T.ArrayType(T.LongType()))]))
    both = (aligned.join(words, "item_id").filter(F.size("found") == F.size("words"))
            .withColumn("same", F.zip_with("found", "words", lambda a, b: (a == b).cast("int")))
            .withColumn("span", F.least(F.size("same"), F.lit(stretch))))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - F.col("span") + 1), lambda i: F.aggregate(
        F.slice("same", i, F.col("span")), F.lit(0), lambda total, x: total + x)))
    return (both.withColumn("matched", best).withColumn("similarity", F.col("matched") / F.col("span"))
            .filter(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", "matched", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col3")).alias("start"),
                    F.col("best.matched").cast("long").alias("matched"), "best.similarity"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that quote no item; columns as given.

    Texts are compared, not ids, so a clean text stays even if it shares its
    id, or the lack of one, with a leaking one. Equal texts go together.
    """
    texts = docs.select(text_id("text").alias("doc_id"), "text")
    name = free_name("leaked", docs)
    leaked = find_leaks(texts, items).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaked, text_id("text") == F.col(name), "left_anti")


def text_id(text: Column | str) -> Column:
    """A key of a text, the same for equal texts; a null text has none."""
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
