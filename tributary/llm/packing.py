"""Retrieval packing: fill each window with texts that resemble each other.

Documents become token ids once. Full windows of a long document stand alone;
its last piece, and every short document, is packed with others. Every 50th of
these pieces is a seed, or fewer of many pieces, so that one index holds all
seeds. All pieces are compared with all seeds by BM25, with token ids as terms,
and each joins the seed that it resembles most. Within such
a group a window begins with the next unused piece and goes on with those that
resemble it most; the last one is cut where the window ends, and its rest is
used later. The last window of every group stays open: what lies in it is dealt
into larger groups and packed again, until one group holds the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.tokens import encoder_of, read_tokenizer
from tributary.llm.words import mix
from tributary.llm.work import saved, table

WINDOW = 1024
END = 0
K1, B = 1.2, 0.75
ENCODED_TEXTS = 64
SEED_EVERY = 50
"""Pieces whose number is divisible by this, or by a multiple of it, are seeds."""
INDEXED_PIECES = 4096
"""About the most pieces in one index, and in one group."""
ASKED = 256
"""Pieces that are looked up in an index at a time."""
COMMON = 0.1
"""Share of pieces from which a term has a full row of scores instead of a list."""


def numbered_pieces(docs: DataFrame, tokenizer: bytes, window: int) -> DataFrame:
    """Texts as token ids, cut every ``window`` ids: ``doc_id, piece, at, ids, doc_tokens``.

    ``ids`` are little-endian unsigned 32-bit, with the end id after each text;
    ``at`` of the document's ids lie before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = encoder_of(tokenizer), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), ENCODED_TEXTS):
                part, rows, owners = batch.slice(first, ENCODED_TEXTS), [], []
                for row, ids in enumerate(encoder.ids_of_all(part.column("text"))):
                    ids = np.append(ids, np.uint32(END)).astype("<u4", copy=False)
                    for at in range(0, len(ids), window):
                        rows.append((number, at, ids[at:at + window].tobytes(), len(ids)))
                        owners.append(row)
                        number += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owners)),
                     *map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.binary(), pa.int64()])],
                    ["doc_id", "piece", "at", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType(
        [docs.schema["doc_id"], *T._parse_datatype_string("piece long, at long, ids binary, doc_tokens long").fields]))


def _ids(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<u4")


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.unique`` with counts, without its overhead for short arrays."""
    ids = np.sort(ids)
    first = np.ones(len(ids) + 1, bool)
    np.not_equal(ids[1:], ids[:-1], out=first[1:-1])
    first = first.nonzero()[0]
    return ids[first[:-1]], first[1:] - first[:-1]


def inverse_frequencies(tokens: DataFrame, vocabulary: int) -> tuple[np.ndarray, float]:
    """BM25 weight of every id, and the mean length, over all rows of ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary + 2, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                ids = _ids(value)
                total[_distinct(ids)[0]] += 1
                total[-2:] += 1, len(ids)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["term", "n"])

    counts = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(vocabulary + 2)
    total[counts["term"]] = counts["n"]
    found, documents, length = total[:-2], total[-2], total[-1]
    # Terms of more than half of all rows say nothing about likeness.
    return np.maximum(np.log((documents - found + 0.5) / (found + 0.5)), 0), length / max(documents, 1)


def _terms(ids: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids that say something about likeness, and how often each occurs."""
    term, n = _distinct(ids)
    useful = weights[term] > 0
    return term[useful], n[useful]


class Index:
    """Inverted BM25 index of some pieces."""

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray, length: float):
        self.of, owners, scores = [], [], []
        for owner, ids in enumerate(pieces):
            term, n = _terms(ids, weights)
            self.of.append(term)
            owners.append(np.full(len(term), owner, np.int32))
            scores.append((weights[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ids) / length))).astype(np.float32))
        terms = np.concatenate(self.of)
        order = np.argsort(terms, kind="stable")
        terms, self.owners, self.scores = terms[order], np.concatenate(owners)[order], np.concatenate(scores)[order]
        self.size = len(pieces)
        self.counts = np.bincount(terms, minlength=len(weights))
        self.first = np.cumsum(self.counts) - self.counts
        common = np.flatnonzero(self.counts > COMMON * self.size)
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.size), np.float32)
        row = self.row[terms]
        self.common[row[row >= 0], self.owners[row >= 0]] = self.scores[row >= 0]

    def like(self, queries: list[np.ndarray]) -> np.ndarray:
        """Score of every piece for the terms of each query, to two decimals so that equal pieces tie."""
        terms, query = np.concatenate(queries), np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        row = self.row[terms]
        asked = np.zeros((len(queries), len(self.common)), np.float32)
        asked[query[row >= 0], row[row >= 0]] = 1
        found = asked @ self.common
        rare, query = terms[row < 0], query[row < 0]
        bounds = np.searchsorted(query, np.arange(0, len(queries) + 16, 16))
        for block, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            part = found[16 * block:16 * block + 16]
            n = self.counts[rare[a:b]]
            at = np.repeat(self.first[rare[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            cell = np.repeat((query[a:b] - 16 * block) * self.size, n) + self.owners[at]
            part += np.bincount(cell, self.scores[at], part.size).reshape(part.shape)
        return np.round(found, 2, out=found)


def _best(scores: np.ndarray, pieces: np.ndarray, seed: int, found: int) -> np.ndarray:
    """Places of the ``found`` highest scores; each seed has its own order for equal ones, so copies spread over seeds."""
    if len(scores) <= found:
        return np.arange(len(scores))
    least = scores.max() if found == 1 else np.partition(scores, -found)[-found]
    best = np.flatnonzero(scores >= least)
    if len(best) == found:
        return best
    above, equal = best[scores[best] > least], best[scores[best] == least]
    order = mix(pieces[equal].astype(np.uint64) ^ mix(np.array([seed], np.uint64)))
    return np.concatenate([above, equal[np.argsort(order)[:found - len(above)]]])


def neighbours(seeds: DataFrame, pieces: DataFrame, weights: np.ndarray, length: float, found: int = 1) -> DataFrame:
    """``seed, piece, score``: the ``found`` of all ``pieces`` that are most like each seed.

    Both have ``piece, ids``; other columns of the seeds, and their ids, are
    kept. The pieces are indexed in blocks of bounded size, and every task looks
    up its own share of the seeds in a block.
    """
    context = seeds.sparkSession.sparkContext
    known = context.broadcast((weights, length))
    kept = [c for c in seeds.columns if c != "piece"]
    kind = T.StructType([*T._parse_datatype_string("seed long, piece long, score float").fields, *(seeds.schema[c] for c in kept)])

    def look_up(block):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = block.value.column("piece").to_numpy()
            index = Index([_ids(value) for value in block.value.column("ids")], *known.value) if len(numbers) else None
            for batch in batches:
                for at in range(0, len(batch) if index else 0, ASKED):
                    part = batch.slice(at, ASKED)
                    keys = part.column("piece").to_numpy()
                    scores = index.like([_terms(_ids(value), known.value[0])[0] for value in part.column("ids")])
                    best = [_best(row, numbers, key, found) for row, key in zip(scores, keys)]
                    n, top = [len(x) for x in best], np.concatenate(best)
                    row = np.repeat(np.arange(len(keys)), n)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (keys[row], numbers[top], scores[row, top])),
                                                      *(part.column(c).take(pa.array(row)) for c in kept)], kind.names)

        return search

    blocks = max(1, round(pieces.count() / INDEXED_PIECES))
    hits = []
    for number in range(blocks):
        mine = pieces.filter(F.pmod(F.xxhash64("piece", F.lit("block")), F.lit(blocks)) == number)
        block = context.broadcast(mine.select("piece", "ids").toArrow())
        hits.append(saved(seeds.mapInArrow(look_up(block), kind), "packing-neighbours"))
        block.destroy()
    if blocks == 1:
        return hits[0]
    rank = F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("score"), F.xxhash64("seed", "piece")))
    return reduce(DataFrame.unionAll, hits).withColumn("rank", rank).filter(F.col("rank") <= found).drop("rank")


def fill_windows(pieces: list[np.ndarray], weights: np.ndarray, length: float, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of ``(piece, start, end)``; all but the last are full."""
    if not pieces:
        return
    index = Index(pieces, weights, length)
    start = np.zeros(len(pieces), np.int64)
    sizes = np.array([len(p) for p in pieces])
    free = np.ones(len(pieces), bool)
    for seed in range(len(pieces)):
        while free[seed]:
            parts, room, chosen, scores = [], window, seed, None
            while True:
                taken = min(room, sizes[chosen] - start[chosen])
                parts.append((chosen, int(start[chosen]), int(start[chosen] + taken)))
                start[chosen] += taken
                room -= taken
                free[chosen] = start[chosen] < sizes[chosen]
                if not room or not free.any():
                    break
                if scores is None:
                    scores = index.like([index.of[seed]])[0]
                # Without any likeness left, the next unused piece fills up.
                chosen = int(np.argmax(np.where(free, scores, -1)))
            yield parts


def _groups(pieces: DataFrame, weights: np.ndarray, length: float, most: int) -> DataFrame:
    """``pieces`` with the seed that each is most like as ``group``, and ``share``: a group beyond ``most`` pieces has several.

    One index holds all seeds, so a piece takes as long to place among many pieces as among few.
    """
    count, first = pieces.agg(F.count("*"), F.min("piece")).first()
    every = SEED_EVERY * max(1, -(-count // (SEED_EVERY * INDEXED_PIECES)))
    seeds = pieces.filter((F.col("piece") % every == 0) | (F.col("piece") == first))
    near = neighbours(pieces, seeds, weights, length).drop("score").withColumnsRenamed({"piece": "group", "seed": "piece"})
    large = near.groupBy("group").agg(F.ceil(F.count("*") / most).alias("shares")).filter("shares > 1")
    share = F.pmod(F.xxhash64("piece"), F.coalesce("shares", F.lit(1)))
    # There are no more groups than seeds, so the pieces need not be shuffled to learn their shares.
    return near.join(F.broadcast(large), "group", "left").withColumn("share", share).drop("shares")


def _arranged(pieces: DataFrame, weights: np.ndarray, length: float, window: int, last_pieces: int = INDEXED_PIECES) -> DataFrame:
    """Each part of each of ``pieces(piece, ids)`` with its ``skipped, length, sequence_id, offset``.

    ``skipped`` ids of the piece lie before the part. Other columns are kept. A
    sequence has the number of the piece that it begins with.
    """
    added = T._parse_datatype_string("skipped long, length long, sequence_id long, offset long, whole boolean")
    kept = pieces.columns
    schema = T.StructType([*pieces.schema.fields, *added.fields])

    def fill(share: pa.Table) -> pa.Table:
        share = share.combine_chunks()
        ids, numbers, skipped = [_ids(v) for v in share["ids"]], share["piece"].to_numpy(), share["skipped"].to_numpy()
        rows, cut = [], []
        for parts in fill_windows(ids, weights, length, window):
            offset, whole = 0, sum(b - a for _, a, b in parts) == window
            for piece, a, b in parts:
                rows.append((piece, skipped[piece] + a, b - a, numbers[parts[0][0]], offset, whole))
                cut.append(ids[piece][a:b].tobytes())
                offset += b - a
        piece, *places = zip(*rows)
        own = share.select(kept).take(pa.array(piece))
        own = own.set_column(kept.index("ids"), "ids", pa.array(cut, own["ids"].type))
        return pa.Table.from_arrays([*own.columns, *(pa.array(c, pa.int64()) for c in places[:-1]), pa.array(places[-1])], schema.names)

    # A group of this many pieces fills some windows, however short the pieces are.
    most = max(last_pieces, 4 * window)
    free, done = pieces.withColumn("skipped", F.lit(0).cast("long")), []
    while True:
        shares = max(1, -(-free.count() // most))
        if shares > 1 and not done:
            grouped = _groups(free, weights, length, most).groupBy("group", "share")
        else:
            grouped = free.groupBy(F.pmod(F.xxhash64("piece", F.lit(len(done))), F.lit(shares)).alias("share"))
        placed = saved(grouped.applyInArrow(fill, schema), "packing-places")
        if shares == 1:
            return reduce(DataFrame.unionAll, [*done, placed]).drop("whole")
        done.append(placed.filter("whole"))
        free = placed.filter("not whole").select(*kept, "skipped")


def pack(docs: DataFrame, tokenizer: bytes, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents: where each lies in its document and in its sequence.

    Columns: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    Every id of every document lies in one piece; a null text is an empty one
    and still has its end id. Only the last sequence is short of ``window``
    ids. Rows that repeat a ``doc_id``, or have none, are packed like any
    other; only ``doc_id`` and ``text`` are read.
    """
    pieces = saved(numbered_pieces(docs, tokenizer, window), "packing-pieces")
    full = F.octet_length("ids") == 4 * window
    weights, length = inverse_frequencies(pieces.filter(~full), encoder_of(tokenizer).size)
    places = _arranged(pieces.filter(~full), weights, length, window)
    return (places.select("doc_id", (F.col("at") + F.col("skipped")).alias("start"), "length", "ids", "doc_tokens", "sequence_id", "offset")
            .unionAll(pieces.filter(full).select(
                "doc_id", F.col("at").alias("start"), F.lit(window).cast("long").alias("length"), "ids", "doc_tokens",
                F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents for a 50k-id tokenizer; ``tokenizers`` defaults to the folder ``TOKENIZER_DIR``."""
    pieces = pack(table(spark, root, "documents"), read_tokenizer(tokenizers or os.environ["TOKENIZER_DIR"]))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
