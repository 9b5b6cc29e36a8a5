"""Toxicity: a factorization machine over hashed terms.

A text is the set of its terms: each word, and the word's first 4 to 7 bytes,
which tie inflected forms to one stem. Besides a weight per term the model
learns a vector per term; the product of two vectors is the weight of the
pair. So an insult together with the name of a group can count for more than
the two do apart, which additive weights cannot say.

Fitting takes at most ``max_rows`` labelled documents, chosen by a hash of
their id. Terms are kept as full 64-bit hashes. Those that toxic texts hold
clearly more or less often than others get a weight, however many they are;
only they reach the driver, where numpy fits the model.
Scoring reads every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import NOT_LETTERS, find_words, mix, text_slices
from tributary.llm.work import free_name, saved, table

PREFIXES = (4, 5, 6, 7)
MAX_ROWS = 20_000
LEAST_GAIN = 6.63
"""Chi-square that one term in a hundred reaches by chance."""
FACTORS = 8
HELD_OUT_FOLDS, HELD_OUT = 5, 0


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term of every word, repeats included."""
    words = find_words(data, offsets, fold=True, blank=NOT_LETTERS)
    rows = words.rows
    hashes = [words.hashes()]
    for size in PREFIXES:
        # A prefix is another term than the word of the same letters.
        hashes.append(words.hashes(size) + np.uint64(size))
    return np.tile(rows, len(hashes)), np.concatenate(hashes)


class TermIndex:
    """Position of known 64-bit terms: a small table first, then the exact hash."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms.astype(np.uint64)
        self.bits = np.uint64(64 - 20)
        self.order = np.argsort(self.terms)
        self.sorted = self.terms[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> self.bits] = True

    def pairs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``(row, term position)`` pairs of known terms, by row."""
        rows, hashes = _terms(data, offsets)
        near = np.flatnonzero(self.maybe[hashes >> self.bits])
        if not len(near) or not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = np.minimum(np.searchsorted(self.sorted, hashes[near]), len(self.sorted) - 1)
        hit = self.sorted[found] == hashes[near]
        keys = np.unique(rows[near[hit]] * len(self.terms) + self.order[found[hit]])
        return keys // len(self.terms), keys % len(self.terms)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the product of their factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for rows ``0..n-1`` given their distinct terms."""
        linear = np.bincount(rows, self.weights[terms], n) if len(rows) else np.zeros(n)
        pairs = np.zeros(n)
        for k in range(self.factors.shape[1] if len(rows) else 0):
            v = self.factors[terms, k]
            pairs += np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def fit_machine(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, n_terms: int,
                factors: int = FACTORS, epochs: int = 30, rate: float = 0.05, shrink: float = 1e-4,
                seed: int = 7) -> FactorizationMachine:
    """AdaGrad on mini-batches of distinct ``(row, term)`` pairs sorted by row."""
    random = np.random.default_rng(seed)
    w = np.zeros(n_terms, np.float32)
    v = random.normal(0, 0.03, (n_terms, factors)).astype(np.float32)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    bias = np.log(share / (1 - share))
    if not len(rows):
        return FactorizationMachine(float(bias), w, np.zeros_like(v))
    seen_b, seen_w, seen_v = 1e-2, np.full_like(w, 1e-2), np.full_like(v, 1e-2)
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    size = 256
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), size):
            batch = order[at:at + size]
            found = [terms[bounds[row]:bounds[row + 1]] for row in batch]
            used, place = np.unique(np.concatenate(found), return_inverse=True)
            x = np.zeros((len(batch), len(used)), np.float32)
            x[np.repeat(np.arange(len(batch)), [len(f) for f in found]), place] = 1
            xv = x @ v[used]
            raw = bias + x @ w[used] + (xv ** 2 - x @ v[used] ** 2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            gw = x.T @ error + shrink * w[used]
            gv = x.T @ (error[:, None] * xv) - (x.T @ error)[:, None] * v[used] + shrink * v[used]
            gb = error.sum()
            seen_b, seen_w[used], seen_v[used] = seen_b + gb ** 2, seen_w[used] + gw ** 2, seen_v[used] + gv ** 2
            bias -= rate * gb / np.sqrt(seen_b)
            w[used] -= rate * gw / np.sqrt(seen_w[used])
            v[used] -= rate * gv / np.sqrt(seen_v[used])
    return FactorizationMachine(float(bias), w, v)


def _telling_terms(sample: DataFrame, least_gain: float) -> np.ndarray:
    """The terms whose share among toxic texts differs from that among all by a chi-square of ``least_gain`` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text")):
                rows, hashes = _terms(data, offsets)
                _, once = np.unique(hashes ^ mix(rows + 1), return_index=True)
                terms, place = np.unique(hashes[once], return_inverse=True)
                toxic = np.bincount(place, labels[first:end][rows[once]], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.bincount(place, minlength=len(terms))), pa.array(toxic)],
                    ["term", "seen", "toxic"])

    n, toxic = (max(int(x or 0), 1) for x in sample.agg(F.count("*"), F.sum("label")).first())
    counts = (sample.select("label", "text").mapInArrow(count, "term long, seen long, toxic long")
              .groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")))
    expected = F.col("seen") * toxic / n
    gain = F.pow(F.col("toxic") - expected, 2) / F.greatest(expected * (1 - F.col("seen") / (n + 1)), F.lit(0.5))
    found = counts.filter(gain >= least_gain).select("term").toPandas()
    return np.sort(found["term"].to_numpy(np.int64)).view(np.uint64)


def _pairs(sample: DataFrame, index: TermIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term position) pairs of the indexed terms, and the labels of all rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, end, data, offsets in text_slices(batch.column("text")):
                rows, terms = index.pairs(data, offsets)
                cuts = np.searchsorted(rows, np.arange(end - first + 1))
                out += [terms[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(out, pa.binary())],
                                             ["key", "label", "terms"])

    found = (sample.select("key", "label", "text").mapInArrow(find, "key long, label int, terms binary").toPandas()
             .sort_values(["key", "terms"], kind="stable"))
    lists = [np.frombuffer(t, np.uint32) for t in found["terms"]]
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists]) if lists else np.zeros(0, np.int32)
    return rows, np.concatenate([np.zeros(0, np.uint32), *lists]), found["label"].to_numpy(np.float32)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
        least_gain: float = LEAST_GAIN) -> tuple[TermIndex, FactorizationMachine]:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Rows without an id or a label are left out; an id labelled twice counts as
    1 if one of its labels is. At most ``max_rows`` labelled ids are used,
    and every term of theirs that reaches ``least_gain``.
    Without any toxic example every score is the low prior.
    """
    chosen = (labels.filter("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .withColumn("key", F.xxhash64("doc_id")).orderBy("key").limit(max_rows))
    sample = saved(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    index = TermIndex(_telling_terms(sample, least_gain))
    return index, fit_machine(*_pairs(sample, index), len(index.terms))


def score(docs: DataFrame, index: TermIndex, model: FactorizationMachine, column: str = "score") -> DataFrame:
    """``docs`` with the probability that its ``text`` is toxic; a null text is scored as an empty one."""
    fields = [f for f in docs.schema.fields if f.name != column]
    names = [f.name for f in fields]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for first, end, data, offsets in text_slices(batch.column("text")):
                scores.append(model.scores(*index.pairs(data, offsets), end - first))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.concatenate(scores))],
                                             [*names, column])

    return docs.select(*names).mapInArrow(add, T.StructType([*fields, T.StructField(column, T.DoubleType())]))


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds if isinstance(doc_id, str) else \
        F.crc32(doc_id.cast("string").cast("binary")) % folds


def _toxic_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return labels.filter(fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of the labelled ids is held out of the fit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, *fit(docs, _toxic_labels(spark, root)))
    return scored.select("doc_id", F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold`` by a model fitted on ``labels``; columns as given."""
    column = free_name("toxicity", docs)
    return score(docs, *fit(docs, labels), column=column).filter(F.col(column) < threshold).drop(column)
