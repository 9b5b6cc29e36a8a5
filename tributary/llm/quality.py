"""Quality from weak labels.

Several simple labellers look at a text's surface and vote good, poor or not
at all. They overlap and err; expectation-maximisation estimates how often
each votes what on good and on poor texts, from how their votes go together.
The resulting probability of each document trains a linear scorer over hashed
word shapes, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.statistics import with_counts
from tributary.llm.words import find_words, mix, text_slices
from tributary.llm.work import saved, table

GOOD, POOR, SILENT = 1, 0, 2
SHAPES = 1024
MAX_ROWS = 5_000


def labellers() -> dict[str, Column]:
    """Votes on the counts of :func:`with_counts`."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("n_letters", F.lit(1))
    chars, lines = F.greatest("word_chars", F.lit(1)), F.greatest("n_lines", F.lit(1))

    def vote(value: Column, good: Column, poor: Column) -> Column:
        return F.when(F.col("n_words") == 0, POOR).when(poor, POOR).when(good, GOOD).otherwise(SILENT)

    symbols, repeats, upper = F.col("n_symbols") / words, F.col("n_repeat_words") / words, F.col("n_upper") / letters
    marks, length, plain, same = F.col("n_marks") / words, chars / words, F.col("n_letters") / chars, F.col("n_dup_lines") / lines
    return {
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.2),
        "repeated_words": vote(repeats, repeats < 0.1, repeats > 0.4),
        "upper_case": vote(upper, upper < 0.08, upper > 0.3),
        "marks": vote(marks, marks.between(0.07, 0.3), (marks > 0.8) | (marks < 0.01)),
        "word_length": vote(length, length.between(4, 6.2), (length > 7.5) | (length < 2.5)),
        "letters": vote(plain, plain > 0.93, plain < 0.8),
        "repeated_lines": vote(same, F.lit(False), same > 0.4),
        "length": vote(words, words >= 50, words < 4),
    }


def label_model(votes: pd.DataFrame, names: list[str], steps: int = 200) -> np.ndarray:
    """Probability of good for each row of ``votes``: distinct vote patterns with their count ``n``.

    The labellers count as independent given the class. Starts from their
    majority, and ends when no probability moves by more than 1e-6.
    """
    pattern, n = votes[names].to_numpy(), votes["n"].to_numpy(float)
    good = ((pattern == GOOD).sum(1) + 1) / ((pattern != SILENT).sum(1) + 2)
    one_hot = np.stack([pattern == v for v in (POOR, GOOD, SILENT)], axis=2)
    for _ in range(steps):
        log = []
        for share in (good, 1 - good):
            seen = np.einsum("r,rlv->lv", n * share, one_hot) + 0.1
            rate = np.log(seen / seen.sum(1, keepdims=True))
            prior = np.log((n * share).sum() + 1)
            log.append(prior + np.einsum("rlv,lv->r", one_hot, rate))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < 1e-6:
            break
    return good


def weak_labels(counted: DataFrame) -> DataFrame:
    """``counted`` plus ``weak_label``, the probability that the text is good.

    The labellers' rates come from the votes on all rows; the driver sees one
    row for each pattern of votes, at most 3 to the number of labellers.
    """
    votes = labellers()
    voted = counted.withColumns({f"_{name}": vote for name, vote in votes.items()})
    names = [f"_{name}" for name in votes]
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).toPandas()
    code = sum((F.col(name) * 3 ** i for i, name in enumerate(names)), F.lit(0))
    good = np.full(3 ** len(names), 0.5)
    if len(patterns):
        good[sum(patterns[name].to_numpy(int) * 3 ** i for i, name in enumerate(names))] = label_model(patterns, names)
    known = F.split(F.lit(",".join(f"{x:.6g}" for x in good)), ",").cast("array<double>")
    return voted.withColumn("weak_label", F.get(known, code)).drop(*names)


_CLASS = np.full(256, 4, np.int64)
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[128:] = 0
_CLASS[list(b".,;:!?")] = 3


def shapes(column: pa.Array) -> Iterator[np.ndarray]:
    """Per slice of texts, the share of each hashed shape: of words, of pairs of words, and of words seen before.

    A word's shape is the kind of its first, second to last and last byte, and its length up to 20.
    """
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, fold=True)
        n, rows = len(words.bounds) - 1, words.rows
        kind = _CLASS[data]
        last = words.ends - 1
        shape = ((kind[words.starts] * 5 + kind[np.maximum(last - 1, words.starts)]) * 5 + kind[last]) * 21
        shape += np.minimum(words.ends - words.starts, 20)
        pair = np.flatnonzero(rows[1:] == rows[:-1])
        keys = words.hashes()[pair] * np.uint64(3) + words.hashes()[pair + 1]
        order = np.lexsort((keys, rows[pair]))
        again = order[1:][(keys[order][1:] == keys[order][:-1]) & (rows[pair][order][1:] == rows[pair][order][:-1])]
        cells = np.concatenate([mix(shape + 1) % SHAPES, mix(shape[pair] * 5000 + shape[pair + 1] + 9000) % SHAPES,
                                np.full(len(again), SHAPES, np.uint64)]).astype(np.int64)
        owners = np.concatenate([rows, rows[pair], rows[pair][again]])
        counts = np.bincount(owners * (SHAPES + 1) + cells, minlength=n * (SHAPES + 1)).reshape(n, SHAPES + 1)
        yield np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(np.float32)


def fit_scorer(features: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    w, seen = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-6, np.float32)
    for _ in range(steps if len(x) else 0):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - labels) / len(x) + 1e-5 * w
        seen += gradient ** 2
        w -= rate * gradient / np.sqrt(seen)
    return w


def quality_scores(docs: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the scorer's probability that the text is good.

    The scorer learns from at most ``max_rows`` documents, chosen by a hash of
    their id; the label model from all. A null text is an empty one; both
    score as the scorer's constant has it.
    """
    labelled = weak_labels(saved(with_counts(docs.select("doc_id", "text")).withColumn("_at", F.xxhash64("doc_id")),
                                 "quality-counts")).select("doc_id", "_at", "weak_label")
    labelled = saved(labelled, "quality-labels")
    chosen = labelled.orderBy("_at", "weak_label").limit(max_rows)

    def shape_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.astype(np.float16).tobytes() for part in shapes(batch.column("text")) for row in part]
            yield pa.RecordBatch.from_arrays([batch.column("_at"), batch.column("weak_label"), pa.array(found, pa.binary())],
                                             ["at", "label", "shapes"])

    sample = (docs.select("doc_id", "text").join(chosen.dropDuplicates(["doc_id"]), "doc_id").select("_at", "weak_label", "text")
              .mapInArrow(shape_rows, "at long, label double, shapes binary").toPandas()
              .sort_values(["at", "shapes"], kind="stable"))
    features = np.frombuffer(b"".join(sample["shapes"]), np.float16).reshape(-1, SHAPES + 1).astype(np.float32)
    weights = fit_scorer(features, sample["label"].to_numpy(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [part @ weights[:-1] + weights[-1] for part in shapes(batch.column("text"))]
            raw = np.concatenate([np.zeros(0), *raw])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and keep those more likely good than poor."""
    scored = quality_scores(table(spark, root, "documents"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
