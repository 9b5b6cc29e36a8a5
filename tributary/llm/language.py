"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams, of one to four bytes, that both
contain: a blended-spectrum presence kernel, normalised by the size of each
set. Kernel ridge regression, one language against the rest, is fitted in the
space of a few landmark texts (Nyström), so a text is classified from its
kernel values with the landmarks: two matrix products for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.toxicity import fold
from tributary.llm.words import text_slices
from tributary.llm.work import free_name, table

LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 16
LANDMARKS = 128
FIT_ROWS = 500
RIDGE = 1e-2
SHARPNESS = 6.0
FOLDS, HELD_OUT = 4, 2
_BATCH = 256
_ODD = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)]
_FOLD_CASE = np.arange(256, dtype=np.uint32)
_FOLD_CASE[65:91] += 32


def gram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of the distinct n-grams of each whole text; A-Z count as a-z."""
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for _, _, data, offsets in text_slices(column):
        codes, grams, total = _FOLD_CASE[data], [], np.zeros(len(data), np.uint32)
        for k, n in enumerate(LENGTHS):
            total = total[:len(data) - k] * np.uint32(257) + codes[k:] + np.uint32(1)
            grams.append((total * _ODD[k] >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16))
        for a, b in zip(offsets[:-1], offsets[1:]):
            for k, gram in enumerate(grams):
                seen[gram[a:max(b - k, a)]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found


@dataclass
class KernelClassifier:
    """Landmark sets as columns of a matrix over their own n-grams, and a weight per landmark and language."""

    languages: list[str]
    place: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, sets: list[np.ndarray]) -> np.ndarray:
        """Normalised kernel of each set with each landmark."""
        present = np.zeros((len(sets), len(self.landmarks)), np.float32)
        for row, found in enumerate(sets):
            at = self.place[found]
            present[row, at[at >= 0]] = 1 / np.sqrt(len(found))
        return present @ self.landmarks

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        """Probability-like scores, which add up to 1 over the languages."""
        raw = np.exp(SHARPNESS * np.clip(self.kernel(sets) @ self.weights, -2, 2))
        return raw / raw.sum(axis=1, keepdims=True)


def fit_kernel(sets: list[np.ndarray], labels: list[str], landmarks: int = LANDMARKS) -> KernelClassifier | None:
    """Ridge regression on the Nyström features of the first texts; none without labelled texts."""
    rows = [i for i, s in enumerate(sets) if len(s)]
    if not rows:
        return None
    sets, labels = [sets[i] for i in rows], [labels[i] for i in rows]
    languages = sorted(set(labels))
    turn, seen = [], dict.fromkeys(languages, 0)
    for i, label in enumerate(labels):
        turn.append((seen[label], i))
        seen[label] += 1
    chosen = [i for _, i in sorted(turn)[:landmarks]]  # the languages take turns
    used = np.unique(np.concatenate([sets[i] for i in chosen]))
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    matrix = np.zeros((len(used), len(chosen)), np.float32)
    for column, i in enumerate(chosen):
        matrix[place[sets[i]], column] = 1 / np.sqrt(len(sets[i]))
    model = KernelClassifier(languages, place, matrix, np.zeros((len(chosen), len(languages)), np.float32))
    values, vectors = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.concatenate([model.kernel(sets[a:a + _BATCH]) for a in range(0, len(sets), _BATCH)]) @ root
    target = np.array([[1.0 if label == name else -1.0 for name in languages] for label in labels])
    weight = np.array([len(labels) / len(languages) / seen[label] for label in labels])[:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + RIDGE * len(labels) * np.eye(features.shape[1]) / 100,
                             features.T @ (target * weight))
    model.weights = (root @ solved).astype(np.float32)
    return model


def fit(docs: DataFrame, max_rows: int = FIT_ROWS) -> KernelClassifier | None:
    """Learn from at most ``max_rows`` rows of every language of ``docs(doc_id, text, lang)``, chosen by a hash of the id."""
    ranked = docs.filter("lang is not null and text is not null").select("lang", F.xxhash64("doc_id").alias("key"), "doc_id")
    counts = ranked.groupBy("lang").count().toPandas()
    rate = {r.lang: min(1.0, max_rows / r.count_) for r in counts.rename(columns={"count": "count_"}).itertuples()}
    if not rate:
        return None
    # A share of the hash range for each language: no sort and no shuffle, and about max_rows texts.
    share = F.element_at(F.create_map(*(F.lit(x) for item in rate.items() for x in item)), F.col("lang"))
    chosen = docs.filter("lang is not null and text is not null").withColumn("_key", F.xxhash64("doc_id")).filter(
        F.pmod("_key", F.lit(1_000_000)) < share * 1_000_000)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.astype(np.uint16).tobytes() for s in gram_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("lang"), pa.array(found, pa.binary())],
                                             ["key", "lang", "grams"])

    sample = chosen.select("_key", "lang", "text").mapInArrow(grams, "key long, lang string, grams binary").toPandas()
    sample = sample.sort_values(["key", "lang", "grams"], kind="stable")
    return fit_kernel([np.frombuffer(g, np.uint16) for g in sample["grams"]], sample["lang"].tolist())


def identify(docs: DataFrame, model: KernelClassifier | None) -> DataFrame:
    """``docs`` without its text, plus ``lang_pred`` and ``score``.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text where there was nothing to learn from.
    """
    keep = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]
    names = [f.name for f in keep]
    letters = free_name("lettered", docs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(letters).to_numpy(zero_copy_only=False)
            found, scores, sets = [], [], []

            def flush() -> None:
                if sets:
                    part = model.scores(sets)
                    found.extend(model.languages[k] for k in part.argmax(axis=1))
                    scores.extend(part.max(axis=1).tolist())
                    sets.clear()

            if model:
                for grams in gram_sets(batch.column("text")):
                    sets.append(grams if len(grams) else np.zeros(1, np.int64))
                    if len(sets) == _BATCH:
                        flush()
                flush()
            known = [bool(x) and model is not None for x in lettered]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array([found[i] if k else "und" for i, k in enumerate(known)], pa.string()),
                 pa.array([float(scores[i]) if k else 0.0 for i, k in enumerate(known)], pa.float64())],
                [*names, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*names, "text", lettered.alias(letters)).mapInArrow(predict, T.StructType(
        [*keep, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out of the fit."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    model = fit(docs.filter(fold("doc_id", FOLDS) != HELD_OUT))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
