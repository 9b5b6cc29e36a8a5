"""Whole results of the corpus jobs on small tables, against plain Python.

All rows are made up for the tests. They hold nulls, empty and long texts,
repeated texts, and columns with names that the jobs could use themselves.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import decontamination, language, line_dedup, near_dedup, outliers, quality, sharding, toxicity, warc
from tributary.session import work_dir

BLANK = "[\x20\x09-\x0D]"
OWN_NAMES = ["key", "_key", "_range", "_dropped", "_n_dropped", "_n_lines", "cuts", "_lettered", "lettered", "toxicity",
             "_toxicity", "leaked", "_leaked", "_id", "link", "range"]


def text_of(rng, lang: str, n: int) -> str:
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "ter", "ei"]}[lang]
    words = ["".join(rng.choice(parts, 3)) for _ in range(n)]
    return "".join(w + (",\n" if i % 9 == 8 else " ") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(12)
    shared = ["This line stands in many of the texts.", "\t Another LINE of more than twenty letters", "short line"]
    out = []
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        text = text_of(rng, lang, int(rng.integers(12, 90)))
        if i % 4 == 0:
            text += "\n" + shared[i % 3] + "\n" + shared[(i + 1) % 3].upper()
        if i % 5 == 0:
            text += " you blurgh"
        out.append((i, text, lang, "s", int(i % 5 == 0)))
    odd = [None, "", " \n\t ", "123 ...", "é ü 日本 🎉\n\n\n", "# | <x> & $ % *", "again and again and again and again and so on",
           "\n".join(["one line, twice or more in here"] * 40), " ".join(f"long{i % 997}x{i}" for i in range(40_000))]
    out += [(1000 + i, t, None if i % 2 else "aa", None, None) for i, t in enumerate(odd)]
    return out + [(2000 + i, out[0][1], "aa", "s", 1) for i in range(200)]


def write(spark, rows, name: str) -> str:
    root = work_dir(spark, name)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int").repartition(4)
    docs.select("doc_id", "text", "lang", "source").write.parquet(f"{root}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def root(spark, rows):
    return write(spark, rows, "corpus-tables")


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_line_report(spark, root, rows):
    def key(line):
        return re.sub(f"^{BLANK}+|{BLANK}+$", "", line).translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.shared_line_report(spark, root).collect()}
    assert got == expected and sum(n for _, n, _ in got.values()) > 300


def test_surface_counts(spark, root, rows):
    expected = {}
    for i, text, *_ in rows:
        w, seen, repeats, again = words(text), set(), set(), 0
        grams = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if grams[tuple(w[k:k + 5])] > 1:
                repeats.update(range(k, k + 5))
        for line in (text or "").split("\n"):
            again += bool(words(line)) and line in seen
            seen.add(line)
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeats),
                       len(w) < 10 or 100 * len(repeats) > 20 * len(w))
    got = {r.doc_id: r for r in outliers.document_outliers(spark, root).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in got.items()} == expected
    assert not any(r.kept for r in got.values() if r.base_failed)


def test_shards(spark, root, rows):
    got = sharding.document_shards(spark, root).toPandas().set_index("doc_id")
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        data = (text or "").encode()
        assert (got["size"][i], got.text_crc32[i]) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    sums = got.groupby("shard")["size"].sum()
    assert sums.max() <= got["size"].sum() / 8 + got["size"].max()


def test_held_out_labels_teach_nothing(spark, root, rows):
    """Other labels and languages on the held-out rows leave every score as it is."""
    toxic = {r.doc_id: r for r in toxicity.toxicity_scores(spark, root).collect()}
    spoken = {r.doc_id: r for r in language.document_languages(spark, root).collect()}
    changed = write(spark, [(i, text, "zz" if fold(i, 4) == 2 else lang, source, 1 - (label or 0) if fold(i, 5) == 0 else label)
                            for i, text, lang, source, label in rows], "changed-tables")
    for r in toxicity.toxicity_scores(spark, changed).collect():
        assert r == toxic[r.doc_id] and r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.5)
    for r in language.document_languages(spark, changed).collect():
        assert r == spoken[r.doc_id] and r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
    held = [(i, lang, label) for i, _, lang, _, label in rows[:600]]
    assert np.mean([toxic[i].predicted == label for i, _, label in held if toxic[i].held_out]) > 0.95
    assert np.mean([spoken[i].lang_pred == lang for i, lang, _ in held if spoken[i].held_out]) > 0.95
    assert [spoken[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and len(toxic) == len(spoken) == len(rows)


def test_near_duplicates_and_quality_cover_every_row(spark, root, rows):
    copies = {r.doc_id: r for r in near_dedup.near_duplicate_report(spark, root).collect()}
    assert len(copies) == len(rows) and all(copies[2000 + i].component_id == 0 for i in range(200))
    scored = quality.document_quality(spark, root).collect()
    assert sorted(r.doc_id for r in scored) == sorted(i for i, *_ in rows) and all(0 <= r.score <= 1 for r in scored)


def test_columns_of_any_name_are_kept(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").filter("doc_id < 60 or doc_id between 1000 and 1007")
    docs = docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(OWN_NAMES)))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    items = spark.createDataFrame([(1, "six words that are in none")], "item_id long, text string")
    model = language.fit(docs)
    for made in (line_dedup.drop_shared_lines(docs), toxicity.without_toxic(docs, labels), near_dedup.without_near_duplicates(docs),
                 decontamination.without_leaks(docs, items), sharding.shard_by_bytes(docs, sharding.content_key(), F.lit(1), 4),
                 language.identify(docs, model), warc.resolve_revisits(docs.withColumnsRenamed({"doc_id": "record_id", "text": "payload"}))):
        own = made.select(*OWN_NAMES).distinct().collect()
        assert [tuple(r) for r in own] == [tuple(range(len(OWN_NAMES)))]
        assert len(set(made.columns)) == len(made.columns)
