"""The report on differing sources against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir
from tributary.llm import divergence

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, min_documents=30, listed=50):
    """``(lang, source, part, item, value, rank)`` of ``(text, lang, source)`` rows."""
    found, counts, docs = set(), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        found.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(terms.keys())
    out = set()
    for lang in {g[0] for g in found}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        sources = sorted(s for l, s in found if l == lang)
        of = {s: [counts[lang, s][t] for t in kept] for s in sources}
        whole = [sum(column) for column in zip(*of.values())]

        def shares(values):
            return [1 + 10**9 * (n + 5) // (sum(values) + 5 * len(kept)) for n in values]

        p, q = {s: shares(v) for s, v in of.items()}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(x - y) for x, y in zip(p[s], p[o])), o) for o in sources if o != s]
            terms = [(b - a, t) for t, a, b, n in zip(kept, p[s], q, of[s]) if n and a > b]
            for part, items, most in (("pair", pairs, None), ("term", terms, listed)):
                items.sort(key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_plain_python(spark, folder):
    root = data_dir(folder)
    rows = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()
    got = divergence.document_source_divergence(spark, root).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute(rows)


def test_many_sources_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BUCKET_TERMS", 7)
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "ab日é" for b in ("x", "yy", "longerthaneight", "longerthannine", "Z")]
    words = [w * (1 + i % 3) for i, w in enumerate(words)]
    rows = [(" ".join(rng.choice(words, 6)) + "-9", ["en", None, ""][i % 3], f"s{i % 140}") for i in range(900)]
    rows += [(None, "de", None), ("", "de", "x"), ("one", "fr", "only"), ("Ab " * 50_000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, n int")
    got = divergence.source_divergence(docs.repartition(5), min_documents=3, listed=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute(rows, 3, 4)
    assert divergence.source_divergence(docs.limit(0)).collect() == []
