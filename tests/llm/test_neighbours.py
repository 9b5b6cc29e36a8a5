"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tributary.llm import neighbours


def brute(rows, query_ids, k=10):
    """``{query: [(distance, id), ...]}`` over ``{id: vector}``."""
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] for i in ids], float)
    out = {}
    for q in query_ids:
        distance = np.sqrt(((matrix - rows[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(distance[i], ids[i]) for i in best]
    return out


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_on_embeddings(spark, folder):
    root = data_dir(folder)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if usable(r.embedding)}
    want = brute(rows, [i for i in rows if i % 100 == 0])
    got = {}
    for r in neighbours.embedding_neighbours(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
        assert r.score == pytest.approx(np.linalg.norm(np.subtract(rows[r.vec_id], rows[r.query_id])), rel=1e-12, abs=1e-12)
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    found = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert found >= 0.95 * sum(map(len, want.values()))


def test_odd_vectors_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = {i: [float(x) for x in rng.integers(-1, 2, 4)] for i in range(200)}
    rows[7] = rows[9] = rows[150] = [5.0, 5.0, 5.0, 5.0]
    rows = {i: v for i, v in rows.items() if any(v)}
    nan, inf = float("nan"), float("inf")
    odd = [(300, None), (301, []), (302, [0.0] * 4), (303, [nan, 1.0, 1.0, 1.0]), (304, [1.0, None, 1.0, 1.0]), (305, [inf] * 4),
           (306, [1.0]), (None, [1.0] * 4), (7, rows[7]), (8, [9.0] * 4)]
    df = spark.createDataFrame([*rows.items(), *odd], "id long, vector array<double>").withColumn("block", F.lit("x"))
    found = neighbours.nearest(df, df, k=5).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = brute(rows, rows, 5)
    assert got.keys() == want.keys()
    assert [i for _, i in got[7]][:2] == [9, 150] and [i for _, i in got[9]][:2] == [7, 150]
    hits = sum(g in want[q] for q in want for g in got[q])
    assert hits >= 0.9 * 5 * len(want) and all(len(g) == 5 for g in got.values())
    assert neighbours.nearest(df.limit(0), df).collect() == []
    two = df.filter("id in (7, 9, 302)")
    assert sorted(map(tuple, neighbours.nearest(two, two).collect())) == [(7, 1, 9, 0.0), (9, 1, 7, 0.0)]
