"""Nearest vectors by counting collisions in sorted projections.

Every vector is projected on a fixed set of random lines, and each line keeps
its values sorted. A query opens a window around its own value on every line;
vectors near it fall into most windows, far ones into few. The windows widen
by a factor at a time, which stands for rehashing with wider buckets, and a
vector that has come into enough of them is compared exactly. A query ends
once its windows suit a radius that holds enough verified vectors.

Vectors and queries are dealt into blocks, and a task searches one block of
vectors for one block of queries, so memory does not grow with the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.work import table
from tributary.session import saved

LINES = 64
HALF_WIDTH = 1.36
"""Half a window for radius 1. A vector at the radius falls into one with probability 0.83."""
COLLISIONS = 46
"""So many windows make a vector a candidate; one at the radius reaches them with probability 0.99."""
WIDEN = 1.5
FIRST_RADIUS = 0.25
"""Of the vectors' typical length. Nearer neighbours than that are found too, with more vectors compared."""
BLOCK_ROWS = 4096


def usable(vector: str = "vector"):
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of rows that repeat an id, the one with the smallest vector."""
    ids = rows["id"].to_numpy()
    vectors = rows[name].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    repeated = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*vectors.T[::-1], ids)) if repeated else np.argsort(ids)
    order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], vectors[order]


class SortedLines:
    """Vectors of a block, by their order on every line; ids ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.squares = ids, vectors, (vectors ** 2).sum(1)
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        values = (vectors @ self.lines).T
        self.order = np.argsort(values, axis=1)  # int64, which bincount takes without a copy
        self.values = np.take_along_axis(values, self.order, axis=1)

    def windows(self, centres: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """First and end places of every query's window on every line."""
        low = [np.searchsorted(v, c - half, "left") for v, c in zip(self.values, centres.T)]
        high = [np.searchsorted(v, c + half, "right") for v, c in zip(self.values, centres.T)]
        return np.array(low).T, np.array(high).T

    def closest(self, places: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Those of ``places`` that can be among its ``k`` nearest, by a product that rounding can't mislead."""
        if len(places) <= k:
            return places
        apart = self.squares[places] - 2 * (self.vectors[places] @ query)
        return places[apart <= np.partition(apart, k - 1)[k - 1] + 1e-9 * (self.squares[places].max() + query @ query)]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and distances of its ``k`` nearest found, without a vector of its own id."""
        n, centres = len(self.ids), queries @ self.lines
        seen = np.zeros((len(queries), n), np.int16)
        own = np.searchsorted(self.ids, query_ids).clip(max=n - 1) if n else np.zeros(0, int)
        own = np.where(self.ids[own] == query_ids, own, -1)
        low = self.windows(centres, 0.0)[0]
        high = low.copy()
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
        radius, active = FIRST_RADIUS * float(np.sqrt(self.squares.mean())), np.arange(len(queries))
        while len(active):
            new_low, new_high = self.windows(centres[active], HALF_WIDTH * radius)
            going = []
            for q, first, end in zip(active, new_low, new_high):
                if (end - first).sum() < min(k, n) * COLLISIONS:
                    going.append(q)
                    continue
                entries = [o[a:b] for o, a, b in zip(self.order, first, low[q])]
                entries += [o[a:b] for o, a, b in zip(self.order, high[q], end)]
                before = seen[q] >= COLLISIONS
                seen[q] += np.bincount(np.concatenate(entries), minlength=n).astype(np.int16)
                low[q], high[q] = first, end
                new = np.flatnonzero((seen[q] >= COLLISIONS) & ~before)
                new = new[new != own[q]]
                new = self.closest(new, queries[q], k)
                at = np.append(found[q][0], new)
                distance = np.append(found[q][1], np.sqrt(((self.vectors[new] - queries[q]) ** 2).sum(1)))
                best = np.lexsort((self.ids[at], distance))[:k]
                found[q] = at[best], distance[best]
                if not (len(best) == k and found[q][1][-1] <= radius or (end - first).min() == n):
                    going.append(q)
            active = np.array(going, np.int64)
            radius *= WIDEN
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors(id, vector)`` for each of ``queries(id, vector)``.

    ``score`` is the Euclidean distance in double precision, ``rank`` starts
    at 1, ties go to the smaller id. A vector with the query's own id is no
    neighbour of it. Rows without an id, and vectors that are null, empty,
    zero, not finite, or not of the most common length, take no part. Of rows
    that repeat an id, the smallest vector counts. Fewer than ``k`` others
    are all returned.
    """
    vectors = saved(vectors.select("id", "vector").filter(F.col("id").isNotNull() & usable()), "neighbour-vectors")
    queries = queries.select("id", "vector").filter(F.col("id").isNotNull() & usable())
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = common or (0, 0)
    vectors, queries = (df.filter(F.size("vector") == size) for df in (vectors, queries))
    blocks, chunks = 1 + n // BLOCK_ROWS, 1 + queries.count() // BLOCK_ROWS

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select("id", F.col("vector").alias("query"), F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"),
                          numbers(blocks).alias("block"))
    right = vectors.select("id", "vector", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int").alias("block"),
                           numbers(chunks).alias("chunk"))

    def search(some_queries: pa.Table, some_vectors: pa.Table) -> pa.Table:
        found = []
        query_ids = np.zeros(0, np.int64)
        if some_queries.num_rows and some_vectors.num_rows:
            query_ids, matrix = _matrix(some_queries, "query")
            index = SortedLines(*_matrix(some_vectors, "vector"))
            found = [(index.ids[at], distance) for at, distance in index.search(query_ids, matrix, k)]
        ids, distances = (np.concatenate([np.zeros(0, kind), *[f[i] for f in found]]) for i, kind in enumerate((np.int64, float)))
        return pa.table({"query_id": np.repeat(query_ids, [len(f[0]) for f in found]).astype(np.int64),
                         "vec_id": ids.astype(np.int64), "score": distances})

    found = (left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.filter(F.col("id") % every == 0), k)
