"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tributary.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], fanout: int = 2) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for each node its siblings left and right by level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // fanout * fanout
            steps[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], steps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_manifest_matches_a_plain_tree(spark, folder):
    root = data_dir(folder)
    rows = spark.read.parquet(f"{root}/documents.parquet").collect()

    def leaf(r, more=0):
        n = None if r.n_chars is None else r.n_chars + more
        return h(*map(field, (r.doc_id, r.source, r.lang, n, r.text)))

    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = [sorted((r for r in rows if r.lang == lang), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
             for lang in langs]
    trees = [climb([leaf(r) for r in part]) for part in parts]
    top, upper = climb([t[0] for t in trees])
    want = []
    for part, (subroot, steps), above in zip(parts, trees, upper):
        for r, own in zip(part, steps):
            proof = own + above
            node = leaf(r, r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0)
            for before, after in proof:
                node = h(before, node, after)
            want.append((r.doc_id, leaf(r), subroot, top, h(*[a + b for a, b in proof]), node, node == top))
    got = [tuple(r) for r in manifest.document_manifest(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert 0 < sum(not r[-1] for r in got) < len(got) / 4


@pytest.mark.parametrize("n, fanout", [(0, 2), (1, 2), (2, 3), (700, 3), (600, 2)])
def test_any_size_and_fanout(spark, n, fanout):
    leaves = spark.range(n).select(F.col("id").alias("row_id"), F.lit(None).cast("string").alias("part"),
                                   F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(5).alias("tree"))
    got = manifest.manifest(leaves, fanout).orderBy("row_id").collect()
    if not n:
        assert got == []
        return
    top, steps = climb([h(str(i)) for i in range(n)], fanout)
    assert [(r.subroot, r.root, r.tree, [tuple(s) for s in r.steps]) for r in got] == [(top, top, 5, s) for s in steps]
