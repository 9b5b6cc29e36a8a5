"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Rows are the leaves. Conditional aggregates over the children of one parent
spread their digests into as many columns as a parent has children. All
columns together are hashed to the parent; all but a child's own are its
siblings, the proof's step at that level. Eight levels of such aggregates run
on one exchange and one sort, since the places of the higher levels are
prefixes of the sort order. Only the digests of the blocks' tops go on, so
each further pass has 256 times fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.work import table
from tributary.operators.ranking import with_positions
from tributary.session import broadcast_if_small, saved

FANOUT = 2
BLOCK = 256
"""At most this many nodes under one top of a pass."""

STEPS = "array<struct<before:string,after:string>>"
"""The siblings left and right of a node at each level, their digests joined."""


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def encoded(value: Column) -> Column:
    """A field for hashing: ``-`` for null, else its UTF-8 bytes, told apart from the next field by their number."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def _level(nodes: DataFrame, level: int, levels: int, fanout: int) -> DataFrame:
    """Replace ``node`` by its parent and add the siblings to ``steps``.

    Slots above ``level`` name the parent. A tree that has come down to one
    node keeps it.
    """
    parent = Window.partitionBy("tree", "block", *[f"slot{i}" for i in reversed(range(level + 1, levels))])
    slot, many = F.col(f"slot{level}"), F.col("width") > 1
    children = [f"child{i}" for i in range(fanout)]
    spread = nodes.select("*", *[F.max(F.when(slot == i, F.col("node"))).over(parent).alias(c)
                                 for i, c in enumerate(children)])
    before = F.concat_ws("", *[F.when(slot > i, F.col(c)) for i, c in enumerate(children)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(c)) for i, c in enumerate(children)])
    return spread.select(
        *[c for c in nodes.columns if c not in ("node", "width", "steps")],
        F.when(many, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("node")).alias("node"),
        F.ceil(F.col("width") / fanout).alias("width"),
        F.when(many, F.concat("steps", F.array(F.struct(before.alias("before"), after.alias("after")))))
        .otherwise(F.col("steps")).alias("steps"))


def tree_paths(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``tree, position, row, top, steps`` for ``nodes(tree, position, width, node, row)``.

    ``position`` counts the ``width`` nodes of a tree from 0. ``top`` is the
    tree's last remaining digest, ``steps`` the node's siblings from its own
    level up. ``tree`` is not null.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    size = fanout ** levels
    slots = {f"slot{i}": F.expr(f"position div {fanout ** i} % {fanout}") for i in range(levels)}
    placed = nodes.select("tree", "position", "row", "node", F.col("width").cast("long").alias("width"),
                          F.expr(f"position div {size}").alias("block"), F.array().cast(STEPS).alias("steps")).withColumns(slots)
    placed = placed.repartition("tree", "block").sortWithinPartitions("tree", "block", *reversed(list(slots)))
    for level in range(levels):
        placed = _level(placed, level, levels, fanout)
    found = saved(placed.select("tree", "position", "block", "width", "row", "node", "steps"), "manifest-paths")
    if not found.filter("width > 1").head(1):
        return found.select("tree", "position", "row", F.col("node").alias("top"), "steps")
    tops = found.filter(f"position % {size} = 0").select("tree", F.col("block").alias("position"), "width", "node",
                                                         F.lit(None).alias("row"))
    above = tree_paths(tops, fanout).select("tree", F.col("position").alias("block"), "top", F.col("steps").alias("above"))
    return (found.join(above, ["tree", "block"])
            .select("tree", "position", "row", "top", F.concat("steps", "above").alias("steps")))


def manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps``, the proof, to ``leaves(row_id, part, leaf)``.

    Rows of a ``part`` (null is one too) are ordered by ``row_id``, nulls
    first, then by ``leaf``, so repeated rows change no digest. Every
    ``fanout`` neighbours are hashed together until one is left, the part's
    ``subroot``; the subroots, ordered by part, lead to the ``root`` alike. A
    single leaf is its own subroot. No leaves give no rows. Other columns are
    kept, but for those of the three added names.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    ranked = with_positions(leaves.select("row_id", "leaf", tree.alias("tree"), F.struct("*").alias("row")),
                            ["tree"], ["row_id", "leaf"])
    widths = broadcast_if_small(ranked.groupBy("tree").agg(F.count("*").alias("width")))
    paths = tree_paths(ranked.join(widths, "tree").withColumnRenamed("leaf", "node"), fanout)
    subroots = saved(with_positions(paths.filter("position = 0").select("tree", "top", F.lit(0).alias("all")), ["all"], ["tree"]),
                     "manifest-subroots")
    upper = tree_paths(subroots.select(F.lit("").alias("tree"), "position", F.lit(subroots.count()).alias("width"),
                                       F.col("top").alias("node"), F.struct("tree").alias("row")), fanout)
    roots = broadcast_if_small(upper.select("row.tree", F.col("top").alias("root"), F.col("steps").alias("above")))
    return (paths.join(roots, "tree")
            .select(*[F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "steps")],
                    F.col("top").alias("subroot"), "root", F.concat("steps", "above").alias("steps")))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(steps: Column) -> Column:
    """One digest of all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_leaf(n_chars: Column) -> Column:
    """The digest of a document's fields, with ``n_chars`` as given."""
    return digest(*map(encoded, [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the documents, a subtree for each language, and a trial of its proofs.

    For about one document in seven, chosen by a checksum of its id, the
    proof is followed from an altered leaf, with ``n_chars`` one higher, and
    must then miss the root. A null ``n_chars`` stays null and still fits.
    """
    trial = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = saved(table(spark, root, "documents").select(
        F.col("doc_id").alias("row_id"), F.col("lang").alias("part"), document_leaf(F.col("n_chars")).alias("leaf"),
        F.when(trial, document_leaf(F.col("n_chars") + 1)).alias("altered")), "manifest-leaves")
    checked = manifest(leaves).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("steps")))
    return checked.select(F.col("row_id").alias("doc_id"), "leaf", "subroot", "root",
                          siblings_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
