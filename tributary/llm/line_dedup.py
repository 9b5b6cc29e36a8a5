"""Line dedup: drop lines that many documents share, keeping one copy of each.

Lines are exploded and normalised, and only a 128-bit hash of each goes
through the shuffle. Hashes found in enough documents come back to the lines
that carry them; each document then loses those positions and its other lines
are joined again in order. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.work import free_name, table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the runs between them, in one pass."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(1), F.size(cuts) - 1),
                       lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1))
    return F.flatten(runs)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``; columns as given.

    ``counts`` names two further columns: the lines before, and those dropped.

    A line is shared if its key has ``min_chars`` code points or more and
    occurs in ``min_documents`` distinct ``doc_id`` values; all its lines go,
    save those of the largest ``doc_id`` that holds it. Rows without an id
    count as one document, smaller than any other. Rows that repeat an id are
    one document for the count. A null text is an empty one: one empty line.
    Every other column, whatever its name, is kept; no row is dropped, and an
    empty table stays one.
    """
    text_hash = F.xxhash64("text")
    lines = (docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(_lines(F.col("text"))))
             .withColumn("key", line_key(F.col("col"))).filter(F.length("key") >= min_chars)
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2"), F.length("key").alias("chars")))
    shared = (lines.select("h1", "h2", "chars", F.struct("doc_id").alias("doc")).groupBy("h1", "h2")
              .agg(F.count_distinct("doc").alias("documents"), F.min("chars").alias("chars"),
                   F.max("doc.doc_id").alias("keeper"))
              .filter(F.col("documents") >= min_documents))
    # The length is a key of the join so that both sides are exchanged for it
    # and a line that most documents hold can be split over many tasks.
    dropped = (lines.join(shared, ["h1", "h2", "chars"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("pos")).alias("dropped")))
    cuts = free_name("cuts", docs)
    cut = dropped.select(F.struct("doc_id", "text_hash", "dropped").alias(cuts))
    joined = docs.join(cut, F.col("doc_id").eqNullSafe(F.col(f"{cuts}.doc_id")) & (text_hash == F.col(f"{cuts}.text_hash")), "left")
    positions = F.col(f"{cuts}.dropped")
    text = F.when(positions.isNull(), F.col("text")).otherwise(F.array_join(_without(_lines(F.col("text")), positions), "\n"))
    sizes = (F.size(_lines(F.col("text"))), F.coalesce(F.size(positions), F.lit(0)))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in (counts or ())),
                         *(size.cast("long").alias(name) for size, name in zip(sizes, counts or ())))


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the hash of what is left."""
    kept = drop_shared_lines(table(spark, root, "documents").select("doc_id", "text"), counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
