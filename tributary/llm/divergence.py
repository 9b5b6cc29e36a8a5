"""How the sources of a language differ in their words.

Every term of a language gets a smoothed share in the language and in each of
its sources. Two reports follow: how far any two sources lie apart over all
terms, and the terms by which a source exceeds its language most.

The second report is a top list over a score that needs corpus-wide totals.
A term can't reach the list if as many others as the list is long have a
count in the source at least as high, a count in the language at most as
high, and stand earlier in the order of ties. So every partition keeps only
its skyband, the terms with fewer such rivals, before any score is computed;
the few that remain are then ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.words import NOT_LETTERS, find_words, text_slices
from tributary.llm.work import table
from tributary.session import broadcast_if_small, saved

MIN_DOCUMENTS = 30
"""A language keeps the terms that occur in so many of its documents."""
LISTED = 50
SMOOTHING = 5
SHARES = 1_000_000_000
"""A share is a whole number of this many parts, so sums don't depend on their order."""
SLICE_BYTES = 1 << 20
RUN_BYTES = 8 << 20
"""Texts are counted in runs of about this many bytes, which bounds memory."""
BLOCK_SOURCES = 128
BUCKET_TERMS = 2048
"""Distances are summed for the sources of two blocks over the terms of one bucket at a time."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slice_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and texts for the distinct pairs of group and term in a run of texts."""
    words = find_words(data, offsets, blank=NOT_LETTERS)
    ends = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(words.ends - words.starts, out=ends[1:])
    letters = _LOWER[data[~NOT_LETTERS[data]]]
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = terms.dictionary_encode()
    code, size = coded.indices.to_numpy(), max(1, len(coded.dictionary))
    in_text, times = np.unique(words.rows * size + code, return_counts=True)
    pairs, place, texts = np.unique(groups[in_text // size] * size + in_text % size, return_inverse=True, return_counts=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, place, times)
    return pairs // size, coded.dictionary.take(pa.array(pairs % size)), counts, texts


def _combined(parts: list[pa.Table], batch: pa.RecordBatch, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each group and term of ``parts``; ``first`` is a row of the batch for each group."""
    found = pa.concat_tables(parts).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    row = pa.array(first[found["group"].to_numpy()])
    yield from pa.table({"lang": batch.column("lang").take(row), "source": batch.column("source").take(row),
                         "term": found["term"].cast(pa.large_string()), "n": found["n_sum"],
                         "docs": found["docs_sum"]}).to_batches(max_chunksize=1 << 16)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of terms in runs of texts, to be summed.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z are
    lower-cased. Rows that repeat count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = batch.column("lang"), batch.column("source")
            coded = pc.binary_join_element_wise(pc.cast(pc.binary_length(lang), pa.string()), lang, source, " ").dictionary_encode()
            groups = coded.indices.to_numpy()
            first = np.unique(groups, return_index=True)[1]
            parts, size = [], 0
            for start, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                group, term, n, texts = _slice_counts(data, offsets, groups[start:end])
                parts.append(pa.table({"group": group, "term": term, "n": n, "docs": texts}))
                size += len(data)
                if size >= RUN_BYTES:
                    yield from _combined(parts, batch, first)
                    parts, size = [], 0
            if parts:
                yield from _combined(parts, batch, first)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def common_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n, lang_n, first`` for the terms in ``min_documents`` documents of their language.

    ``lang_n`` counts the whole language; ``first`` marks one row for each of
    its terms. All counts of a term meet in one exchange, where the rare ones end.
    """
    term = Window.partitionBy("lang", "term")
    return (term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                    F.sum("docs").over(term).alias("lang_docs"), (F.min("source").over(term) == F.col("source")).alias("first"))
            .filter(F.col("lang_docs") >= min_documents).drop("lang_docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in ``total``, in whole parts, at least 1; exact for counts of any size."""
    wide = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, F.nullif(total + SMOOTHING * terms, F.lit(0)).cast("decimal(19,0)"))


def _first_bytes(terms: pa.Array) -> np.ndarray:
    """The first eight bytes of each term as a number, in the order of the terms."""
    raw = pc.binary_slice(terms.cast(pa.binary()), 0, 8)
    padded = pc.binary_join_element_wise(raw, pa.scalar(bytes(8)), pa.scalar(b""))
    joined = pc.binary_slice(padded, 0, 8).cast(pa.binary(8))
    return np.frombuffer(joined.buffers()[1], ">u8", len(joined), joined.offset * 8).astype(np.uint64)


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """Of ``rows(lang, source, term, n, lang_n)``, those that can be among the first ``k`` of their source.

    Works on each partition for itself and drops a term if ``k`` others of
    the source there have ``n`` as high, ``lang_n`` as low and an earlier
    term. Sorted by ``n``, all such rivals come first, and those that were
    kept are enough to count. Terms that agree in eight bytes count as no
    rivals, which only keeps more. Memory holds one source's skyband.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rivals = None, (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, source = batch.column("lang"), batch.column("source")
            new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1])).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
            lang_n, term = batch.column("lang_n").to_numpy(), _first_bytes(batch.column("term"))
            kept = np.zeros(batch.num_rows, bool)
            for start, end in zip(edges, edges[1:]):
                group = (lang[start].as_py(), source[start].as_py())
                if group != current:
                    current, rivals = group, (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                for at in range(start, end, 512):
                    mine = np.arange(at, min(at + 512, end))
                    beaten = ((rivals[0] <= lang_n[mine, None]) & (rivals[1] < term[mine, None])).sum(1)
                    mine, beaten = mine[beaten < k], beaten[beaten < k]
                    ahead = (lang_n[mine] <= lang_n[mine, None]) & (term[mine] < term[mine, None])
                    mine = mine[beaten + np.tril(ahead, -1).sum(1) < k]
                    kept[mine] = True
                    rivals = (np.append(rivals[0], lang_n[mine]), np.append(rivals[1], term[mine]))
            yield batch.filter(pa.array(kept))

    columns = ["lang", "source", "term", "n", "lang_n"]
    return (rows.select(*columns).sortWithinPartitions("lang", "source", F.desc("n"), "lang_n", "term")
            .mapInArrow(keep, "lang string, source string, term string, n long, lang_n long"))


def _distances(rows: pa.Table) -> pa.Table:
    """For two blocks of sources and a bucket of terms, the summed differences in share of every two sources.

    Rows without a term give a source's share of a term that it lacks.
    """
    lang, low, high = (rows[c][0].as_py() for c in ("lang", "low", "high"))
    absent = rows.filter(pc.is_null(rows["term"]))
    places = absent["place"].to_numpy()
    order = np.argsort(places)
    places, base = places[order], absent["p"].to_numpy()[order]
    known = rows.filter(pc.is_valid(rows["term"]))
    coded = known["term"].combine_chunks().dictionary_encode()
    terms = len(coded.dictionary)
    shares = np.tile(base, (terms, 1))
    shares[coded.indices.to_numpy(), np.searchsorted(places, known["place"].to_numpy())] = known["p"].to_numpy()
    block = places // BLOCK_SOURCES
    left, right, value = [], [], []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero((block == high) & (places > places[i]))
        value.append(np.abs(shares[:, others] - shares[:, [i]]).sum(0))
        left.append(np.full(len(others), places[i]))
        right.append(places[others])
    value = np.concatenate([np.zeros(0, np.int64), *value]).astype(np.int64)
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "a": np.concatenate([np.zeros(0, np.int64), *left]).astype(np.int64),
                     "b": np.concatenate([np.zeros(0, np.int64), *right]).astype(np.int64), "value": value,
                     "terms": np.full(len(value), terms, np.int64)})


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value, terms`` for places ``a < b``: differences summed over ``terms`` terms that either block has."""
    other = F.explode(F.expr(f"sequence(0L, (sources - 1) div {BLOCK_SOURCES})")).alias("other")
    own = F.expr(f"place div {BLOCK_SOURCES}")
    buckets = F.expr(f"1 + terms div {BUCKET_TERMS}")
    key = [F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")]
    present = (shares.select("lang", "term", "place", "p", other, F.pmod(F.xxhash64("term"), buckets).alias("bucket"))
               .select("lang", *key, "bucket", "place", "term", "p"))
    absent = (groups.filter("terms > 0").select("lang", "place", "terms", F.col("p0").alias("p"), other)
              .select("lang", *key, F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1)).alias("bucket"), "place",
                      F.lit(None).cast("string").alias("term"), "p"))
    return (present.unionByName(absent).groupBy("lang", "low", "high", "bucket")
            .applyInArrow(_distances, "lang string, a long, b long, value long, terms long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs(text, lang, source)``.

    Part ``pair``: every other source of the language, by the sum over the
    language's terms of the difference between the two sources' shares; 0
    where the language keeps no term. Part ``term``: the ``listed`` terms of
    the source whose share there exceeds that in the language most. Ranks
    start at 1; ties go by the item's UTF-8 bytes. No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    rows = saved(common_terms(docs, min_documents), "divergence-terms")
    langs = rows.filter("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang")
    groups = broadcast_if_small(
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"])
        .select("*", (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long").alias("place"),
                F.count("*").over(in_lang).alias("sources"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p0")))

    p = share(F.col("n"), F.col("total"), F.col("terms"))
    apart = _source_distances(rows.join(groups, ["lang", "source"]).withColumn("p", p), groups)
    a, b = (groups.select("lang", F.col("source").alias(f"source_{x}"), F.col("place").alias(x), F.col("p0").alias(f"p0_{x}"))
            for x in "ab")
    unseen = F.abs(F.col("p0_a") - F.col("p0_b")) * (F.col("all_terms") - F.coalesce("terms", F.lit(0)))
    both = (a.join(b, "lang").filter("a < b").join(langs.withColumnRenamed("terms", "all_terms"), "lang", "left")
            .join(apart, ["lang", "a", "b"], "left")
            .withColumn("value", F.coalesce(F.coalesce("value", F.lit(0)) + unseen, F.lit(0))))
    pairs = both.select("lang", "value", F.explode(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("ends")).select(
            "lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    excess = p - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (skyband(rows, listed).join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
             .filter("value > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= listed))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_divergence(table(spark, root, "documents"))
