"""A training corpus from raw documents, as five stages.

Toxic documents go, then lines that many documents share, then near copies of
a document, then documents that quote a benchmark; what is left is packed into
training sequences. Each stage takes ``(spark, docs, root)`` and works on all
that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.decontamination import without_leaks
from tributary.llm.line_dedup import drop_shared_lines
from tributary.llm.near_dedup import without_near_duplicates
from tributary.llm.packing import pack
from tributary.llm.tokens import read_tokenizer
from tributary.llm.toxicity import without_toxic
from tributary.llm.work import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_leaks(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces with their token ids; the tokenizer lies in the folder that ``TOKENIZER_DIR`` names."""
    return pack(docs, read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
