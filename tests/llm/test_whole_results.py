"""Nothing is lost: archives, clean documents and texts with very long blanks."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import decontamination, warc
from tributary.llm.tokens import Encoder, read_tokenizer
from tributary.session import work_dir


def test_every_record_of_payloads_ending_in_line_ends(spark):
    n = 200_000
    end = F.element_at(F.array(*map(F.lit, ("\r\n", "\r\n\r\n", "\r", "\n"))), (F.col("id") % 4 + 1).cast("int"))
    pages = spark.range(n, numPartitions=8).select(F.col("id").alias("record_id"), F.lit("u").alias("url"),
                                                   F.concat(F.lit("page "), F.expr("repeat('x', id % 90)"), end).alias("payload"))
    path = work_dir(spark, "line-end-archives")
    warc.write_archives(warc.resolve_revisits(pages), path, "2026-01-01T00:00:00Z")
    got = warc.read_archives(spark, path).select(F.regexp_extract("record_id", r"\d+", 0).cast("long").alias("record_id"), "payload")
    assert got.count() == n
    assert got.exceptAll(pages.select("record_id", "payload")).count() == 0


def test_bytes_that_are_no_record_are_an_error():
    record = b"WARC-Record-ID: <urn:record:1>\r\nContent-Length: 4\r\n\r\nabcd"
    follows = b"\r\n\r\nWARC/1.1\r\n" + record
    assert [b for _, b in warc._complete(iter([record + follows + follows + b"\r\n\r\n"]))] == [b"abcd"] * 3
    for bad in (record + b"more", b"no header at all", record[:-1]):
        with pytest.raises(ValueError):
            list(warc._complete(iter([bad])))


def test_clean_texts_stay_beside_leaks_of_the_same_id(spark):
    item = " ".join(f"w{i}" for i in range(30))
    rows = [(1, item), (1, "clean one"), (None, f"before {item}"), (None, "clean two"), (2, None), (3, "clean one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.without_leaks(docs, items).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, "clean one"), (None, "clean two"), (2, None), (3, "clean one")], key=repr)


def test_ids_equal_the_tokenizers_library_also_for_long_blanks():
    spec = read_tokenizer(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_str(spec.decode())
    encoder = Encoder(spec)
    for text in ("", "a  b\n\n c é 日本 don't <|endoftext|> 12", "x" + " " * 1_000_000 + "y", " \t\n" * 50_000):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_ids_of_many_texts_equal_the_tokenizers_library():
    spec = read_tokenizer(os.environ["TOKENIZER_DIR"])
    library, rng = Tokenizer.from_str(spec.decode()), random.Random(5)
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u3000", "  ", "a", "Bc", "'s", "12", "é", "日本", "...", "<|endoftext|>", " x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5000)]
    got = Encoder(spec).ids_of_all(pa.array([*texts, None]))
    assert [ids.tolist() for ids in got] == [*(library.encode(t, add_special_tokens=False).ids for t in texts), []]
