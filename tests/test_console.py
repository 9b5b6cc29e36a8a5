"""Printing micro-batches in full."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.streaming import jobs


def test_every_row_is_printed_in_full_and_sent_compressed(spark, capsys):
    """Rows made up for the test: long values, a line of other letters, NULLs and numbers."""
    rows = spark.range(25_000).repartition(3).select(
        "id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("é" * 150), F.col("id").cast("string"))).alias("a.b"))
    jobs.print_batch(rows, 4)
    lines = capsys.readouterr().out.splitlines()
    assert lines[1] == "Batch: 4" and lines[3] == "id | a.b"
    assert sorted(lines[4:]) == sorted(f"{i} | {'é' * 150 + str(i) if i % 7 else 'NULL'}" for i in range(25_000))
    sent = jobs.packed_rows(rows).agg(F.sum(F.octet_length("rows"))).first()[0]
    assert sent < sum(len(line.encode()) for line in lines) / 10
    jobs.print_batch(rows.limit(0), 5)
    assert len(capsys.readouterr().out.splitlines()) == 4
