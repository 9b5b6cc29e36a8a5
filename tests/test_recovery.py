"""Failed messages, the mirrored topic and the first start of a latest scan."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from tributary.plans import history, messages, streams
from tributary.session import work_dir
from tributary.sources import lake, tables
from tributary.sources.registry import load_registry
from tributary.sources.tables import ENVELOPE_SCHEMA
from tributary.streaming import jobs, runner

NAMES = ["event_id", "user", "action", "timestamp", "company", "page"]


def text(record):
    return tuple(None if record[n] is None else str(record[n]) for n in NAMES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_messages_are_reported_and_recovered(spark, folder):
    root = data_dir(folder)
    own = brute.resolve(root)
    want = set()
    for key, record in brute.lenient(root).items():
        reason, found = own[key]
        if record is None and reason != "null_value":
            want.add((*key[1:], reason or "other_schema", *(text(found) if found else [None] * 6)))
    got = streams.recover_failed_messages(spark, root).drop("topic").collect()
    assert len({r[2] for r in want}) >= 3 and set(map(tuple, got)) == want


def test_recovered_rows_join_the_ingested_ones_once(spark, sf0001):
    registry, run = load_registry(tables.schema_versions(spark, sf0001)), work_dir(spark, "recovery-test")
    rows, report = lake.ChangelogTable(spark, f"{run}/text"), lake.ChangelogTable(spark, f"{run}/report")
    for _ in range(2):
        log = streams.log_stream(spark, sf0001)
        runner.finish(jobs.run_text_ingestion(log, registry, rows, f"{run}/a", mode=runner.CATCH_UP))
        runner.finish(jobs.run_failure_report(log, registry, report, f"{run}/b", recover_into=rows, mode=runner.CATCH_UP))
    failed = report.read(jobs.failure_schema(registry))
    recovered = failed.where("reason = 'other_schema'").count()
    assert recovered and failed.count() == failed.select("topic", "partition", "offset").distinct().count()
    stored = rows.read(jobs.text_events(tables.click_log(spark, sf0001), registry).schema)
    assert stored.count() == tables.click_log(spark, sf0001).count() + recovered


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mirror_equals_the_compacted_log(spark, folder):
    root = data_dir(folder)
    registry, run = load_registry(tables.schema_versions(spark, root)), work_dir(spark, "mirror-test")
    newest, own = {}, brute.resolve(root)
    for r in brute.load(root, "click_log"):
        reason, record = own[r["topic"], r["partition"], r["offset"]]
        if r["key"] is not None and (reason is None or r["value"] is None):
            newest[r["partition"], r["key"]] = max(newest.get((r["partition"], r["key"]), (-1, None)), (r["offset"], record),
                                                   key=lambda x: x[0])
    want = {(p, k, offset, *[record[n] for n in NAMES]) for (p, k), (offset, record) in newest.items() if record}
    table, log = lake.ChangelogTable(spark, f"{run}/mirror"), tables.click_log(spark, root)
    for step in range(2):
        log.where(F.col("offset") % 2 == step).write.mode("append").parquet(f"{run}/log")
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{run}/log")
        runner.finish(jobs.run_upserts(jobs.newest_events(stream, registry), table, f"{run}/progress", mode=runner.CATCH_UP))
    got = [(r.partition, bytes(r.key), r.offset, *[r[n] for n in NAMES]) for r in jobs.read_mirror(table, registry).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_router_gives_each_message_to_one_side(spark, folder):
    root = data_dir(folder)
    typed = messages.quarantine_typed_rows(spark, root)
    want = Counter(text(record) for reason, record in brute.resolve(root).values() if reason is None)
    assert Counter(text(r.asDict()) for r in typed.collect()) == want


def test_a_start_that_died_is_the_first_start_again(spark):
    base = work_dir(spark, "first-start-test")
    row = (None, None, "t", 0, 1, None, 0)
    spark.createDataFrame([row], ENVELOPE_SCHEMA).write.parquet(f"{base}/log")
    # What a start leaves if it dies while it records: the hidden file that was to be renamed.
    lake.create_text(spark, f"{base}/.progress-start-offsets.json.0.tmp", "[[")

    def run(offset=None):
        runner.finish(jobs.run_latest_scan(spark, f"{base}/log", f"{base}/out", f"{base}/progress", mode=runner.CATCH_UP))
        if offset:
            spark.createDataFrame([(*row[:4], offset, *row[5:])], ENVELOPE_SCHEMA).write.mode("append").parquet(f"{base}/log")
    for offset in (2, 3, None):
        run(offset)
    assert sorted(r.offset for r in spark.read.parquet(f"{base}/out").collect()) == [2, 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_text_rows_name_the_first_failing_column(spark, folder):
    root = data_dir(folder)

    def failing(r):
        for name in NAMES[:4]:
            if r[name] is None:
                return name
        stamp = r["timestamp"]
        if not re.fullmatch("-?[0-9]+", stamp, re.ASCII) or not -62135596800000 <= int(stamp) < 253402300800000:
            return "timestamp"

    want = Counter((*[r[n] for n in NAMES], failing(r)) for r in brute.load(root, "click_events_text") if failing(r))
    assert Counter(map(tuple, history.text_event_rejects(spark, root).collect())) == want
