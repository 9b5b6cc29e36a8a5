"""Decoding jobs over whole logs agree with a brute-force decoder."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from conftest import data_dir
from tributary.plans import logs
from tributary.plans import messages as jobs

FOLDERS = ["sf0.01", "odd"]


def by_id(df):
    return {(r.topic, r.partition, r.offset): r for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_lenient_decoders(spark, folder):
    root = data_dir(folder)
    want = brute.lenient(root)
    got = by_id(jobs.decode_lenient(spark, root))
    assert len(got) == len(brute.load(root, "click_log"))
    for key, rec in want.items():
        assert (None if got[key].event is None else dict(got[key].event)) == rec
    bad = by_id(jobs.decode_bad_records(spark, root))
    nulls = {(m["topic"], m["partition"], m["offset"]) for m in brute.load(root, "click_log") if m["value"] is None}
    for key, rec in want.items():
        row = bad[key]
        if rec is None:
            assert row.decode_error == ("null_value" if key in nulls else "decode_failed")
            assert row.event_id is None and row.page is None
        else:
            assert row.decode_error is None and row.event_id == rec["event_id"]
    cols = jobs.map_to_columns(spark, root)
    assert cols.columns == ["event_id", "user", "action", "timestamp", "company", "page"]
    assert cols.count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolved_decoders(spark, folder):
    root = data_dir(folder)
    want = brute.resolve(root)
    evolved = by_id(jobs.decode_evolved(spark, root))
    assert set(evolved) == {k for k, (reason, _) in want.items() if reason is None}
    for key, row in evolved.items():
        assert row.asDict() == {"topic": key[0], "partition": key[1], "offset": key[2], **want[key][1]}
    typed = by_id(jobs.decode_typed(spark, root))
    log = {(m["topic"], m["partition"], m["offset"]): m["value"] for m in brute.load(root, "click_log")}
    assert set(typed) == {k for k, (r, _) in want.items()
                          if r is None and log[k][1:5] == (3).to_bytes(4, "big")}
    report = {(r.topic, r.partition, r.reason): (r.messages, r.first_offset, r.last_offset)
              for r in jobs.decode_error_report(spark, root).collect()}
    expected = {}
    for (t, p, o), (reason, _) in want.items():
        if reason is not None:
            n, lo, hi = expected.get((t, p, reason), (0, o, o))
            expected[(t, p, reason)] = (n + 1, min(lo, o), max(hi, o))
    assert report == expected
    quarantine = by_id(jobs.quarantine_bad_messages(spark, root))
    assert {k: r.reason for k, r in quarantine.items()} == {
        k: reason for k, (reason, _) in want.items() if reason not in (None, "null_value")}
    for k, r in quarantine.items():
        assert bytes(r.value) == log[k]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reencode_to_latest(spark, folder):
    root = data_dir(folder)
    want = brute.resolve(root)
    latest, writers = brute.registry(root)
    out = by_id(jobs.reencode_to_latest(spark, root))
    log = {(m["topic"], m["partition"], m["offset"]): m for m in brute.load(root, "click_log")}
    assert len(out) == len(log)
    for key, row in out.items():
        reason, rec = want[key]
        if reason is None:
            value = bytes(row.value)
            assert value[:5] == bytes([0, 0, 0, 0, 3])
            assert brute.read_record(value, 5, latest) == rec
        else:
            assert (None if row.value is None else bytes(row.value)) == log[key]["value"]
        assert row.key == log[key]["key"] or bytes(row.key) == log[key]["key"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_tombstoned(spark, folder):
    root = data_dir(folder)
    want = brute.resolve(root)
    log = brute.load(root, "click_log")
    deleted_at = {}
    for m in log:
        if m["key"] is not None and m["value"] is None:
            k = (m["topic"], m["partition"], m["key"])
            deleted_at[k] = max(deleted_at.get(k, -1), m["offset"])
    keep = set()
    for m in log:
        key = (m["topic"], m["partition"], m["offset"])
        if want[key][0] is None:
            d = deleted_at.get((m["topic"], m["partition"], m["key"]))
            if d is None or d < m["offset"]:
                keep.add(key)
    assert set(by_id(jobs.delete_tombstoned_events(spark, root))) == keep


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_statistics(spark, folder):
    root = data_dir(folder)
    want = brute.resolve(root)
    log = {(m["topic"], m["partition"], m["offset"]): m for m in brute.load(root, "click_log")}
    lags = {}
    for key, (reason, rec) in want.items():
        if reason is None:
            ts = log[key]["timestamp"]
            millis = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
            lags.setdefault(key[:2], []).append(millis - rec["timestamp"])
    exact = {(r.topic, r.partition): r for r in jobs.event_lag_stats(spark, root).collect()}
    approx = {(r.topic, r.partition): r for r in jobs.approx_lag_quantiles(spark, root).collect()}
    assert set(exact) == set(lags) == set(approx)
    for g, values in lags.items():
        values.sort()
        n = len(values)

        def lower_quantile(p):
            return next(v for i, v in enumerate(values) if (i + 1) * 100 >= p * n)
        r = exact[g]
        assert (r.messages, r.min_lag_ms, r.max_lag_ms) == (n, values[0], values[-1])
        assert r.p50_lag_ms == lower_quantile(50) and r.p99_lag_ms == lower_quantile(99)
        a = approx[g]
        assert a.messages == n
        for p, v in ((0.5, a.p50_lag_ms), (0.9, a.p90_lag_ms), (0.99, a.p99_lag_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_maintenance(spark, folder):
    root = data_dir(folder)
    log = brute.load(root, "click_log")
    last = {}
    for m in log:
        if m["key"] is None:
            continue
        k = (m["topic"], m["partition"], m["key"])
        if k not in last or m["offset"] > last[k]["offset"]:
            last[k] = m
    want = {(m["topic"], m["partition"], m["offset"]) for m in last.values() if m["value"] is not None}
    assert set(by_id(logs.compact_by_key(spark, root))) == want

    cut = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    starts = {}
    for m in log:
        if m["timestamp"] >= cut:
            k = (m["topic"], m["partition"])
            starts[k] = min(starts.get(k, m["offset"]), m["offset"])
    replay = [(m["topic"], m["partition"], m["offset"]) for m in log
              if (m["topic"], m["partition"]) in starts and m["offset"] >= starts[(m["topic"], m["partition"])]]
    got = [(r.topic, r.partition, r.offset) for r in logs.replay_from_time(spark, root).collect()]
    assert sorted(got) == sorted(replay)

    commits = [c for c in brute.load(root, "consumer_commits") if c["group_id"] == "clicks-ingest"]
    pos = {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], c["committed_offset"])):
        pos[(c["topic"], c["partition"])] = c["committed_offset"]
    resumed = [(m["topic"], m["partition"], m["offset"]) for m in log
               if m["offset"] >= pos.get((m["topic"], m["partition"]), -1 << 62)]
    got = [(r.topic, r.partition, r.offset) for r in logs.resume_from_commits(spark, root).collect()]
    assert sorted(got) == sorted(resumed)


def test_publish_and_encode_round_trip(spark, sf0001):
    import zlib
    root = sf0001
    latest, writers = brute.registry(root)
    history = {r["event_id"]: r for r in brute.load(root, "click_history")}
    published = logs.publish_events(spark, root).collect()
    assert len(published) == len(brute.load(root, "click_history"))
    offsets = {}
    for r in published:
        key = bytes(r.key)
        assert r.topic == "clickstream" and r.partition == zlib.crc32(key) % 3
        rec = brute.read_record(bytes(r.value), 5, latest)
        h = history[key.decode()]
        assert bytes(r.value)[:5] == bytes([0, 0, 0, 0, 3])
        assert (rec["event_id"], rec["user"], rec["action"], rec["company"], rec["page"]) == \
            (h["event_id"], h["user"], h["action"], h["company"], h["page"])
        offsets.setdefault(r.partition, []).append(r.offset)
    for values in offsets.values():
        assert len(values) == len(set(values))
    for version in (1, 2, 3):
        fields = brute.registry(root)[1][version]
        for r in jobs.encode_messages(spark, root, version).collect():
            value = bytes(r.value)
            assert value[:5] == bytes([0]) + version.to_bytes(4, "big")
            rec = brute.read_record(value, 5, fields)
            assert rec["event_id"] == r.event_id and set(rec) == {f["name"] for f in fields}
