"""Published logs: dense offsets, and generated events that restarts don't change."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from tributary.operators.decode import decode_resolved
from tributary.operators.logops import offset_gap_check
from tributary.plans import logs, streams, tables
from tributary.sources import tables as sources
from tributary.sources.registry import load_registry


def test_published_log_has_no_gaps(spark, odd):
    found = offset_gap_check(logs.publish_events(spark, odd)).collect()
    assert len(found) == 3 and all(r.missing == r.repeated == r.first_offset == 0 for r in found)


def test_stream_publishes_the_generated_events_once(spark, sf0001):
    log = streams.produce_clickstream(spark, sf0001, n=1000, seed=5)
    rows = log.collect()
    for p in range(3):
        mine = sorted((r.offset, r.timestamp) for r in rows if r.partition == p)
        assert [o for o, _ in mine] == list(range(len(mine))) and mine == sorted(mine, key=lambda x: x[1])
    assert all(r.partition == zlib.crc32(r.key) % 3 and r.value[:5] == b"\0\0\0\0\2" for r in rows)
    registry = load_registry(sources.schema_versions(spark, sf0001))
    names = ["event_id", "user", "action", "timestamp", "company"]
    sent = decode_resolved(log.select("value"), registry, keep=[]).select(*names)
    made = tables.generate_events(spark, sf0001, n=1000, seed=5).select(*names)
    assert sent.exceptAll(made).count() == made.exceptAll(sent).count() == 0
    assert log.where(F.col("timestamp").isNull()).count() == 0
