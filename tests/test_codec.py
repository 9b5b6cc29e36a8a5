"""Framing, encoding and the two decoders, on small hand-made messages.

The golden bodies are Avro binary written by the Apache Avro Java library for
ClickEvent records (version 2 unless noted); the headers frame them.
"""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.avro_arrow import write_records
from tributary.sources.registry import parse_record_schema
from tributary.operators import decode as dec
from tributary.operators import messages as msg
from tributary.sources.registry import Registry, SubjectVersion
from tributary.sources.tables import ENVELOPE_SCHEMA

FIELDS_V1 = [{"name": "event_id", "type": "string"}, {"name": "user", "type": "string"},
             {"name": "action", "type": "string"}, {"name": "timestamp", "type": "long"}]
FIELDS_V2 = FIELDS_V1 + [{"name": "company", "type": "string", "default": ""}]
FIELDS_V3 = FIELDS_V2 + [{"name": "page", "type": ["null", "string"], "default": None}]


def schema_text(fields):
    return json.dumps({"type": "record", "name": "ClickEvent", "fields": fields})


def registry(latest: int = 3) -> Registry:
    texts = {1: FIELDS_V1, 2: FIELDS_V2, 3: FIELDS_V3}
    return Registry(tuple(SubjectVersion("clickstream-value", v, v, schema_text(texts[v]))
                          for v in range(1, latest + 1)))


# Golden bodies: e1/user1/click/1704067200123/google (v2), e2/user2/scroll/
# 1704067201000/microsoft (v2), e3/user1/click/1704067202000 (v1),
# e4/user2/click/1704067203000/google//home (v3), e5/é/Click/-1/"" (v2).
G1 = "0465310a75736572310a636c69636bf6d18fa598630c676f6f676c65"
G2 = "0465320a75736572320c7363726f6c6cd0df8fa59863126d6963726f736f6674"
G3 = "0465330a75736572310a636c69636ba0ef8fa59863"
G4 = "0465340a75736572320a636c69636bf0fe8fa598630c676f6f676c65020a2f686f6d65"
G5 = "04653504c3a90a436c69636b0100"


def framed(schema_id: int, body_hex: str) -> bytes:
    return bytes([0]) + schema_id.to_bytes(4, "big") + bytes.fromhex(body_hex)


def log_frame(spark, values):
    rows = [(b"k%d" % i, v, "clickstream", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_frame_parts(spark):
    df = log_frame(spark, [framed(2, G1), None, b"\x00\x00\x00", framed(7, "")])
    got = {r.offset: (r.magic, r.schema_id, r.body) for r in msg.split_frame(df).collect()}
    assert got[0] == (0, 2, bytes.fromhex(G1))
    assert got[1] == (None, None, None)
    assert got[2] == (None, None, None)
    assert got[3] == (0, 7, b"")


def test_lenient_decoder_table(spark):
    reg = registry(latest=2)
    values = [framed(2, G1), framed(2, G2), framed(1, G3), framed(3, G4), framed(2, G5), framed(2, G1),
              None, b"", framed(2, "")[:5], framed(2, G1)[:-3],
              b"\x01" + framed(2, G1)[1:], bytes([0, 0, 0, 0, 99]) + bytes.fromhex(G1)]
    out = dec.decode_lenient_columns(log_frame(spark, values), reg.record_schema(), keep=["offset"])
    got = {r.offset: r for r in out.collect()}
    assert len(got) == len(values)
    assert (got[0].event_id, got[0].timestamp, got[0].company) == ("e1", "1704067200123", "google")
    assert got[1].company == "microsoft"
    assert got[2].event_id is None and got[2].decode_error == "decode_failed"
    assert (got[3].event_id, got[3].company) == ("e4", "google")
    assert (got[4].user, got[4].action, got[4].timestamp, got[4].company) == ("é", "Click", "-1", "")
    assert got[5].event_id == "e1"
    assert got[6].decode_error == "null_value" and got[6].user is None
    for i in (7, 8, 9):
        assert got[i].decode_error == "decode_failed" and got[i].event_id is None
    assert got[10].event_id == "e1" and got[11].event_id == "e1"


def test_resolved_decoder_reasons(spark):
    reg = registry(latest=3)
    values = [framed(2, G1), framed(1, G3), framed(3, G4), None, b"\x00\x00", b"\x01" + framed(2, G1)[1:],
              framed(99, G1), framed(2, G1)[:-3], framed(2, "")]
    out = dec.decode_resolved(log_frame(spark, values), reg, reader_version=2, keep=["offset"],
                              on_error="mark")
    got = {r.offset: r for r in out.collect()}
    assert (got[0].event_id, got[0].timestamp, got[0].company, got[0].reason) == ("e1", 1704067200123, "google", None)
    assert (got[1].event_id, got[1].company, got[1].reason) == ("e3", "", None)
    assert (got[2].event_id, got[2].company, got[2].reason) == ("e4", "google", None)
    assert [got[i].reason for i in range(3, 9)] == [
        "null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body", "bad_body"]


def test_resolved_decoder_fails_by_default(spark):
    reg = registry(latest=2)
    df = log_frame(spark, [framed(2, G1), framed(2, G1)[:-3]])
    with pytest.raises(Exception, match="undecodable"):
        dec.decode_resolved(df, reg, keep=["offset"]).collect()
    # a NULL value is a deletion, not an error
    assert dec.decode_resolved(log_frame(spark, [None]), reg, keep=["offset"]).count() == 1


def test_encoder_matches_golden_bytes(spark):
    reg = registry(latest=3)
    rows = [("e1", "user1", "click", 1704067200123, "google", None),
            ("e5", "é", "Click", -1, "", None),
            ("e4", "user2", "click", 1704067203000, "google", "/home")]
    df = spark.createDataFrame(rows, "event_id string, user string, action string, timestamp bigint, "
                                     "company string, page string")
    v2 = {r.event_id: bytes(r.value) for r in msg.encode_events(df, reg, version=2).collect()}
    assert v2["e1"] == framed(2, G1)
    assert v2["e5"] == framed(2, G5)
    v3 = {r.event_id: bytes(r.value) for r in msg.encode_events(df, reg, version=3).collect()}
    assert v3["e4"] == framed(3, G4)


def test_varint_extremes():
    import pyarrow as pa
    values = [0, -1, 1, 63, -64, 64, 2 ** 31, -(2 ** 63), 2 ** 63 - 1]
    schema = parse_record_schema(schema_text([{"name": "n", "type": "long"}]))
    got = [bytes(b) for b in write_records([pa.array(values, type=pa.int64())], schema).to_pylist()]
    for v, b in zip(values, got):
        z = (v << 1) ^ (v >> 63)
        z &= (1 << 64) - 1
        want = bytearray()
        while True:
            if z < 0x80:
                want.append(z)
                break
            want.append((z & 0x7F) | 0x80)
            z >>= 7
        assert b == bytes(want), v


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text, st.integers(-(2 ** 63), 2 ** 63 - 1), text,
                          st.one_of(st.none(), text)), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    reg = registry(latest=3)
    schema = "event_id string, user string, action string, timestamp bigint, company string, page string"
    df = spark.createDataFrame(rows, schema)
    encoded = msg.encode_events(df, reg).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = dec.decode_resolved(encoded, reg, keep=["offset"])
    got = sorted((tuple(r)[2:-1] for r in decoded.collect()), key=repr)
    assert got == sorted(rows, key=repr)
    lenient = dec.decode_lenient_columns(encoded, reg.record_schema(), keep=["offset"])
    assert lenient.where(F.col("decode_error").isNull()).count() == len(rows)


def test_stringify_and_map_columns(spark):
    reg = registry(latest=3)
    df = log_frame(spark, [framed(3, G4), None])
    events = msg.decode_lenient(df, reg)
    cols = msg.map_to_columns(events, reg).collect()
    assert sorted((r.event_id, r.page) for r in cols if r.event_id) == [("e4", "/home")]
    assert sum(1 for r in cols if r.event_id is None) == 1
    decoded = msg.decode_evolved(df, reg)
    pairs = {(r.field, r.text) for r in msg.stringify_record(decoded, reg.record_schema().names).collect()}
    assert ("timestamp", "1704067203000") in pairs and ("page", "/home") in pairs


def test_results_do_not_depend_on_batch_size(spark, odd):
    from tributary.plans import messages as jobs
    key = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = sorted(map(tuple, jobs.decode_bad_records(spark, odd).collect()), key=repr)
    typed = sorted(map(tuple, jobs.decode_evolved(spark, odd).collect()), key=repr)
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        assert sorted(map(tuple, jobs.decode_bad_records(spark, odd).collect()), key=repr) == want
        assert sorted(map(tuple, jobs.decode_evolved(spark, odd).collect()), key=repr) == typed
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", key)


def test_length_near_the_largest_integer_is_a_bad_body(spark):
    reg = registry(latest=3)
    huge = bytes([0, 0, 0, 0, 3]) + b"\xfe" + b"\xff" * 8 + b"\x01"  # a text length of 2^63 - 1
    log = log_frame(spark, [huge])
    assert dec.decode_resolved(log, reg, keep=[], on_error="mark").first().reason == "bad_body"
    assert dec.decode_lenient_columns(log, reg.record_schema(), keep=[]).first().decode_error == "decode_failed"


def test_schemas_that_are_no_flat_record_only_fail_their_own_messages(spark):
    nested = schema_text([{"name": "tags", "type": {"type": "array", "items": "string"}}])
    reg = Registry(registry(latest=3).rows + (SubjectVersion("other-value", 1, 4, '"string"'),
                                              SubjectVersion("tags-value", 1, 5, nested)))
    log = log_frame(spark, [framed(2, G1), framed(4, G1), framed(5, G1), framed(6, G1)])
    got = {r.offset: r.reason for r in dec.decode_resolved(log, reg, keep=["offset"], on_error="mark").collect()}
    assert got == {0: None, 1: "bad_body", 2: "bad_body", 3: "unknown_schema"}


def test_typed_decoders_fail_on_bad_bodies_by_default(spark):
    log = log_frame(spark, [framed(3, G1)[:-3]])
    for decode in (msg.decode_typed, msg.decode_evolved):
        with pytest.raises(Exception, match="undecodable message"):
            decode(log, registry(latest=3)).collect()
