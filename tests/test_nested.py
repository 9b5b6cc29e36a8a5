"""Nested records against bytes written by a plain row-by-row writer."""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
import pytest

from tributary.operators import nested
from tributary.operators.avro_arrow import Frames
from tributary.operators.nested import decode_nested

POINT = {"type": "record", "name": "Point", "fields": [{"name": "x", "type": "long"}, {"name": "note", "type": ["null", "string"]}]}
SCHEMA = {"type": "record", "name": "Visit", "fields": [
    {"name": "name", "type": "string"}, {"name": "first", "type": POINT}, {"name": "last", "type": ["Point", "null"]},
    {"name": "path", "type": {"type": "array", "items": "Point"}},
    {"name": "counts", "type": {"type": "map", "values": {"type": "array", "items": "long"}}},
    {"name": "size", "type": {"type": "enum", "name": "Size", "symbols": ["ONE", "MANY"]}},
    {"name": "mark", "type": {"type": "fixed", "name": "Mark", "size": 3}}, {"name": "share", "type": "double"}]}


def varint(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def text(s: str) -> bytes:
    return varint(len(s.encode())) + s.encode()


def blocks(items: list[bytes], sized: bool) -> bytes:
    """Items in blocks of two; ``sized`` blocks have a negative count and their bytes."""
    out = b""
    for i in range(0, len(items), 2):
        body = b"".join(items[i:i + 2])
        count = len(items[i:i + 2])
        out += (varint(-count) + varint(len(body)) if sized else varint(count)) + body
    return out + varint(0)


def point(p) -> bytes:
    return varint(p["x"]) + (varint(0) if p["note"] is None else varint(1) + text(p["note"]))


def write(r, sized) -> bytes:
    return (b"\0" + struct.pack(">I", 9) + text(r["name"]) + point(r["first"])
            + (varint(1) if r["last"] is None else varint(0) + point(r["last"])) + blocks([*map(point, r["path"])], sized)
            + blocks([text(k) + blocks([*map(varint, v)], not sized) for k, v in r["counts"].items()], sized)
            + varint(["ONE", "MANY"].index(r["size"])) + r["mark"] + struct.pack("<d", r["share"]))


def visits(n: int) -> list[dict]:
    rng = np.random.default_rng(4)

    def spot():
        return {"x": int(rng.integers(-2**40, 2**40)), "note": [None, "", "é日"][rng.integers(3)]}
    return [{"name": f"v{i}", "first": spot(), "last": spot() if i % 3 else None, "path": [spot() for _ in range(i % 6)],
             "counts": {f"k{j}": [int(x) for x in rng.integers(-9, 9, j)] for j in range(i % 4)}, "size": ["ONE", "MANY"][i % 2],
             "mark": bytes([i % 256, 0, 255]), "share": i / 7} for i in range(n)]


def test_every_type_is_read_back(spark):
    rows = visits(200)
    values = [(i, write(r, i % 2 == 0)) for i, r in enumerate(rows)]
    bad = [(1000, None), (1001, b"\0\0"), (1002, b"\1\0\0\0\11x"), (1003, b"\0\0\0\0\10x"), (1004, values[50][1][:-1]),
           (1005, values[50][1][:20]), (1006, values[0][1][:5] + b"\3ab" + b"\xff" * 9)]
    messages = spark.createDataFrame(values + bad, "id long, value binary").repartition(3)
    got = {r.id: r.asDict(recursive=True) for r in decode_nested(messages, json.dumps(SCHEMA), 9, on_error="mark").collect()}
    for i, row in enumerate(rows):
        assert got[i] == {"id": i, **row, "mark": bytearray(row["mark"]), "reason": None}
    reasons = ["null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body", "bad_body", "bad_body"]
    assert [got[i]["reason"] for i, _ in bad] == reasons
    assert all(got[i][f["name"]] is None for i, _ in bad for f in SCHEMA["fields"])
    with pytest.raises(Exception, match="undecodable message"):
        decode_nested(messages, json.dumps(SCHEMA), 9).collect()
    assert decode_nested(messages.limit(0), json.dumps(SCHEMA), 9).collect() == []


def test_a_long_list_does_not_take_a_round_for_each_item(monkeypatch):
    rows = visits(300)
    rows[7]["path"] = rows[8]["path"] = [{"x": i, "note": None if i % 3 else f"n{i}"} for i in range(3000)]
    values = [write(r, i % 2 == 0) for i, r in enumerate(rows)]
    values += [values[7][:-5000], values[8][:9000], values[4][:-12], values[5][:40]]
    frames, avro, rounds = Frames(pa.array(values, pa.binary())), nested.parse_type(SCHEMA), []
    read = nested.read_type

    def counted(*args):
        rounds.append(1)
        return read(*args)

    def decoded(few):
        monkeypatch.setattr(nested, "FEW_ROWS", few)
        record, pos, ok = nested.read_type(frames, avro, frames.starts + 5, frames.ends, frames.present.copy())
        assert ok.tolist() == [True] * 300 + [False] * 4 and (pos == frames.ends)[:300].all()
        return record.filter(pa.array(ok)).to_pylist()

    monkeypatch.setattr(nested, "read_type", counted)
    got = decoded(nested.FEW_ROWS)
    assert len(rounds) < 1000
    assert [{**r, "counts": dict(r["counts"])} for r in got] == rows
    assert got == decoded(0)
