"""Brute-force versions of the jobs, row by row in plain Python, for tests.

They favour obviousness over speed and share no code with the library.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def zigzag_varint(buf: bytes, pos: int):
    shift = result = 0
    for _ in range(10):
        if pos >= len(buf):
            return None
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            result &= (1 << 64) - 1
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    return None


def read_record(buf: bytes, pos: int, fields: list[dict]):
    """Field values of an Avro record, or None if the bytes do not hold one."""
    out = {}
    for f in fields:
        t = f["type"]
        if isinstance(t, list):
            r = zigzag_varint(buf, pos)
            if r is None or r[0] not in (0, 1):
                return None
            branch, pos = r
            if t[branch] == "null":
                out[f["name"]] = None
                continue
            t = t[branch]
        if t == "long":
            r = zigzag_varint(buf, pos)
            if r is None:
                return None
            out[f["name"]], pos = r
        elif t == "string":
            r = zigzag_varint(buf, pos)
            if r is None or r[0] < 0 or r[1] + r[0] > len(buf):
                return None
            n, pos = r
            try:
                out[f["name"]] = buf[pos:pos + n].decode("utf-8")
            except UnicodeDecodeError:
                return None
            pos += n
        else:
            raise ValueError(t)
    return out


def registry(root: str, subject: str = "clickstream-value"):
    rows = load(root, "schema_versions")
    versions = sorted((r for r in rows if r["subject"] == subject), key=lambda r: r["version"])
    latest = json.loads(versions[-1]["schema_json"])["fields"]
    writers = {}
    for r in sorted(rows, key=lambda r: (r["subject"] != subject, r["subject"], r["version"])):
        writers.setdefault(r["schema_id"], r["schema_json"])
    parsed = {}
    for sid, text in writers.items():
        spec = json.loads(text)
        parsed[sid] = spec["fields"] if isinstance(spec, dict) and spec.get("type") == "record" else None
    return latest, parsed


def resolve(root: str):
    """Per message: (reason, record resolved to the latest schema)."""
    latest, writers = registry(root)
    out = {}
    for m in load(root, "click_log"):
        key = (m["topic"], m["partition"], m["offset"])
        v = m["value"]
        if v is None:
            out[key] = ("null_value", None)
        elif len(v) < 5:
            out[key] = ("short_frame", None)
        elif v[0] != 0:
            out[key] = ("bad_magic", None)
        elif int.from_bytes(v[1:5], "big") not in writers:
            out[key] = ("unknown_schema", None)
        else:
            fields = writers[int.from_bytes(v[1:5], "big")]
            rec = None if fields is None else read_record(v, 5, fields)
            if rec is None:
                out[key] = ("bad_body", None)
            else:
                resolved = {f["name"]: rec.get(f["name"], f.get("default")) for f in latest}
                out[key] = (None, resolved)
    return out


def lenient(root: str):
    latest, _ = registry(root)
    out = {}
    for m in load(root, "click_log"):
        key = (m["topic"], m["partition"], m["offset"])
        v = m["value"]
        rec = None if v is None or len(v) < 5 else read_record(v, 5, latest)
        out[key] = None if rec is None else {k: (None if x is None else str(x)) for k, x in rec.items()}
    return out


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g
