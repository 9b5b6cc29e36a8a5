"""Decoding of messages whose records nest records, lists and maps.

Like the reader of flat records, this one reads a field of all rows of an
Arrow batch at once. A list is read in rounds: each round takes the next item
of every row that still has one. Once few rows have items left, a pass over
their bytes finds where these items begin, and one more round reads them all,
so a single very long list doesn't take a round for each of its items.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tributary.operators import decode as dec
from tributary.operators.avro_arrow import MAX_VARINT_BYTES, Frames, _binary_column, _read_value, _read_varint

PRIMITIVES = {"string": T.StringType(), "bytes": T.BinaryType(), "long": T.LongType(), "int": T.IntegerType(),
              "boolean": T.BooleanType(), "float": T.FloatType(), "double": T.DoubleType()}
SIZES = {"boolean": 1, "float": 4, "double": 8}
FEW_ROWS = 200
"""Below this many rows, a round takes longer than finding their next items one by one."""


@dataclass(frozen=True)
class AvroType:
    """One type of a schema: ``parts`` are its fields, its item, or its entry's key and value."""

    kind: str
    spark: T.DataType
    parts: tuple[tuple[str, AvroType], ...] = ()
    symbols: tuple[str, ...] = ()
    size: int = 0
    null_index: int = 0


def parse_type(spec, known: dict[str, AvroType] | None = None) -> AvroType:
    """An Avro type from its parsed JSON. A named type may be used again by its name, but not inside itself."""
    known = {} if known is None else known
    if isinstance(spec, list):
        if len(spec) != 2 or "null" not in spec:
            raise ValueError(f"only unions of null and one type are supported, not {spec!r}")
        other = parse_type(spec[1 - spec.index("null")], known)
        return AvroType("union", other.spark, (("", other),), null_index=spec.index("null"))
    if isinstance(spec, str):
        if spec in known:
            return known[spec]
        if spec not in PRIMITIVES:
            raise ValueError(f"unsupported type {spec!r}")
        return AvroType(spec, PRIMITIVES[spec])
    kind = spec["type"]
    if kind == "record":
        fields = tuple((f["name"], parse_type(f["type"], known)) for f in spec["fields"])
        found = AvroType(kind, T.StructType([T.StructField(n, t.spark) for n, t in fields]), fields)
    elif kind == "enum":
        found = AvroType(kind, T.StringType(), symbols=tuple(spec["symbols"]))
    elif kind == "fixed":
        found = AvroType(kind, T.BinaryType(), size=spec["size"])
    elif kind == "array":
        item = parse_type(spec["items"], known)
        return AvroType(kind, T.ArrayType(item.spark), (("item", item),))
    elif kind == "map":
        value = parse_type(spec["values"], known)
        return AvroType(kind, T.MapType(T.StringType(), value.spark), (("key", parse_type("string")), ("value", value)))
    else:
        return parse_type(kind, known)
    known[spec["name"]] = found
    return found


def _only(column: pa.Array, rows: np.ndarray) -> pa.Array:
    """``column`` with NULL where ``rows`` is false; works for nested types too."""
    return column if rows.all() else column.take(pa.array(np.arange(len(column)), mask=~rows))


def _varint_at(data: memoryview, pos: int, end: int) -> tuple[int, int]:
    """One zigzag varint and the position after it."""
    value = 0
    for k in range(MAX_VARINT_BYTES):
        if pos >= end:
            break
        byte = data[pos]
        value, pos = value | (byte & 127) << 7 * k, pos + 1
        if byte < 128:
            value &= 2 ** 64 - 1
            return (value >> 1) ^ -(value & 1), pos
    raise ValueError("a number runs past its end")


def _block_at(data: memoryview, pos: int, end: int) -> tuple[int, int]:
    """The number of items in the block of a list at ``pos``, and where they begin."""
    count, pos = _varint_at(data, pos, end)
    if count < 0:
        _, pos = _varint_at(data, pos, end)
    if abs(count) > end - pos:
        raise ValueError("a list runs past its end")
    return abs(count), pos


def _after(data: memoryview, avro: AvroType, pos: int, end: int) -> int:
    """The position after one value of ``avro``."""
    if avro.kind == "record":
        for _, part in avro.parts:
            pos = _after(data, part, pos, end)
        return pos
    if avro.kind in ("array", "map"):
        count, pos = _block_at(data, pos, end)
        while count:
            for _ in range(count):
                for _, part in avro.parts:
                    pos = _after(data, part, pos, end)
            count, pos = _block_at(data, pos, end)
        return pos
    if avro.kind == "fixed" or avro.kind in SIZES:
        pos += avro.size or SIZES.get(avro.kind, 0)
    else:
        value, pos = _varint_at(data, pos, end)
        if avro.kind == "union":
            return pos if value == avro.null_index else _after(data, avro.parts[0][1], pos, end)
        if avro.kind in ("string", "bytes"):
            if value < 0:
                raise ValueError("a negative length")
            pos += value
    if pos > end:
        raise ValueError("a value runs past its end")
    return pos


def _item_starts(data: memoryview, parts: tuple, pos: int, end: int, left: int) -> tuple[list[int], int, bool]:
    """Where the rest of a list's items begin, ``left`` of them in this block; the position after the list; whether it is whole."""
    starts = []
    try:
        while True:
            for _ in range(left):
                starts.append(pos)
                for _, part in parts:
                    pos = _after(data, part, pos, end)
            left, pos = _block_at(data, pos, end)
            if not left:
                return starts, pos, True
    except ValueError:
        return starts, pos, False


def _items(frames: Frames, parts: tuple, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """List offsets, the columns of ``parts`` over all items, new positions and rows still ok."""
    pos, ok, left = pos.copy(), ok.copy(), np.zeros(len(pos), np.int64)
    active, owners = np.flatnonzero(ok), [np.zeros(0, np.int64)]
    columns = [[pa.array([], to_arrow_type(t.spark))] for _, t in parts]
    while len(active):
        heads = active[left[active] == 0]
        if len(heads):
            limit = end[heads]
            count, at, good = _read_varint(frames, pos[heads], limit, np.ones(len(heads), bool))
            sized = good & (count < 0)  # such a block also states its bytes
            _, after, still = _read_varint(frames, at, limit, sized)
            at, good, count = np.where(sized, after, at), good & (~sized | still), np.abs(count)
            good &= (count >= 0) & (count <= limit - at)
            pos[heads], ok[heads], left[heads] = at, good, np.where(good, count, 0)
            active = active[left[active] > 0]
        if not len(active):
            break
        at, owner, last = pos[active], active, len(active) < FEW_ROWS
        if last:
            data = memoryview(frames.data)
            rest = [_item_starts(data, parts, int(pos[row]), int(end[row]), int(left[row])) for row in active]
            at, owner = np.concatenate([np.array(starts, np.int64) for starts, _, _ in rest]), np.repeat(active, [len(r[0]) for r in rest])
            pos[active], ok[active] = [r[1] for r in rest], [r[2] for r in rest]
        good, found = np.ones(len(owner), bool), []
        for _, part in parts:
            column, at, good = read_type(frames, part, at, end[owner], good)
            found.append(column)
        for column, new in zip(columns, found):
            column.append(new.filter(pa.array(good)))
        owners.append(owner[good])
        ok[owner[~good]] = False
        if last:
            break
        pos[active] = at
        active = active[good]
        left[active] -= 1
    owner = np.concatenate(owners)
    order = pa.array(np.argsort(owner, kind="stable"))
    offsets = np.zeros(len(pos) + 1, np.int32)
    np.cumsum(np.bincount(owner, minlength=len(pos)), out=offsets[1:])
    return pa.array(offsets), [pa.concat_arrays(c).take(order) for c in columns], pos, ok


def read_type(frames: Frames, avro: AvroType, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """One value of ``avro`` for each ok row: its column, new positions and the rows still ok."""
    if avro.kind == "union":
        branch, pos, ok = _read_varint(frames, pos, end, ok)
        ok &= (branch == 0) | (branch == 1)
        filled = ok & (branch != avro.null_index)
        column, after, still = read_type(frames, avro.parts[0][1], pos, end, filled.copy())
        return _only(column, filled & still), np.where(filled, after, pos), ok & (~filled | still)
    if avro.kind == "record":
        columns = []
        for _, part in avro.parts:
            column, pos, ok = read_type(frames, part, pos, end, ok)
            columns.append(column)
        fields = [pa.field(n, c.type) for (n, _), c in zip(avro.parts, columns)]
        return pa.StructArray.from_arrays(columns, fields=fields), pos, ok
    if avro.kind == "enum":
        place, pos, ok = _read_varint(frames, pos, end, ok)
        ok &= (place >= 0) & (place < len(avro.symbols))
        return pa.array(avro.symbols, pa.string()).take(pa.array(place, mask=~ok)), pos, ok
    if avro.kind == "fixed":
        ok = ok & (pos + avro.size <= end)
        column, _ = _binary_column(frames, pos, np.full(len(pos), avro.size), ok, False)
        return column, pos + avro.size * ok, ok
    if avro.kind in ("array", "map"):
        offsets, columns, pos, ok = _items(frames, avro.parts, pos, end, ok)
        build = pa.ListArray.from_arrays if avro.kind == "array" else pa.MapArray.from_arrays
        return build(offsets, *columns), pos, ok
    return _read_value(frames, avro.kind, pos, end, ok)


def decode_nested(messages: DataFrame, schema_json: str, schema_id: int, *, value_col: str = "value",
                  keep: list[str] | None = None, on_error: str = "fail") -> DataFrame:
    """Decode framed values written with one record schema of any shape.

    Output: the ``keep`` columns (all but the value by default), a typed
    column for each field of the record, and ``reason``, as for flat records:
    ``null_value``, ``short_frame``, ``bad_magic``, ``unknown_schema`` for
    another id than ``schema_id``, ``bad_body``, or NULL when the message
    decoded. A reason other than ``null_value`` fails the job unless
    ``on_error`` is ``"mark"``. Lists, maps, records, enums, fixed values and
    unions of null and one type may nest; a type inside itself may not.
    """
    avro = parse_type(json.loads(schema_json))
    if avro.kind != "record":
        raise ValueError("the schema of a message must be a record")
    keep = list(keep) if keep is not None else [c for c in messages.columns if c != value_col]
    dec._check_no_clash(keep, ["reason", *avro.spark.names])
    source = messages.select(*keep, value_col)
    schema = T.StructType([*[source.schema[c] for c in keep], *avro.spark.fields, T.StructField("reason", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames = Frames(batch.column(len(keep)))
            framed = frames.present & (frames.lengths >= dec.HEADER_BYTES)
            own = framed & (frames.byte_at(frames.starts) == 0) & (frames.header_ids() == schema_id)
            record, _, ok = read_type(frames, avro, frames.starts + dec.HEADER_BYTES, frames.ends, own.copy())
            code = np.select([~frames.present, ~framed, frames.byte_at(frames.starts) != 0, ~own, ~ok], [1, 2, 3, 4, 5], 0)
            if on_error == "fail" and (code > 1).any():
                raise ValueError(f"undecodable message ({dec.REASONS[code[code > 1][0] - 1]}); "
                                 "decode with on_error='mark' to set such values aside")
            columns = [_only(record.field(i), ok) for i in range(len(avro.parts))]
            reasons = pa.array(np.array([None, *dec.REASONS], dtype=object)[code], type=pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *columns, reasons], names=schema.names)

    return source.mapInArrow(run, schema)
