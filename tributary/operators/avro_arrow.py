"""Column-at-a-time reading of Avro record bodies inside Arrow batches.

A batch of message values is one flat byte buffer with row offsets. Records
are read field by field for all rows at once: a varint is gathered byte by
byte across rows (at most ten rounds), a string's bytes are gathered with one
index array and become an Arrow string column without a Python object per
value. A row that runs past its end, meets a negative length, a union branch
other than 0 or 1, or invalid UTF-8 is marked bad and skipped by the fields
after it. Trailing bytes after the last field are left unread.

Only field types of flat records are handled: ``string``, ``bytes``,
``long``, ``int``, ``boolean``, ``float``, ``double`` and two-branch unions
with ``null``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tributary.sources.registry import AvroField, RecordSchema

MAX_VARINT_BYTES = 10


class Frames:
    """The byte buffer and row bounds of a binary Arrow array."""

    def __init__(self, values: pa.Array):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if pa.types.is_large_binary(values.type):
            offset_type = np.int64
        else:
            offset_type = np.int32
        n = len(values)
        buffers = values.buffers()
        offsets = np.frombuffer(buffers[1], dtype=offset_type, count=n + 1 + values.offset)[values.offset:]
        self.starts = offsets[:-1].astype(np.int64)
        self.ends = offsets[1:].astype(np.int64)
        self.data = (np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None
                     else np.zeros(0, dtype=np.uint8))
        self.present = ~np.asarray(values.is_null(), dtype=bool)
        self.lengths = np.where(self.present, self.ends - self.starts, 0)

    def byte_at(self, pos: np.ndarray) -> np.ndarray:
        """Bytes at ``pos`` (0 where ``pos`` is outside the buffer)."""
        if len(self.data) == 0:
            return np.zeros(len(pos), dtype=np.uint8)
        inside = (pos >= 0) & (pos < len(self.data))
        return np.where(inside, self.data[np.clip(pos, 0, len(self.data) - 1)], 0).astype(np.uint8)

    def header_ids(self) -> np.ndarray:
        """Bytes 1-4 of each value as an unsigned big-endian integer."""
        s = self.starts
        ids = np.zeros(len(s), dtype=np.int64)
        for k in range(1, 5):
            ids = (ids << 8) | self.byte_at(s + k).astype(np.int64)
        return ids


def _read_varint(frames: Frames, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Zigzag varints at ``pos`` for rows with ``ok``; returns values, new
    positions and the rows still ok."""
    ok = ok.copy()
    result = np.zeros(len(pos), dtype=np.uint64)
    reading = ok.copy()
    pos = pos.copy()
    for k in range(MAX_VARINT_BYTES):
        if not reading.any():
            break
        ok &= ~(reading & (pos >= end))
        reading &= ok
        b = frames.byte_at(pos).astype(np.uint64)
        result |= np.where(reading, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        pos += reading
        reading &= b >= 0x80
    ok &= ~reading
    value = (result >> np.uint64(1)).astype(np.int64) ^ -(result & np.uint64(1)).astype(np.int64)
    return value, pos, ok


def _gather(frames: Frames, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of every ``[start, start+length)`` range, concatenated."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.uint8)
    ends = np.cumsum(lengths)
    index = np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
    return frames.data[index]


def _binary_column(frames: Frames, starts, lengths, valid, as_text: bool):
    """An Arrow string or binary column of byte ranges; NULL where not valid.
    For text, rows whose bytes are not UTF-8 come back in ``bad``."""
    lengths = np.where(valid, lengths, 0)
    data = _gather(frames, starts, lengths)
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    mask = pa.array(~valid)
    binary = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    binary = pc.if_else(mask, pa.scalar(None, pa.large_binary()), binary)
    bad = np.zeros(len(lengths), dtype=bool)
    if not as_text:
        return binary.cast(pa.binary()), bad
    try:
        return binary.cast(pa.large_string()).cast(pa.string()), bad
    except pa.ArrowInvalid:
        values = binary.to_pylist()
        for i, v in enumerate(values):
            if v is not None:
                try:
                    v.decode("utf-8")
                except UnicodeDecodeError:
                    bad[i] = True
        cleaned = pc.if_else(pa.array(bad), pa.scalar(None, pa.large_binary()), binary)
        return cleaned.cast(pa.large_string()).cast(pa.string()), bad


def _read_value(frames: Frames, kind: str, pos, end, ok):
    """One value of a primitive type per ok row: (Arrow column, pos, ok)."""
    if kind in ("long", "int"):
        value, pos, ok = _read_varint(frames, pos, end, ok)
        col = pa.array(value, type=pa.int64(), mask=~ok)
        return (col.cast(pa.int32(), safe=False) if kind == "int" else col), pos, ok
    if kind in ("string", "bytes"):
        length, pos, ok = _read_varint(frames, pos, end, ok)
        ok = ok.copy()
        ok &= ~((length < 0) | (length > end - pos))
        col, bad = _binary_column(frames, pos, np.where(ok, length, 0), ok, kind == "string")
        ok &= ~bad
        if bad.any():
            col = pc.if_else(pa.array(bad), pa.scalar(None, col.type), col)
        return col, pos + np.where(ok, length, 0), ok
    if kind == "boolean":
        ok = ok & (pos < end)
        col = pa.array(frames.byte_at(pos) != 0, mask=~ok)
        return col, pos + ok, ok
    if kind in ("float", "double"):
        size = 4 if kind == "float" else 8
        ok = ok & (pos + size <= end)
        raw = np.stack([frames.byte_at(pos + k) for k in range(size)], axis=1)
        dtype = np.float32 if size == 4 else np.float64
        values = np.ascontiguousarray(raw).view(dtype).reshape(-1)
        return pa.array(values, mask=~ok), pos + ok * size, ok
    raise ValueError(f"unsupported Avro type {kind!r}")


def _read_field(frames: Frames, field: AvroField, pos, end, ok):
    if field.null_index is None:
        return _read_value(frames, field.kind, pos, end, ok)
    branch, pos, ok = _read_varint(frames, pos, end, ok)
    ok = ok & ((branch == 0) | (branch == 1))
    has_value = ok & (branch != field.null_index)
    col, new_pos, still = _read_value(frames, field.kind, pos, end, has_value.copy())
    ok &= ~(has_value & ~still)
    pos = np.where(has_value, new_pos, pos)
    col = pc.if_else(pa.array(ok & has_value), col, pa.scalar(None, col.type))
    return col, pos, ok


def read_records(frames: Frames, schema: RecordSchema, rows: np.ndarray, skip: int = 5):
    """Read one record of ``schema`` from each of ``rows`` (indices into the
    batch), starting ``skip`` bytes into the value.

    Returns the field columns in schema order (NULL for bad rows) and a
    boolean array telling which rows read completely.
    """
    pos = frames.starts[rows] + skip
    end = frames.ends[rows]
    ok = frames.present[rows] & (frames.lengths[rows] >= skip)
    columns = []
    for field in schema.fields:
        col, pos, ok = _read_field(frames, field, pos, end, ok)
        columns.append(col)
    good = pa.array(ok)
    columns = [pc.if_else(good, c, pa.scalar(None, c.type)) for c in columns]
    return columns, ok


def as_text(col: pa.Array) -> pa.Array:
    """A decoded column as text: strings unchanged, numbers in decimal,
    booleans as ``true``/``false``, bytes as UTF-8 text."""
    if pa.types.is_string(col.type):
        return col
    if pa.types.is_binary(col.type):
        return pc.cast(col, pa.string(), safe=False)
    return pc.cast(col, pa.string())


# ----------------------------------------------------------------- writing

def _zigzag_varints(values: np.ndarray):
    """Byte counts and bytes (rows x 10) of the zigzag varints of int64 values."""
    v = values.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).view(np.uint64)
    counts = np.ones(len(z), dtype=np.int64)
    rest = z >> np.uint64(7)
    while rest.any():
        counts += rest != 0
        rest >>= np.uint64(7)
    width = int(counts.max()) if len(z) else 1
    out = np.zeros((len(z), width), dtype=np.uint8)
    for i in range(width):
        group = ((z >> np.uint64(7 * i)) & np.uint64(0x7F)).astype(np.uint8)
        out[:, i] = np.where(i < counts - 1, group | 0x80, group)
    return counts, out


def _text_parts(col: pa.Array):
    """Offsets-free view of a string or binary column: row starts, lengths
    and the data buffer."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    large = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
    n = len(col)
    buffers = col.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if large else np.int32,
                            count=n + 1 + col.offset)[col.offset:].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return offsets[:-1], offsets[1:] - offsets[:-1], data


class _Segments:
    """Pieces of every output row, written in order into one buffer."""

    def __init__(self, n: int):
        self.n = n
        self.parts = []
        self.total = np.zeros(n, dtype=np.int64)

    def constant(self, raw: bytes, rows: np.ndarray | None = None):
        present = np.ones(self.n, dtype=bool) if rows is None else rows
        self.parts.append(("const", np.frombuffer(raw, dtype=np.uint8), present))
        self.total += present * len(raw)

    def varint(self, values: np.ndarray, rows: np.ndarray):
        counts, data = _zigzag_varints(np.where(rows, values, 0))
        counts = np.where(rows, counts, 0)
        self.parts.append(("varint", (counts, data), rows))
        self.total += counts

    def raw(self, starts, lengths, data, rows):
        lengths = np.where(rows, lengths, 0)
        self.parts.append(("raw", (starts, lengths, data), rows))
        self.total += lengths

    def build(self) -> pa.Array:
        offsets = np.zeros(self.n + 1, dtype=np.int64)
        np.cumsum(self.total, out=offsets[1:])
        out = np.zeros(int(offsets[-1]), dtype=np.uint8)
        cursor = offsets[:-1].copy()
        for kind, payload, rows in self.parts:
            if kind == "const":
                for j, b in enumerate(payload):
                    out[cursor[rows] + j] = b
                cursor += rows * len(payload)
            elif kind == "varint":
                counts, data = payload
                for i in range(data.shape[1]):
                    m = i < counts
                    if not m.any():
                        break
                    out[cursor[m] + i] = data[m, i]
                cursor += counts
            else:
                starts, lengths, data = payload
                total = int(lengths.sum())
                if total:
                    ends = np.cumsum(lengths)
                    within = np.arange(total, dtype=np.int64) - np.repeat(ends - lengths, lengths)
                    out[np.repeat(cursor, lengths) + within] = data[np.repeat(starts, lengths) + within]
                cursor += lengths
        return pa.Array.from_buffers(pa.large_binary(), self.n,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


def write_records(columns: list[pa.Array], schema: RecordSchema, header: bytes = b"",
                  active: np.ndarray | None = None) -> pa.Array:
    """Avro binary of one record per row, fields of ``schema`` taken from
    ``columns`` in order, each value prefixed by ``header``.

    Only ``active`` rows are written (all by default); the others are NULL.
    A NULL in a nullable union writes the null branch; a NULL anywhere else
    is an error, as the record could not be read back.
    """
    n = len(columns[0]) if columns else 0
    active = np.ones(n, dtype=bool) if active is None else np.asarray(active, dtype=bool)
    seg = _Segments(n)
    if header:
        seg.constant(header, active)
    for field, col in zip(schema.fields, columns):
        present = ~np.asarray(col.is_null(), dtype=bool) & active
        if field.null_index is None:
            if (active & ~present).any():
                raise ValueError(f"field {field.name!r} is NULL but not nullable")
            value_rows = present
        else:
            branch = np.where(present, 1 - field.null_index, field.null_index)
            seg.varint(branch, active)
            value_rows = present
        kind = field.kind
        if kind in ("long", "int"):
            seg.varint(np.asarray(col.fill_null(0).cast(pa.int64())), value_rows)
        elif kind in ("string", "bytes"):
            if kind == "bytes" and pa.types.is_string(col.type):
                col = col.cast(pa.binary())
            starts, lengths, data = _text_parts(col)
            seg.varint(lengths, value_rows)
            seg.raw(starts, lengths, data, value_rows)
        elif kind == "boolean":
            flags = np.asarray(col.fill_null(False), dtype=bool)
            seg.parts.append(("raw", (np.where(flags, 1, 0).astype(np.int64), value_rows.astype(np.int64),
                                      np.array([0, 1], dtype=np.uint8)), value_rows))
            seg.total += value_rows
        elif kind in ("float", "double"):
            dtype = np.float32 if kind == "float" else np.float64
            raw = np.asarray(col.fill_null(0).cast(pa.float32() if kind == "float" else pa.float64()),
                             dtype=dtype).view(np.uint8)
            size = 4 if kind == "float" else 8
            seg.raw(np.arange(n, dtype=np.int64) * size, np.full(n, size), raw, value_rows)
        else:
            raise ValueError(f"unsupported Avro type {kind!r}")
    out = seg.build()
    if active.all():
        return out
    return pc.if_else(pa.array(active), out, pa.scalar(None, pa.binary()))
