"""Decoding framed Avro message values into rows.

Two decoders with different semantics are offered, because consumers of a
message log disagree on what a header means:

* **Lenient** (``decode_lenient_columns``): skips the 5 header bytes unread and
  reads the body with one fixed schema (normally the subject's latest). Every
  message gives exactly one row; a NULL or unreadable value gives all-NULL
  fields and a ``decode_error`` mark. Values come back as text.
* **Resolved** (``decode_resolved``): checks the magic byte, looks the writer
  schema up by the header's id, reads the body with it and resolves the record
  by field name to a reader schema (defaults fill missing fields, extra fields
  are ignored). Values keep their types. Each message gets the first failure
  ``reason`` that applies; by default a failure other than a NULL value stops
  the job, and ``on_error="mark"`` sets it aside instead.

Both run as one ``mapInArrow`` pass: Arrow batches stream through a Python
worker per task, the envelope columns pass through untouched, and nothing is
shuffled. Select only the columns you need before calling them; everything
else stays in the JVM. The per-row body reader is a small helper written for
the flat records of a clickstream topic: primitive fields and two-branch
unions with ``null``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.avro_arrow import Frames, as_text, read_records, write_records
from tributary.sources.registry import DEFAULT_SUBJECT, RecordSchema, Registry

HEADER_BYTES = 5

NULL_VALUE = "null_value"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
DECODE_FAILED = "decode_failed"

REASONS = (NULL_VALUE, SHORT_FRAME, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)


_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
}


# ----------------------------------------------------------- lenient decode

def lenient_schema(schema: RecordSchema) -> T.StructType:
    """Text fields of ``schema`` plus ``decode_error``."""
    return T.StructType([T.StructField(n, T.StringType()) for n in schema.names]
                        + [T.StructField("decode_error", T.StringType())])


def decode_lenient_columns(messages: DataFrame, schema: RecordSchema,
                           value_col: str = "value",
                           keep: list[str] | None = None) -> DataFrame:
    """Decode every value's body with ``schema``, never failing.

    The header is skipped without being read, so a wrong magic byte or an
    unknown id decodes as usual, and a body of an older version, read with a
    newer schema, runs out of bytes. Output: the ``keep`` columns, one text
    column per schema field in schema order, and ``decode_error``
    (``'null_value'``, ``'decode_failed'`` or NULL). The row count always
    equals the input's.
    """
    keep = list(keep) if keep is not None else [c for c in messages.columns if c != value_col]
    _check_no_clash(keep, schema.names + ["decode_error"])
    source = messages.select(*keep, value_col)
    names = schema.names
    out_schema = T.StructType([source.schema[c] for c in keep]
                              + list(lenient_schema(schema).fields))
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames = Frames(batch.column(n_keep))
            columns, ok = read_records(frames, schema, np.arange(batch.num_rows), HEADER_BYTES)
            failed = pc.if_else(pa.array(frames.present), DECODE_FAILED, NULL_VALUE)
            errors = pc.if_else(pa.array(ok), pa.scalar(None, pa.string()), failed)
            arrays = [batch.column(i) for i in range(n_keep)]
            arrays += [as_text(c) for c in columns]
            arrays.append(errors)
            yield pa.RecordBatch.from_arrays(arrays, names=keep + names + ["decode_error"])

    return source.mapInArrow(run, out_schema)


def text_map(schema: RecordSchema, error_col: str = "decode_error") -> Column:
    """The decoded text fields as a map from field name to text; NULL when the
    value did not decode."""
    entries = []
    for name in schema.names:
        entries += [F.lit(name), F.col(name)]
    return F.when(F.col(error_col).isNull(), F.create_map(*entries))


# ---------------------------------------------------------- resolved decode

def reader_struct(schema: RecordSchema) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type, True) for f in schema.fields])


def _resolution(writer: RecordSchema, reader: RecordSchema):
    """For each reader field, where its value comes from in a writer record:
    ``(index, None)`` for a writer field, ``(None, default)`` for a default.
    Raises when a reader field has neither."""
    plan = []
    for f in reader.fields:
        w = writer.field(f.name)
        if w is not None:
            plan.append((writer.names.index(f.name), None))
        elif f.has_default:
            plan.append((None, f.default))
        else:
            plan.append(("missing", None))
    return plan


class Resolver:
    """Reads framed values of any known writer schema as columns of one reader schema."""

    def __init__(self, registry: Registry, reader: RecordSchema, subject: str, only_schema_id: int | None = None):
        self.types = [_ARROW_TYPES[f.kind] for f in reader.fields]
        self.names = reader.names
        self.writers = {sid: (writer, _resolution(writer, reader) if writer else None)
                        for sid, writer in registry.writers(subject).items() if only_schema_id in (None, sid)}

    def read(self, values: pa.Array) -> tuple[pa.Array, list[pa.Array], np.ndarray]:
        """Header ids, the reader's columns, and for each value 0 or the number of its reason in ``REASONS``."""
        n = len(values)
        frames = Frames(values)
        framed = frames.present & (frames.lengths >= HEADER_BYTES)
        ids = frames.header_ids()
        magic = frames.byte_at(frames.starts)
        code = np.zeros(n, dtype=np.int8)
        code[~frames.present] = 1
        code[frames.present & ~framed] = 2
        code[framed & (magic != 0)] = 3
        candidates = framed & (magic == 0)
        known = np.isin(ids, np.array(sorted(self.writers), dtype=np.int64))
        code[candidates & ~known] = 4
        pieces = []
        for sid in np.unique(ids[candidates & known]):
            rows = np.nonzero(candidates & (ids == sid))[0]
            writer, plan = self.writers[int(sid)]
            if writer is None:
                code[rows] = 5
                continue
            columns, ok = read_records(frames, writer, rows, HEADER_BYTES)
            resolved = []
            for (src, default), target in zip(plan, self.types):
                if src == "missing":
                    ok = np.zeros(len(rows), dtype=bool)
                    resolved.append(pa.nulls(len(rows), type=target))
                elif src is None:
                    resolved.append(pa.array([default] * len(rows), type=target))
                else:
                    resolved.append(columns[src].cast(target))
            code[rows[~ok]] = 5
            keep_rows = pa.array(ok)
            pieces.append((rows, [pc.if_else(keep_rows, c, pa.scalar(None, c.type)) for c in resolved]))
        placed = np.concatenate([r for r, _ in pieces]) if pieces else np.zeros(0, dtype=np.int64)
        rest = np.setdiff1d(np.arange(n), placed, assume_unique=True)
        inverse = np.empty(n, dtype=np.int64)
        inverse[np.concatenate([placed, rest]).astype(np.int64)] = np.arange(n)
        columns = [pa.concat_arrays([cols[j] for _, cols in pieces] + [pa.nulls(len(rest), type=target)]).take(pa.array(inverse))
                   for j, target in enumerate(self.types)]
        return pa.array(ids, type=pa.int64(), mask=~framed), columns, code


def register_decoder(spark: SparkSession, registry: Registry, name: str = "decode_event",
                     subject: str = DEFAULT_SUBJECT) -> None:
    """Make ``name(value)`` callable in SQL: the value's record, typed, with the latest version's fields.

    A value that does not decode gives NULL, never an error. Spark is told
    that calls may differ, as it would otherwise move a filter on a decoded
    column below the subquery that decodes, and so decode twice.
    """
    reader = registry.record_schema(None, subject)
    resolver = Resolver(registry, reader, subject)

    @F.arrow_udf(reader_struct(reader))
    def decode(value: pa.Array) -> pa.Array:
        _, columns, code = resolver.read(value)
        return pa.StructArray.from_arrays(columns, resolver.names, mask=pa.array(code > 0))

    spark.udf.register(name, decode.asNondeterministic())


def decode_resolved(messages: DataFrame, registry: Registry, *,
                    reader_version: int | None = None,
                    subject: str = DEFAULT_SUBJECT,
                    value_col: str = "value",
                    keep: list[str] | None = None,
                    on_error: str = "fail",
                    only_schema_id: int | None = None) -> DataFrame:
    """Decode framed values with their writer schemas, resolved to a reader.

    Output: the ``keep`` columns, ``schema_id`` (from the header, NULL when
    shorter than 5 bytes), the reader's fields with their types, and
    ``reason``: the first of ``null_value``, ``short_frame``, ``bad_magic``,
    ``unknown_schema``, ``bad_body`` that applies, NULL when the message
    decoded. With ``on_error="fail"`` (the default) any reason other than
    ``null_value`` fails the task, and so the job; ``"mark"`` keeps the row
    with its reason so the caller can set it aside.

    An id registered with a schema that is no flat record is known, but its
    bodies cannot be read: ``bad_body``. ``only_schema_id`` narrows the known writers to one id: other ids count
    as unknown (the typed decoder for a single schema).
    """
    if on_error not in ("fail", "mark"):
        raise ValueError("on_error must be 'fail' or 'mark'")
    reader = registry.record_schema(reader_version, subject)
    resolver = Resolver(registry, reader, subject, only_schema_id)
    keep = list(keep) if keep is not None else [c for c in messages.columns if c != value_col]
    _check_no_clash(keep, ["schema_id", "reason"] + reader.names)
    source = messages.select(*keep, value_col)
    out_fields = ([source.schema[c] for c in keep]
                  + [T.StructField("schema_id", T.LongType())]
                  + list(reader_struct(reader).fields)
                  + [T.StructField("reason", T.StringType())])
    out_schema = T.StructType(out_fields)
    fail = on_error == "fail"
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, columns, code = resolver.read(batch.column(n_keep))
            if fail and (code > 1).any():
                raise ValueError(f"undecodable message ({REASONS[code[code > 1][0] - 1]}); "
                                 "decode with on_error='mark' to set such values aside")
            arrays = [batch.column(i) for i in range(n_keep)]
            arrays += [ids, *columns, pa.array(np.array([None, *REASONS], dtype=object)[code], type=pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    out_names = [f.name for f in out_fields]
    return source.mapInArrow(run, out_schema)


def _check_no_clash(keep: list[str], produced: list[str]) -> None:
    clash = sorted(set(keep) & set(produced))
    if clash:
        raise ValueError(f"kept columns {clash} clash with decoded columns; rename them first")


def decoded_only(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_resolved`` that decoded (reason NULL)."""
    return decoded.where(F.col("reason").isNull())


# ----------------------------------------------------------------- encoding

def encode_frames(rows: DataFrame, schema: RecordSchema, schema_id: int, keep: list[str],
                  out_col: str = "value", when_col: str | None = None) -> DataFrame:
    """Frame each row as ``0x00``, the 4-byte schema id, then the Avro binary
    record of ``schema`` built from the row's like-named columns.

    One ``mapInArrow`` pass with no shuffle; values are written column at a
    time. With ``when_col``, only rows where that boolean column is true are
    encoded and the others get a NULL value.
    """
    names = schema.names
    held = [f"_keep_{i}" for i in range(len(keep))]
    flag = [F.col(when_col).alias("_when")] if when_col else []
    source = rows.select(*[F.col(k).alias(h) for k, h in zip(keep, held)], *flag, *names)
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    out_schema = T.StructType([T.StructField(k, rows.schema[k].dataType) for k in keep]
                              + [T.StructField(out_col, T.BinaryType())])
    n_keep = len(keep)
    first = n_keep + (1 if when_col else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            active = None
            if when_col:
                active = np.asarray(batch.column(n_keep).fill_null(False), dtype=bool)
            columns = [batch.column(first + i) for i in range(len(names))]
            value = write_records(columns, schema, header, active)
            arrays = [batch.column(i) for i in range(n_keep)] + [value]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out_col])

    return source.mapInArrow(run, out_schema)
