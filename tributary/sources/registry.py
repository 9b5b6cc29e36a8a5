"""The schema registry as a table: ``(subject, version, schema_id, schema_json)``.

A subject (``<topic>-value``) holds versioned schemas; each version has a global
id that producers write into every message header. The registry is small and
does not grow with traffic, so it is read once at job start, checked for size
and handed to the decoders, the way a streaming job fetches its schema once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SUBJECT = "clickstream-value"

# Upper bound on registry rows collected to the driver; a registry larger than
# this is not a schema registry and is refused rather than pulled through the
# driver.
MAX_REGISTRY_ROWS = 100_000

_PRIMITIVES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
}

_NO_DEFAULT = object()


@dataclass(frozen=True)
class AvroField:
    """One field of a flat Avro record.

    ``kind`` is the primitive type. A field typed as a two-branch union with
    ``null`` has ``null_index`` set to the branch number of ``null``.
    """

    name: str
    kind: str
    null_index: int | None = None
    default: Any = _NO_DEFAULT

    @property
    def nullable(self) -> bool:
        return self.null_index is not None

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT

    @property
    def spark_type(self) -> T.DataType:
        return _PRIMITIVES[self.kind]


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record schema: an ordered list of fields."""

    name: str
    fields: tuple[AvroField, ...]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


def _parse_field(spec: dict) -> AvroField:
    name = spec["name"]
    typ = spec["type"]
    default = spec.get("default", _NO_DEFAULT)
    if isinstance(typ, dict):
        typ = typ.get("type")
    if isinstance(typ, str):
        if typ not in _PRIMITIVES:
            raise ValueError(f"field {name!r}: unsupported Avro type {typ!r}")
        return AvroField(name, typ, None, default)
    if isinstance(typ, list):
        branches = [b.get("type") if isinstance(b, dict) else b for b in typ]
        if len(branches) == 2 and "null" in branches:
            other = branches[1 - branches.index("null")]
            if other not in _PRIMITIVES:
                raise ValueError(f"field {name!r}: unsupported union branch {other!r}")
            return AvroField(name, other, branches.index("null"), default)
        raise ValueError(f"field {name!r}: only unions of null and one type are supported")
    raise ValueError(f"field {name!r}: unsupported type {typ!r}")


def parse_record_schema(schema_json: str) -> RecordSchema | None:
    """Parse a flat record schema; ``None`` when the schema is not a record."""
    spec = json.loads(schema_json)
    if not isinstance(spec, dict) or spec.get("type") != "record":
        return None
    return RecordSchema(spec.get("name", ""), tuple(_parse_field(f) for f in spec["fields"]))


@dataclass(frozen=True)
class SubjectVersion:
    subject: str
    version: int
    schema_id: int
    schema_json: str


@dataclass(frozen=True)
class Registry:
    """The collected registry rows, with lookups used by the decoders."""

    rows: tuple[SubjectVersion, ...]

    def versions(self, subject: str = DEFAULT_SUBJECT) -> list[SubjectVersion]:
        return sorted((r for r in self.rows if r.subject == subject), key=lambda r: r.version)

    def latest(self, subject: str = DEFAULT_SUBJECT) -> SubjectVersion:
        versions = self.versions(subject)
        if not versions:
            raise KeyError(f"subject {subject!r} has no versions")
        return versions[-1]

    def version(self, version: int, subject: str = DEFAULT_SUBJECT) -> SubjectVersion:
        for r in self.versions(subject):
            if r.version == version:
                return r
        raise KeyError(f"subject {subject!r} has no version {version}")

    def record_schema(self, version: int | None = None,
                      subject: str = DEFAULT_SUBJECT) -> RecordSchema:
        """The parsed record schema of a subject's version (default: latest)."""
        entry = self.latest(subject) if version is None else self.version(version, subject)
        schema = parse_record_schema(entry.schema_json)
        if schema is None:
            raise ValueError(f"{subject} version {entry.version} is not a record schema")
        return schema

    def schema_by_id(self, subject: str = DEFAULT_SUBJECT) -> dict[int, str]:
        """Schema text per id: the subject's own entry first, else the entry of
        the lowest subject and version that uses the id."""
        chosen: dict[int, SubjectVersion] = {}
        for r in sorted(self.rows, key=lambda r: (r.subject != subject, r.subject, r.version)):
            chosen.setdefault(r.schema_id, r)
        return {sid: r.schema_json for sid, r in chosen.items()}

    def writers(self, subject: str = DEFAULT_SUBJECT) -> dict[int, RecordSchema | None]:
        """Parsed writer schema per id; ``None`` for ids whose schema is no flat record."""
        parsed: dict[int, RecordSchema | None] = {}
        for sid, text in self.schema_by_id(subject).items():
            try:
                parsed[sid] = parse_record_schema(text)
            except (ValueError, KeyError):
                parsed[sid] = None
        return parsed


def checked_registry(registry: DataFrame) -> DataFrame:
    """The registry table's usable entries, after checking that it is small.

    Joins broadcast this table; the check makes that safe whatever is passed in.
    """
    entries = (registry
               .where(F.col("subject").isNotNull() & F.col("schema_id").isNotNull())
               .select("subject", "version", "schema_id", "schema_json")
               .dropDuplicates(["subject", "version"]))
    size = entries.limit(MAX_REGISTRY_ROWS + 1).count()
    if size > MAX_REGISTRY_ROWS:
        raise ValueError(f"registry has more than {MAX_REGISTRY_ROWS} rows; not broadcasting it")
    return entries


def load_registry(registry: DataFrame) -> Registry:
    """Collect the (small, fixed-size) registry table, refusing an oversized one."""
    entries = (registry
               .where(F.col("subject").isNotNull() & F.col("schema_id").isNotNull())
               .select("subject", "version", "schema_id", "schema_json")
               .dropDuplicates(["subject", "version"]))
    size = entries.count()
    if size > MAX_REGISTRY_ROWS:
        raise ValueError(f"registry has {size} rows, more than {MAX_REGISTRY_ROWS}")
    rows = entries.collect()
    return Registry(tuple(SubjectVersion(r.subject, int(r.version), int(r.schema_id), r.schema_json)
                          for r in rows))
