"""Jobs over the message log: frames, schemas, decoding and re-encoding.

The log has the columns of Spark's Kafka source (``key, value, topic,
partition, offset, timestamp, timestampType``). Header work (magic byte,
schema id, counts per schema) stays in JVM expressions; only body decoding
goes through the Arrow decoder of ``tributary.operators.decode``. The schema
registry is a small table with a checked size bound, so joins against it are
broadcast joins and the log itself is never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.frames import body, framed_schema_id, magic_byte, schema_id
from tributary.functions.timefn import epoch_millis, millis_to_instant, utc_day
from tributary.operators import decode as dec
from tributary.sources.registry import DEFAULT_SUBJECT, Registry, checked_registry

MESSAGE_ID = ["topic", "partition", "offset"]


# ------------------------------------------------------------------ frames

SPLIT_FRAME_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN from_hex(substr(hex(value), 11)) END AS body
FROM click_log
"""

UNKNOWN_SCHEMA_IDS_SQL = """
SELECT schema_id, count(*) AS messages, min("timestamp") AT TIME ZONE 'UTC' AS first_seen,
       max("timestamp") AT TIME ZONE 'UTC' AS last_seen
FROM (SELECT CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id, "timestamp"
      FROM click_log WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
WHERE schema_id NOT IN (SELECT schema_id FROM schema_versions)
GROUP BY schema_id
"""

SCHEMA_VERSION_MIX_SQL = """
SELECT m.day, m.schema_id, v.version, m.messages
FROM (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
             CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id, count(*) AS messages
      FROM click_log WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
      GROUP BY 1, 2) m
LEFT JOIN (SELECT schema_id, min(version) AS version FROM schema_versions
           WHERE subject = 'clickstream-value' GROUP BY schema_id) v ON m.schema_id = v.schema_id
"""

def split_frame(log: DataFrame) -> DataFrame:
    """Magic byte, schema id and body of each value; NULL parts for a NULL or
    short value."""
    return log.select(*MESSAGE_ID,
                      magic_byte("value").alias("magic"),
                      schema_id("value").alias("schema_id"),
                      body("value").alias("body"))


def writer_schemas(registry_df: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """``(schema_id, schema_json)``: per id, the entry under ``subject`` if any,
    else the one of the lowest subject and version."""
    rank = F.struct((F.col("subject") != F.lit(subject)).alias("other"),
                    F.col("subject"), F.col("version"))
    return (checked_registry(registry_df)
            .groupBy("schema_id")
            .agg(F.min_by("schema_json", rank).alias("writer_schema"))
            .select(F.col("schema_id").cast("bigint").alias("schema_id"), "writer_schema"))


def resolve_schemas(log: DataFrame, registry_df: DataFrame, registry: Registry,
                    subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Each message with its writer schema (by header id, NULL when unknown or
    the magic byte is wrong) and the subject's latest version and schema."""
    latest = registry.latest(subject)
    framed = log.select(*MESSAGE_ID,
                        schema_id("value").alias("schema_id"),
                        framed_schema_id("value").alias("framed_id"))
    writers = writer_schemas(registry_df, subject).withColumnRenamed("schema_id", "framed_id")
    return (framed.join(F.broadcast(writers), "framed_id", "left")
            .select(*MESSAGE_ID, "schema_id", "writer_schema",
                    F.lit(latest.version).alias("latest_version"),
                    F.lit(latest.schema_json).alias("latest_schema")))


def unknown_schema_ids(log: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Header ids of well-framed values that no registry entry has."""
    known = checked_registry(registry_df).select(F.col("schema_id").cast("bigint").alias("sid")).distinct()
    ids = (log.select(framed_schema_id("value").alias("schema_id"), "timestamp")
           .where(F.col("schema_id").isNotNull()))
    return (ids.join(F.broadcast(known), ids.schema_id == known.sid, "left_anti")
            .groupBy("schema_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def schema_version_mix(log: DataFrame, registry_df: DataFrame,
                       subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Messages per UTC day of message time and header schema id, with the
    id's version under ``subject``."""
    versions = (checked_registry(registry_df).where(F.col("subject") == subject)
                .groupBy(F.col("schema_id").cast("bigint").alias("schema_id"))
                .agg(F.min("version").alias("version")))
    counts = (log.select(utc_day("timestamp").alias("day"),
                         framed_schema_id("value").alias("schema_id"))
              .where(F.col("schema_id").isNotNull())
              .groupBy("day", "schema_id").agg(F.count(F.lit(1)).alias("messages")))
    return (counts.join(F.broadcast(versions), "schema_id", "left")
            .select("day", "schema_id", "version", "messages"))


# ---------------------------------------------------------------- decoding

def decode_lenient(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Every message with its body read by the latest schema, as a text map
    (NULL when it did not decode)."""
    schema = registry.record_schema(None, subject)
    decoded = dec.decode_lenient_columns(log, schema, keep=MESSAGE_ID)
    return decoded.select(*MESSAGE_ID, dec.text_map(schema).alias("event"))


def decode_bad_records(log: DataFrame, registry: Registry,
                       subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Lenient decoding to text columns with an error mark per row.

    Failures are counted through ``Observation``-style metrics by callers
    that run it (see ``observe_decode_errors``)."""
    schema = registry.record_schema(None, subject)
    return dec.decode_lenient_columns(log, schema, keep=MESSAGE_ID)


def observe_decode_errors(decoded: DataFrame, name: str = "decode_errors",
                          error_col: str = "decode_error") -> DataFrame:
    """Attach per-batch counts of decode failures as observed metrics.

    In a streaming query they appear in each progress report under
    ``observedMetrics``; in a batch job through a ``pyspark.sql.Observation``.
    """
    return decoded.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col(error_col) == dec.NULL_VALUE, F.lit(1))).alias("null_values"),
        F.count(F.when(F.col(error_col) == dec.DECODE_FAILED, F.lit(1))).alias("decode_failed"))


def map_to_columns(events: DataFrame, registry: Registry, map_col: str = "event",
                   subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """One text column per latest-schema field, in order, from a text map."""
    names = registry.record_schema(None, subject).names
    return events.select(*[F.col(map_col).getItem(n).alias(n) for n in names])


def decode_typed(log: DataFrame, registry: Registry, schema_id_value: int = 3,
                 on_error: str = "fail", subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Typed rows of the messages framed with one schema id.

    Messages with another id are filtered out in the JVM before any body is
    read. A body that does not decode fails the job by default; with
    ``on_error="mark"`` it is set aside.
    """
    version = next((r.version for r in registry.versions(subject) if r.schema_id == schema_id_value), None)
    if version is None:
        raise KeyError(f"schema id {schema_id_value} is not a version of {subject}")
    candidates = log.where(framed_schema_id("value") == F.lit(schema_id_value))
    decoded = dec.decode_resolved(candidates, registry, reader_version=version, subject=subject,
                                  keep=MESSAGE_ID, on_error=on_error,
                                  only_schema_id=schema_id_value)
    names = registry.record_schema(version, subject).names
    return dec.decoded_only(decoded).select(*MESSAGE_ID, *names)


def decode_evolved(log: DataFrame, registry: Registry, reader_version: int | None = None,
                   on_error: str = "fail", subject: str = DEFAULT_SUBJECT,
                   keep: list[str] | None = None) -> DataFrame:
    """Messages of any registered writer version in one reader shape.

    NULL values (deletions) are skipped; other undecodable values fail the
    job by default and are set aside with ``on_error="mark"``.
    """
    keep = MESSAGE_ID if keep is None else keep
    decoded = dec.decode_resolved(log, registry, reader_version=reader_version, subject=subject,
                                  keep=keep, on_error=on_error)
    names = registry.record_schema(reader_version, subject).names
    return dec.decoded_only(decoded).select(*keep, *names)


def expand_struct(records: DataFrame, struct_col: str = "record") -> DataFrame:
    """The fields of a record column as top-level columns, nothing else."""
    return records.select(f"{struct_col}.*")


def stringify_record(decoded: DataFrame, field_names: list[str],
                     keep: list[str] | None = None) -> DataFrame:
    """One ``(field, text)`` row per decoded message and reader field.

    Built as a map of casts exploded in the JVM; a NULL field value gives a
    NULL text.
    """
    keep = MESSAGE_ID if keep is None else keep
    entries = []
    for name in field_names:
        entries += [F.lit(name), F.col(name).cast("string")]
    return (decoded.select(*keep, F.posexplode(F.create_map(*entries)).alias("pos", "field", "text"))
            .select(*keep, "field", "text"))


# ------------------------------------------------------- errors and routing

def with_reasons(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT,
                 keep: list[str] | None = None) -> DataFrame:
    """Every message with its failure reason (NULL when it decodes) and its
    typed fields in the latest reader shape."""
    keep = list(log.columns if keep is None else keep)
    keep = [c for c in keep if c != "value"]
    return dec.decode_resolved(log, registry, subject=subject, keep=keep, on_error="mark")


def decode_error_report(log: DataFrame, registry: Registry,
                        subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Undecodable messages per topic, partition and first reason."""
    reasons = with_reasons(log.select(*MESSAGE_ID, "value"), registry, subject, keep=MESSAGE_ID)
    return (reasons.where(F.col("reason").isNotNull())
            .groupBy("topic", "partition", "reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def route_messages(log: DataFrame, registry: Registry,
                   subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Every message with its reason, raw value and typed fields: the common
    input of the quarantine and typed outputs. The raw value is carried
    through as ``raw_value`` so the quarantine keeps it byte for byte."""
    envelope = log.select("topic", "partition", "offset", "key",
                          F.col("timestamp").alias("message_time"),
                          F.col("value").alias("raw_value"), "value")
    return dec.decode_resolved(envelope, registry, subject=subject,
                               keep=["topic", "partition", "offset", "key", "message_time", "raw_value"],
                               on_error="mark")


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def quarantine_rows(routed: DataFrame) -> DataFrame:
    """Messages with a reason other than a NULL value, envelope unchanged."""
    return (routed.where(F.col("reason").isNotNull() & (F.col("reason") != dec.NULL_VALUE))
            .select("topic", "partition", "offset", "key",
                    F.col("raw_value").alias("value"), F.col("message_time").alias("timestamp"), "reason"))


def typed_rows(routed: DataFrame, field_names: list[str]) -> DataFrame:
    """Messages that decoded, as typed rows with their message id."""
    return routed.where(F.col("reason").isNull()).select("topic", "partition", "offset", *field_names)


def typed_schema(registry: Registry, subject: str = DEFAULT_SUBJECT) -> T.StructType:
    """The columns of :func:`typed_rows`."""
    return T.StructType([*QUARANTINE_SCHEMA.fields[:3], *dec.reader_struct(registry.record_schema(None, subject)).fields])


# ------------------------------------------------------------- encoding

def encode_events(events: DataFrame, registry: Registry, version: int | None = None,
                  subject: str = DEFAULT_SUBJECT, keep: list[str] | None = None) -> DataFrame:
    """``(event_id, value)``: each event row framed under a registered version.

    ``timestamp`` is taken from ``event_time`` in epoch milliseconds; fields
    the version lacks are left out.
    """
    entry = registry.latest(subject) if version is None else registry.version(version, subject)
    schema = registry.record_schema(entry.version, subject)
    rows = events
    if "timestamp" not in events.columns and "event_time" in events.columns:
        rows = events.withColumn("timestamp", epoch_millis("event_time"))
    keep = ["event_id"] if keep is None else keep
    return dec.encode_frames(rows, schema, entry.schema_id, keep)


def reencode_to_latest(log: DataFrame, registry: Registry,
                       subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Every decodable message rewritten under the latest version; every other
    value (NULL included) kept byte for byte. Envelope columns unchanged."""
    latest = registry.latest(subject)
    schema = registry.record_schema(None, subject)
    envelope = log.select("key", F.col("value").alias("raw_value"), "value", "topic",
                          "partition", "offset", F.col("timestamp").alias("timestamp_msg"), "timestampType")
    keep = ["key", "raw_value", "topic", "partition", "offset", "timestamp_msg", "timestampType"]
    decoded = dec.decode_resolved(envelope, registry, subject=subject, keep=keep, on_error="mark")
    flagged = decoded.withColumn("_decoded", F.col("reason").isNull())
    rewritten = dec.encode_frames(flagged, schema, latest.schema_id, keep, out_col="_new", when_col="_decoded")
    return rewritten.select(
        "key", F.coalesce(F.col("_new"), F.col("raw_value")).alias("value"),
        "topic", "partition", "offset", F.col("timestamp_msg").alias("timestamp"), "timestampType")
