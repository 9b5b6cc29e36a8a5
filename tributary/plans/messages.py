"""Named batch jobs over the message log and the schema registry.

Each job takes ``(spark, root)`` and reads ``click_log`` and
``schema_versions`` from ``root``. The registry is read once per job, checked
for size and handed to the decoders, as a consumer fetches its schemas once
at start-up. Decoding jobs that must not stop on bad data set undecodable
values aside; the library defaults (fail on a bad value) stay available to
callers of ``tributary.operators.messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.timefn import epoch_millis
from tributary.operators import logops, sketches
from tributary.operators import messages as msg
from tributary.plans.streams import log_stream
from tributary.session import work_dir
from tributary.sources import lake, tables
from tributary.sources.registry import Registry, load_registry
from tributary.streaming import jobs, runner
from tributary.streaming.runner import CATCH_UP


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, Registry]:
    registry_df = tables.schema_versions(spark, root)
    return tables.click_log(spark, root), registry_df, load_registry(registry_df)


def split_frame(spark: SparkSession, root: str) -> DataFrame:
    return msg.split_frame(tables.click_log(spark, root))


def resolve_schemas(spark: SparkSession, root: str) -> DataFrame:
    log, registry_df, registry = _inputs(spark, root)
    return msg.resolve_schemas(log, registry_df, registry)


def unknown_schema_ids(spark: SparkSession, root: str) -> DataFrame:
    log, registry_df, _ = _inputs(spark, root)
    return msg.unknown_schema_ids(log, registry_df)


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    log, registry_df, _ = _inputs(spark, root)
    return msg.schema_version_mix(log, registry_df)


def decode_lenient(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.decode_lenient(log, registry)


def decode_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Lenient decode with an error mark; failures are counted as observed
    metrics of whichever action runs the result."""
    log, _, registry = _inputs(spark, root)
    return msg.observe_decode_errors(msg.decode_bad_records(log, registry))


def map_to_columns(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.map_to_columns(msg.decode_lenient(log, registry), registry)


def decode_typed(spark: SparkSession, root: str, schema_id: int = 3) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.decode_typed(log, registry, schema_id, on_error="mark")


def decode_evolved(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.decode_evolved(log, registry, on_error="mark")


def expand_struct(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records held in one struct column, then flattened."""
    log, _, registry = _inputs(spark, root)
    decoded = msg.decode_evolved(log, registry, on_error="mark")
    names = registry.record_schema().names
    records = decoded.select(F.struct(*names).alias("record"))
    return msg.expand_struct(records, "record")


def stringify_record(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    decoded = msg.decode_evolved(log, registry, on_error="mark")
    return msg.stringify_record(decoded, registry.record_schema().names)


def reencode_to_latest(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.reencode_to_latest(log, registry)


def decode_error_report(spark: SparkSession, root: str) -> DataFrame:
    log, _, registry = _inputs(spark, root)
    return msg.decode_error_report(log, registry)


def _route(spark: SparkSession, root: str, job: str) -> tuple[lake.ChangelogTable, lake.ChangelogTable, Registry]:
    """Stream the log through the router into an events and a quarantine table."""
    registry = load_registry(tables.schema_versions(spark, root))
    run = work_dir(spark, job)
    typed = lake.ChangelogTable(spark, f"{run}/events")
    quarantine = lake.ChangelogTable(spark, f"{run}/quarantine")
    runner.finish(jobs.run_router(log_stream(spark, root), registry, typed, quarantine,
                                  f"{run}/checkpoint", mode=CATCH_UP))
    return typed, quarantine, registry


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the router set aside as undecodable, with the reason."""
    return _route(spark, root, "quarantine_bad_messages")[1].read(msg.QUARANTINE_SCHEMA).drop("batch_id")


def quarantine_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the router let through, as typed rows with their message id."""
    typed, _, registry = _route(spark, root, "quarantine_typed_rows")
    return typed.read(msg.typed_schema(registry)).drop("batch_id")


def encode_messages(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    registry = load_registry(tables.schema_versions(spark, root))
    return msg.encode_events(tables.click_history(spark, root), registry, version)


def event_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return sketches.exact_lag_stats(decoded_lags(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_lag_quantiles(decoded_lags(spark, root))


def decoded_lags(spark: SparkSession, root: str) -> DataFrame:
    """``(topic, partition, lag_ms)`` of every message that decodes."""
    log, _, registry = _inputs(spark, root)
    envelope = log.select("topic", "partition", "offset",
                          F.col("timestamp").alias("message_time"), "value")
    decoded = msg.decode_evolved(envelope, registry, on_error="mark",
                                 keep=["topic", "partition", "offset", "message_time"])
    return decoded.select("topic", "partition",
                          (epoch_millis("message_time") - F.col("timestamp")).alias("lag_ms"))


def delete_tombstoned_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the decoded events in a table, then delete in place, as one new
    table version, those whose key was later sent with no value."""
    log, _, registry = _inputs(spark, root)
    run = work_dir(spark, "delete_tombstoned_events")
    table = lake.SnapshotTable(spark, f"{run}/events", logops.DECODED_EVENT_SCHEMA)
    table.commit(logops.decoded_events(log, registry), {"operation": "load"})
    logops.delete_tombstoned_in_place(table, log)
    return table.read().drop("key")

