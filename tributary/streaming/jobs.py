"""Structured Streaming jobs: ingestion, archiving, windows and state.

Transformations are plain functions of a streaming DataFrame, so they also run
on a batch DataFrame of the same columns. The ``run_*`` functions wire a
transformation to a sink and a checkpoint and start the query; with
``mode=CATCH_UP`` the query processes everything available and stops (an
hourly or on-demand run), with ``mode=CONTINUOUS`` it keeps following the
log, committing every 10 seconds.

Ingestion is stateless: decode, derive event time, filter, project, append.
It declares a 5-second watermark on event time, but no stateful operator
consumes it, so late rows are kept. Stateful jobs (window counts, page views,
deduplication, sessions) keep their state in the checkpoint and emit to
changelog tables whose micro-batch writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.timefn import millis_to_instant, utc_day
from tributary.operators import decode as dec
from tributary.operators import messages as msg
from tributary.operators import generate, sketches
from tributary.operators.analytics import CLICK, is_action
from tributary.operators.publish import event_messages, numbered_messages
from tributary.sources import lake
from tributary.sources.registry import DEFAULT_SUBJECT, Registry
from tributary.sources.tables import CLICK_TABLE_SCHEMA, ENVELOPE_SCHEMA
from tributary.streaming import runner
from tributary.streaming.log import after_start, read_log_stream, start_offsets
from tributary.streaming.runner import CONTINUOUS

WATERMARK_DELAY = "5 seconds"
CLICK_COLUMNS = [f.name for f in CLICK_TABLE_SCHEMA.fields]


# -------------------------------------------------------- transformations

def click_events(log: DataFrame, registry: Registry, *, on_error: str = "fail",
                 subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Typed click rows of the log: decode with the writer schema resolved to
    the latest version, derive event time, keep action ``'click'`` exactly.

    NULL values (deletions) are skipped. Other undecodable values fail the
    query unless ``on_error="mark"``, which sets them aside.
    """
    decoded = dec.decode_resolved(log.select("value"), registry, subject=subject,
                                  keep=[], on_error=on_error)
    return (dec.decoded_only(decoded)
            .withColumn("event_time", millis_to_instant("timestamp"))
            .withWatermark("event_time", WATERMARK_DELAY)
            .where(is_action(CLICK))
            .select(*CLICK_COLUMNS))


def text_events(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Every message as one row of text columns in latest-schema order; an
    undecodable value gives an all-NULL row. Failures are observed per
    micro-batch as the ``decode_errors`` metric."""
    schema = registry.record_schema(None, subject)
    decoded = msg.observe_decode_errors(dec.decode_lenient_columns(log, schema, keep=[]))
    return decoded.select(*schema.names)


def typed_records(log: DataFrame, registry: Registry, *, on_error: str = "fail",
                  subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Decoded records flattened to top-level typed columns, no metadata."""
    names = registry.record_schema(None, subject).names
    decoded = msg.decode_evolved(log.select("topic", "partition", "offset", "value"), registry,
                                 on_error=on_error, subject=subject)
    return decoded.select(F.struct(*names).alias("record")).select("record.*")


def clicks_with_watermark(events: DataFrame) -> DataFrame:
    """Click rows of an events stream with a declared 5-second watermark."""
    return (events.withWatermark("event_time", WATERMARK_DELAY)
            .where(is_action(CLICK))
            .select(*CLICK_COLUMNS))


# ------------------------------------------------------------ click table

class ClickTable:
    """The typed click table, with its stream progress kept inside it.

    Data files live in ``path`` (written by the file sink and listed in its
    ``_spark_metadata`` log) and the ingestion checkpoint in
    ``path/_checkpoint``. Dropping the folder therefore also forgets what was
    read, and a recreated table starts from the log's earliest offsets.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/_checkpoint"

    def ensure(self, database_location: str | None = None) -> None:
        """Create the database and the table with the five typed columns."""
        if self.name:
            db = self.name.split(".")[0] if "." in self.name else None
            if db:
                lake.ensure_database(self.spark, db, database_location)
            lake.register_table(self.spark, self.name, self.path, CLICK_TABLE_SCHEMA)

    def read(self) -> DataFrame:
        if not lake.path_exists(self.spark, f"{self.path}/_spark_metadata"):
            return self.spark.createDataFrame([], CLICK_TABLE_SCHEMA)
        if self.name:
            self.spark.catalog.refreshTable(self.name)  # the session may still list the files of an earlier read
            return self.spark.table(self.name)
        return self.spark.read.schema(CLICK_TABLE_SCHEMA).parquet(self.path)


def run_click_ingestion(log: DataFrame, registry: Registry, table: ClickTable, *,
                        mode: str = CONTINUOUS, on_error: str = "fail") -> StreamingQuery:
    """Stream the log into the click table exactly once."""
    table.ensure()
    clicks = click_events(log, registry, on_error=on_error)
    return runner.append_to_path(clicks, table.path, table.checkpoint, mode=mode,
                                 query_name=None)


def recreate_click_table(spark: SparkSession, base: str, name: str | None = None,
                         database_location: str | None = None) -> ClickTable:
    """Full refresh: a new, empty click table in a fresh folder under ``base``
    with fresh stream progress; the catalog entry is dropped and re-pointed.

    The old folder is left as it was (nothing here deletes data); the new
    table's empty checkpoint makes the next run start at the earliest offsets.
    """
    table = ClickTable(spark, lake.new_folder(base, "click-table-"), name)
    if name:
        db = name.split(".")[0] if "." in name else None
        if db:
            lake.ensure_database(spark, db, database_location)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    table.ensure(database_location)
    return table


# --------------------------------------------------------- text ingestion

def run_all_events_ingestion(log: DataFrame, registry: Registry, table_path: str, checkpoint: str,
                             *, table: str | None = None, mode: str = CONTINUOUS) -> StreamingQuery:
    """Append every message, leniently decoded to text columns.

    ``table`` names the catalog table over ``table_path``; it is created if missing.
    """
    events = text_events(log, registry)
    if table:
        if "." in table:
            lake.ensure_database(log.sparkSession, table.split(".")[0])
        lake.register_table(log.sparkSession, table, table_path, events.schema)
    return runner.append_to_path(events, table_path, checkpoint, mode=mode)


def packed_rows(batch: DataFrame) -> DataFrame:
    """``rows``: the batch as text, in compressed Parquet blocks of some thousand rows each."""
    names = [f"c{i}" for i in range(len(batch.columns))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            # Few values go as a dictionary; of many, such as times, each goes as its difference from the one before.
            few = [c for c in names if 4 * pc.count_distinct(rows[c]).as_py() < len(rows)]
            block = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches([rows]), block, compression="zstd", compression_level=9, use_dictionary=few,
                           column_encoding={c: "DELTA_BYTE_ARRAY" for c in names if c not in few})
            yield pa.RecordBatch.from_arrays([pa.array([block.getvalue().to_pybytes()], pa.binary())], ["rows"])

    texts = batch.toDF(*names)
    return texts.select(*[F.col(c).cast("string") for c in names]).mapInArrow(pack, "rows binary")


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print a micro-batch in full on the driver's console, values untruncated.

    Rows come over compressed and partition by partition, so the driver never
    holds the batch and the network carries a fraction of what is printed.
    """
    print(f"-------------------------------------------\nBatch: {batch_id}\n"
          f"-------------------------------------------")
    print(" | ".join(batch.columns))
    for block in packed_rows(batch).toLocalIterator():
        columns = pq.read_table(pa.BufferReader(block["rows"])).columns
        for row in zip(*(column.to_pylist() for column in columns)):
            print(" | ".join("NULL" if value is None else value for value in row))


# ------------------------------------------------------- failed messages

OTHER_SCHEMA = "other_schema"


def failed_messages(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Every message that the lenient decoder can't read, with the reason.

    ``reason`` is the first failure of the message read with its own writer
    schema, or ``other_schema`` if it reads well that way; its fields then
    follow as text, and are NULL in all other rows. Deletions are no failures.
    """
    schema = registry.record_schema(None, subject)
    identity = ["topic", "partition", "offset"]
    lenient = dec.decode_lenient_columns(log.select(*identity, F.col("value").alias("raw"), "value"), schema,
                                         keep=[*identity, "raw"])
    failed = lenient.where(F.col("decode_error") == dec.DECODE_FAILED).select(*identity, "raw")
    own = dec.decode_resolved(failed, registry, subject=subject, value_col="raw", keep=identity, on_error="mark")
    return own.select(*identity, F.coalesce("reason", F.lit(OTHER_SCHEMA)).alias("reason"),
                      *[F.col(n).cast("string").alias(n) for n in schema.names])


def failure_schema(registry: Registry, subject: str = DEFAULT_SUBJECT) -> T.StructType:
    """The columns of :func:`failed_messages`."""
    fields = [T.StructField(n, T.StringType()) for n in ["reason", *registry.record_schema(None, subject).names]]
    return T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition", "offset")] + fields)


def run_text_ingestion(log: DataFrame, registry: Registry, text: lake.ChangelogTable, checkpoint: str, *,
                       mode: str = CONTINUOUS) -> StreamingQuery:
    """Append every message, leniently decoded, to a table that :func:`run_failure_report` can add to."""
    return runner.for_each_batch(text_events(log, registry), text.write_batch, checkpoint, mode=mode)


def run_failure_report(log: DataFrame, registry: Registry, report: lake.ChangelogTable, checkpoint: str, *,
                       recover_into: lake.ChangelogTable | None = None, mode: str = CONTINUOUS) -> StreamingQuery:
    """Report each message that lenient ingestion could not decode, once.

    ``recover_into``, the table of :func:`run_text_ingestion`, also gets the
    messages that only used another schema version. They go into batches
    numbered below zero, so they never meet those of the ingestion, and a
    replayed batch replaces itself.
    """
    names = registry.record_schema().names

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            report.write_batch(batch, batch_id)
            if recover_into:
                recover_into.write_batch(batch.where(F.col("reason") == OTHER_SCHEMA).select(*names), -1 - batch_id)
        finally:
            batch.unpersist()

    return runner.for_each_batch(failed_messages(log, registry), write, checkpoint, mode=mode)


# ------------------------------------------------------------- producing

def run_producer(spark: SparkSession, events: int, lists: dict[str, DataFrame], registry: Registry, log: lake.ChangelogTable,
                 checkpoint: str, *, rows_per_batch: int, version: int | None = None, seed: int = 42,
                 t0_millis: int = generate.DEFAULT_T0_MILLIS, mode: str = CONTINUOUS) -> StreamingQuery:
    """Generate events 0 to ``events`` - 1 as a stream and publish each to ``log``.

    The events are those of ``generate_events`` for the same seed. A
    catch-up run publishes one batch. A replayed batch replaces itself, with
    the same events and offsets.
    """
    rows = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
            .select(F.col("value").alias("i")).where(F.col("i") < events))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = log.read(ENVELOPE_SCHEMA).where(F.col("batch_id") < batch_id)
        ends = {r["partition"]: r["end"] for r in
                before.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
        made = generate.numbered_events(batch, lists, seed, t0_millis)
        log.write_batch(numbered_messages(event_messages(made, registry, version), ends=ends), batch_id)

    return runner.for_each_batch(rows, publish, checkpoint, mode=mode)


# ------------------------------------------------------------- mirroring

def newest_events(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Per topic partition and key, the message with the highest offset that
    decodes or deletes, kept as streaming aggregate state.

    ``event`` is NULL after a deletion. Damaged messages and those without a
    key are ignored, so an earlier event stands.
    """
    keep = ["topic", "partition", "offset", "key"]
    decoded = dec.decode_resolved(log.where(F.col("key").isNotNull()).select(*keep, "value"), registry, subject=subject,
                                  keep=keep, on_error="mark")
    names = registry.record_schema(None, subject).names
    event = F.when(F.col("reason").isNull(), F.struct(*names))
    return (decoded.where(F.col("reason").isNull() | (F.col("reason") == dec.NULL_VALUE))
            .groupBy("topic", "partition", "key").agg(F.max_by(F.struct("offset", event.alias("event")), "offset").alias("_m"))
            .select("topic", "partition", "key", "_m.offset", "_m.event"))


def read_mirror(table: lake.ChangelogTable, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """The mirrored table: one typed row for each key that is not deleted."""
    schema = registry.record_schema(None, subject)
    keys = [f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition", "key")]
    full = T.StructType([*keys, T.StructField("offset", T.LongType()), T.StructField("event", dec.reader_struct(schema))])
    return (table.latest_per_key(full, ["topic", "partition", "key"]).where(F.col("event").isNotNull())
            .select("topic", "partition", "key", "offset", "event.*"))


# ------------------------------------------------------------- archiving

def archive_rows(log: DataFrame) -> DataFrame:
    """Envelope rows plus ``day``, the UTC date of the message timestamp."""
    return log.select(*[f.name for f in ENVELOPE_SCHEMA.fields], utc_day("timestamp").alias("day"))


def run_archive(log: DataFrame, archive_path: str, checkpoint: str, *, mode: str = CONTINUOUS) -> StreamingQuery:
    """Archive raw messages in ``day=/partition=`` folders, exactly once."""
    return runner.append_to_path(archive_rows(log), archive_path, checkpoint, mode=mode,
                                 partition_by=["day", "partition"])


ARCHIVE_SCHEMA = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
            .select(*[f.name for f in ARCHIVE_SCHEMA.fields]))


# --------------------------------------------------------- stateful counts

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("events", T.LongType()),
])


def minute_action_counts(events: DataFrame) -> DataFrame:
    """Running counts per one-minute event-time window and action. No
    watermark: every row counts, however late, so the state is kept."""
    return (events.groupBy(F.window("event_time", "1 minute").alias("w"), "action")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "action", "events"))


def run_upserts(counts: DataFrame, table: lake.ChangelogTable, checkpoint: str, *,
                mode: str = CONTINUOUS) -> StreamingQuery:
    """Emit changed aggregate rows each micro-batch into a changelog table."""
    return runner.for_each_batch(counts, table.write_batch, checkpoint, mode=mode, output_mode="update")


def read_window_counts(table: lake.ChangelogTable) -> DataFrame:
    return table.latest_per_key(WINDOW_COUNT_SCHEMA, ["window_start", "action"]).select(
        *[f.name for f in WINDOW_COUNT_SCHEMA.fields])


PAGE_VIEW_SCHEMA = T.StructType([T.StructField("page", T.StringType()),
                                 T.StructField("views", T.LongType())])


def page_view_counts(events: DataFrame) -> DataFrame:
    return events.where(is_action(CLICK)).groupBy("page").agg(F.count(F.lit(1)).alias("views"))


def read_page_views(table: lake.ChangelogTable) -> DataFrame:
    return table.latest_per_key(PAGE_VIEW_SCHEMA, ["page"]).select("page", "views")


def closed_minute_counts(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-minute counts emitted once the watermark passes the window's end;
    rows arriving behind the watermark are dropped."""
    return (events.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"))


def closed_sessions(events: DataFrame, gap: str = "30 minutes", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Session windows per user, emitted once closed by the watermark."""
    return (events.withWatermark("event_time", delay)
            .groupBy("user", F.session_window("event_time", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_action(CLICK), F.lit(1))).alias("clicks"))
            .select("user", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "events", "clicks"))


# ---------------------------------------------------------- deduplication

DEDUP_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("_rank", T.StructType([
        T.StructField("message_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ])),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("page", T.StringType()),
])


def first_copies(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Per event id, the decoded copy with the least (message time,
    partition, offset), kept as streaming aggregate state. A later micro-batch
    can only replace a key's row with an earlier copy."""
    keep = ["topic", "partition", "offset", "message_time"]
    envelope = log.select("topic", "partition", "offset", F.col("timestamp").alias("message_time"), "value")
    decoded = msg.decode_evolved(envelope, registry, on_error="mark", subject=subject, keep=keep)
    best = F.min(F.struct(
        F.struct("message_time", "partition", "offset").alias("_rank"),
        "user", "action", millis_to_instant("timestamp").alias("event_time"), "company", "page"))
    return (decoded.groupBy("event_id").agg(best.alias("_b"))
            .select("event_id", "_b._rank", "_b.user", "_b.action", "_b.event_time", "_b.company", "_b.page"))


def read_first_copies(table: lake.ChangelogTable) -> DataFrame:
    rows = table.read(DEDUP_SCHEMA)
    best = F.min(F.struct("_rank", "user", "action", "event_time", "company", "page"))
    return (rows.groupBy("event_id").agg(best.alias("_b"))
            .select("event_id", "_b.user", "_b.action", "_b.event_time", "_b.company", "_b.page"))


# ------------------------------------------------------- distinct sketches

SKETCH_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                              T.StructField("sketch", T.BinaryType())])


def run_daily_user_sketches(log: DataFrame, registry: Registry, table: lake.ChangelogTable,
                            checkpoint: str, *, mode: str = CONTINUOUS,
                            subject: str = DEFAULT_SUBJECT) -> StreamingQuery:
    """Per micro-batch, one HyperLogLog sketch of users per event day, stored
    so that sketches merge across batches and restarts."""
    decoded = msg.decode_evolved(log.select("topic", "partition", "offset", "value"), registry,
                                 on_error="mark", subject=subject)
    rows = decoded.select(utc_day(millis_to_instant("timestamp")).alias("day"), "user")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(sketches.hll_sketches(batch, ["day"], "user"), batch_id)

    return runner.for_each_batch(rows, write, checkpoint, mode=mode)


def read_daily_user_estimates(table: lake.ChangelogTable) -> DataFrame:
    merged = sketches.merge_hll_sketches(table.read(SKETCH_SCHEMA), ["day"])
    return merged.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate"))


# ------------------------------------------------------------ latest scans

def start_record(checkpoint: str) -> str:
    """Where a ``latest`` stream keeps the offsets it started after."""
    return f"{checkpoint.rstrip('/')}-start-offsets.json"


def latest_log_stream(spark: SparkSession, log_path: str, checkpoint: str, *, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The file-backed log as a stream of messages newer than the first start.

    The start offsets are recorded beside ``checkpoint`` the first time and
    reused on every restart, never recomputed from the log's current end.
    """
    starts = start_offsets(spark, log_path, start_record(checkpoint), glob=glob)
    return after_start(read_log_stream(spark, log_path, glob=glob,
                                       max_files_per_trigger=max_files_per_trigger), starts)


def run_latest_scan(spark: SparkSession, log_path: str, out_path: str, checkpoint: str, *,
                    mode: str = CONTINUOUS, glob: str | None = None) -> StreamingQuery:
    """Append, envelope unchanged, every message published after the first start."""
    stream = latest_log_stream(spark, log_path, checkpoint, glob=glob)
    return runner.append_to_path(stream.select(*[f.name for f in ENVELOPE_SCHEMA.fields]),
                                 out_path, checkpoint, mode=mode)


def run_console(spark: SparkSession, log_path: str, registry: Registry, scratch: str, *,
                mode: str = CONTINUOUS, glob: str | None = None, max_files_per_trigger: int = 16,
                show: Callable[[DataFrame, int], None] = print_batch) -> StreamingQuery:
    """Print newly published messages, leniently decoded, in full.

    Every start takes a fresh checkpoint under ``scratch`` and begins at the
    log's newest offsets; nothing is written to a table.
    """
    checkpoint = lake.new_folder(scratch, "console-checkpoint-")
    stream = latest_log_stream(spark, log_path, checkpoint, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return runner.for_each_batch(text_events(stream, registry), show, checkpoint, mode=mode)


# --------------------------------------------------------------- routing

def run_router(log: DataFrame, registry: Registry, typed: lake.ChangelogTable,
               quarantine: lake.ChangelogTable, checkpoint: str, *, mode: str = CONTINUOUS,
               subject: str = DEFAULT_SUBJECT) -> StreamingQuery:
    """Route every micro-batch: decodable messages to the typed events table,
    undecodable ones (other than deletions) to the quarantine table with
    their reason. A bad message never stops the stream; each batch is
    decoded once and written to both tables under its batch id."""
    routed = msg.route_messages(log, registry, subject)
    names = registry.record_schema(None, subject).names

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            typed.write_batch(msg.typed_rows(batch, names), batch_id)
            quarantine.write_batch(msg.quarantine_rows(batch), batch_id)
        finally:
            batch.unpersist()

    return runner.for_each_batch(routed, write, checkpoint, mode=mode)
