"""Named jobs that write tables: partitioned rewrites, compaction, merges,
profiles, incremental reads, synthetic data and ad-hoc SQL.

Each job takes ``(spark, root)``, writes under a fresh run folder below the
session's ``spark.checkpoint.dir`` and returns a read of what it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import analytics, generate, maintenance
from tributary.operators.decode import register_decoder
from tributary.session import work_dir
from tributary.sources import lake, tables
from tributary.sources.registry import load_registry
from tributary.sources.tables import HISTORY_SCHEMA

# Default bookmark of the incremental reader.
DEFAULT_BOOKMARK = "2026-03-10 00:00:00+00:00"

# How far ingestion has come: for each day, messages in the log and events in each table.
INGESTION_PROGRESS_SQL = """
SELECT day, sum(messages) AS messages, sum(typed_events) AS typed_events, sum(text_events) AS text_events
FROM (
  SELECT date_from_unix_date(int(floor(unix_micros(timestamp) / 86400000000))) AS day,
         1 AS messages, 0 AS typed_events, 0 AS text_events
  FROM click_log
  UNION ALL
  SELECT date_from_unix_date(int(floor(unix_micros(event_time) / 86400000000))), 0, 1, 0 FROM click_history
  UNION ALL
  SELECT date_from_unix_date(int(floor(try_cast(timestamp AS bigint) / 86400000))), 0, 0, 1
  FROM click_events_text WHERE event_id IS NOT NULL
)
GROUP BY day
"""

# Clicks per page before anything is ingested. The subquery decodes each message once.
RAW_PAGE_VIEWS_SQL = """
SELECT event.page, count(*) AS views
FROM (SELECT decode_event(value) AS event FROM click_log)
WHERE event.action = 'click'
GROUP BY event.page
"""


def write_partitioned_by_day(spark: SparkSession, root: str) -> DataFrame:
    run = work_dir(spark, "write_partitioned_by_day")
    out = f"{run}/events_by_day"
    maintenance.write_partitioned_by_day(tables.click_history(spark, root), out)
    return maintenance.read_partitioned_by_day(spark, out)


def compact_small_files(spark: SparkSession, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Land the events table as many small commits, then compact it."""
    run = work_dir(spark, "compact_small_files")
    table = lake.SnapshotTable(spark, f"{run}/events", HISTORY_SCHEMA)
    size = maintenance.folder_bytes(spark, tables.table_path(root, "click_history"))
    table.commit(tables.click_history(spark, root), {"operation": "load"}, files=8 * (1 + size // target_file_bytes))
    maintenance.compact(table, target_file_bytes)
    return table.read()


def merge_events_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Merge the events table into an event-id keyed table, one ingestion
    day per atomic commit, in order."""
    run = work_dir(spark, "merge_events_by_id")
    events = tables.click_history(spark, root)
    table = lake.SnapshotTable(spark, f"{run}/events_by_id", HISTORY_SCHEMA)
    for day in maintenance.ingestion_days(events):
        batch = events.where(maintenance.on_day("ingested_at", day))
        maintenance.merge_latest_by_event(table, batch, str(day))
    return table.read()


def user_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    run = work_dir(spark, "user_profile_upsert")
    events = tables.click_history(spark, root)
    profile = lake.SnapshotTable(spark, f"{run}/profile", maintenance.PROFILE_SCHEMA)
    for day in maintenance.ingestion_days(events):
        maintenance.upsert_profile_day(profile, events, day)
    return maintenance.profile_view(profile)


def incremental_history_read(spark: SparkSession, root: str, bookmark: str = DEFAULT_BOOKMARK) -> DataFrame:
    run = work_dir(spark, "incremental_history_read")
    marks = maintenance.Bookmark(spark, f"{run}/bookmark")
    return maintenance.incremental_read(tables.click_history(spark, root), marks, bookmark, f"{run}/batch-0")


def sliding_window_clicks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sliding_window_clicks(tables.click_history(spark, root))


def value_lists(history: DataFrame) -> dict[str, DataFrame]:
    """The values that synthetic events draw from."""
    return {c: generate.indexed_values(history, c) for c in ("user", "action", "company")}


def generate_events(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic events drawn from the values seen in the events table."""
    history = tables.click_history(spark, root)
    lists = value_lists(history)
    rows = history.count() if n is None else n
    return generate.generate_events(spark, rows, lists, seed)


def adhoc_sql(spark: SparkSession, root: str, sql: str = INGESTION_PROGRESS_SQL,
              args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the ingested tables and the log, exposed as temporary views."""
    for name in ("click_history", "click_events_text", "click_log"):
        tables.read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def sql_on_raw_log(spark: SparkSession, root: str, sql: str = RAW_PAGE_VIEWS_SQL, args: dict | None = None) -> DataFrame:
    """Run a user's SQL on the message log, with ``decode_event(value)`` giving a message's typed fields."""
    register_decoder(spark, load_registry(tables.schema_versions(spark, root)))
    tables.click_log(spark, root).createOrReplaceTempView("click_log")
    return spark.sql(sql, args=args)
