"""Named streaming jobs over the tables under a root folder.

Each job takes ``(spark, root)``, streams its input table from ``root`` in
catch-up mode (everything available, then stop), into sinks under a fresh
run folder below the session's ``spark.checkpoint.dir``, and returns a batch
read of what the sink committed. Run continuously, the same jobs come from
``tributary.streaming.jobs`` with ``mode=CONTINUOUS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans.tables import value_lists
from tributary.session import work_dir
from tributary.sources import lake, tables
from tributary.sources.registry import load_registry
from tributary.sources.tables import ENVELOPE_SCHEMA
from tributary.streaming import jobs, runner
from tributary.streaming.runner import CATCH_UP


def table_stream(spark: SparkSession, root: str, name: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table under ``root``: its folder, or the single file of that
    name selected by a glob filter."""
    path = tables.table_path(root, name)
    schema = schema or tables.SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = lake._jvm_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def log_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "click_log", ENVELOPE_SCHEMA)


def ingest_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log from its earliest offsets into the typed click table;
    undecodable values are set aside."""
    run = work_dir(spark, "ingest_clicks")
    database = f"clickstream_{run.rsplit('-', 1)[-1][:12]}"
    lake.ensure_database(spark, database, f"{run}/db")
    registry = load_registry(tables.schema_versions(spark, root))
    table = jobs.ClickTable(spark, f"{run}/filtered_clickstream", f"{database}.filtered_clickstream")
    runner.finish(jobs.run_click_ingestion(log_stream(spark, root), registry, table,
                                           mode=CATCH_UP, on_error="mark"))
    return table.read()


def scan_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the log streamed from the start, envelope unchanged."""
    run = work_dir(spark, "scan_earliest")
    out = f"{run}/messages"
    runner.finish(runner.append_to_path(log_stream(spark, root), out, f"{run}/checkpoint", mode=CATCH_UP))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def archive_log_by_day(spark: SparkSession, root: str) -> DataFrame:
    run = work_dir(spark, "archive_log_by_day")
    archive = f"{run}/archive"
    runner.finish(jobs.run_archive(log_stream(spark, root), archive, f"{run}/checkpoint", mode=CATCH_UP))
    return jobs.read_archive(spark, archive)


def streaming_dedup(spark: SparkSession, root: str) -> DataFrame:
    run = work_dir(spark, "streaming_dedup")
    registry = load_registry(tables.schema_versions(spark, root))
    table = lake.ChangelogTable(spark, f"{run}/events")
    runner.finish(jobs.run_upserts(jobs.first_copies(log_stream(spark, root), registry), table,
                                   f"{run}/checkpoint", mode=CATCH_UP))
    return jobs.read_first_copies(table)


def streaming_approx_users(spark: SparkSession, root: str) -> DataFrame:
    run = work_dir(spark, "streaming_approx_users")
    registry = load_registry(tables.schema_versions(spark, root))
    table = lake.ChangelogTable(spark, f"{run}/sketches")
    runner.finish(jobs.run_daily_user_sketches(log_stream(spark, root), registry, table,
                                               f"{run}/checkpoint", mode=CATCH_UP))
    return jobs.read_daily_user_estimates(table)


def recover_failed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every message as text, then report those that failed and add
    the ones that only used another schema version to the ingested table."""
    run = work_dir(spark, "recover_failed_messages")
    registry = load_registry(tables.schema_versions(spark, root))
    text, report = lake.ChangelogTable(spark, f"{run}/clickstream_events"), lake.ChangelogTable(spark, f"{run}/failures")
    runner.finish(jobs.run_text_ingestion(log_stream(spark, root), registry, text, f"{run}/ingestion", mode=CATCH_UP))
    runner.finish(jobs.run_failure_report(log_stream(spark, root), registry, report, f"{run}/recovery",
                                          recover_into=text, mode=CATCH_UP))
    return report.read(jobs.failure_schema(registry)).drop("batch_id")


def produce_clickstream(spark: SparkSession, root: str, n: int | None = None, seed: int = 42, runs: int = 3) -> DataFrame:
    """Publish ``n`` generated events (as many as the events table has by
    default) to a new log, as a stream that stops and resumes between runs."""
    run = work_dir(spark, "produce_clickstream")
    history = tables.click_history(spark, root)
    registry, lists = load_registry(tables.schema_versions(spark, root)), value_lists(history)
    n = history.count() if n is None else n
    log = lake.ChangelogTable(spark, f"{run}/log")
    for _ in range(runs):
        runner.finish(jobs.run_producer(spark, n, lists, registry, log, f"{run}/checkpoint", version=2, seed=seed,
                                        rows_per_batch=max(1, -(-n // runs)), mode=CATCH_UP))
    return log.read(ENVELOPE_SCHEMA).drop("batch_id", "timestampType")
