"""Data quality on landed tables: duplicates, validation and lateness.

Ingestion appends at least what it reads and sometimes more (a republished
event, a re-run batch), and the lenient decoder lands undecodable messages as
all-NULL rows. These jobs find and fold such rows. Choosing one row per key
uses ``min``/``max`` over a struct of the ordering columns, an aggregate with
a map-side partial step, so a key's copies are reduced inside each task
before the shuffle and no group is ever sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import parse_epoch_millis_text, utc_day

EVENT_COLUMNS = ["event_id", "user", "action", "event_time", "company", "page", "ingested_at"]


def pick_one_per_key(df: DataFrame, key: str, order: list[str], latest: bool = False) -> DataFrame:
    """One row per ``key``: the least (or greatest) row by ``order``, NULL
    lowest, text by UTF-8 bytes. All columns are kept as stored."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return (df.groupBy(key).agg(agg.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key])
            .select(*df.columns))


DEDUP_EVENTS_SQL = """
SELECT event_id, "user", action, event_time AT TIME ZONE 'UTC' AS event_time, company, page,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, "user" NULLS FIRST,
              action NULLS FIRST, event_time NULLS FIRST, company NULLS FIRST, page NULLS FIRST) AS r
      FROM click_history)
WHERE r = 1
"""


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep, per event id, the first ingested copy (ties: least by the other
    columns in order)."""
    return pick_one_per_key(events, "event_id",
                            ["ingested_at", "user", "action", "event_time", "company", "page"])


def latest_per_event(events: DataFrame) -> DataFrame:
    """Keep, per event id, the last ingested copy (ties: greatest by the
    other columns in order)."""
    return pick_one_per_key(events, "event_id",
                            ["ingested_at", "user", "action", "event_time", "company", "page"],
                            latest=True)


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_id, "user", action, event_time, company, page, ingested_at)) AS versions,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_ingested,
       max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested
FROM click_history GROUP BY event_id HAVING count(*) > 1
"""


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids with more than one row: copies, distinct full rows, and the
    first and last ingestion time. Identical rows collapse map-side first."""
    versions = (events.groupBy(*EVENT_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("event_id")
            .agg(F.sum("_copies").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested"))
            .where(F.col("copies") > 1))


# ---------------------------------------------------------------- text rows

EVENT_TIME_SQL = """
SELECT event_id, "user", action, "timestamp", company, page,
       CASE WHEN regexp_full_match("timestamp", '-?[0-9]+')
                 AND TRY_CAST("timestamp" AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(TRY_CAST("timestamp" AS BIGINT) * 1000) END AS event_time
FROM click_events_text
"""

VALIDATE_TEXT_EVENTS_SQL = """
SELECT event_id, "user", action, event_time, company, page
FROM (""" + EVENT_TIME_SQL + """)
WHERE event_id IS NOT NULL AND "user" IS NOT NULL AND action IS NOT NULL AND event_time IS NOT NULL
"""

def with_event_time_text(text_events: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """All columns plus ``event_time`` parsed from epoch-millisecond text
    (NULL when the text is not a valid instant)."""
    return text_events.withColumn("event_time", parse_epoch_millis_text(F.col(text_col)))


def _reject_reason() -> F.Column:
    parsed = parse_epoch_millis_text(F.col("timestamp"))
    return (F.when(F.col("event_id").isNull(), F.lit("event_id"))
            .when(F.col("user").isNull(), F.lit("user"))
            .when(F.col("action").isNull(), F.lit("action"))
            .when(F.col("timestamp").isNull() | parsed.isNull(), F.lit("timestamp")))


def classify_text_events(text_events: DataFrame) -> DataFrame:
    """Text rows with ``event_time`` and ``reject_column``: the first
    required column that is missing or invalid, NULL for a valid row."""
    return (text_events
            .withColumn("event_time", parse_epoch_millis_text(F.col("timestamp")))
            .withColumn("reject_column", _reject_reason()))


def valid_text_events(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reject_column").isNull())
            .select("event_id", "user", "action", "event_time", "company", "page"))


def rejected_text_events(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reject_column").isNotNull())
            .select("event_id", "user", "action", "timestamp", "company", "page", "reject_column"))


# ----------------------------------------------------------------- lateness

LATE_EVENT_REPORT_SQL = """
WITH b AS (SELECT ingested_at, max(event_time) AS m FROM click_history GROUP BY 1),
w AS (SELECT ingested_at,
             max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS wm
      FROM b)
SELECT CAST(h.ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE h.event_time < w.wm) AS late_rows,
       max(epoch_us(w.wm) - epoch_us(h.event_time)) FILTER (WHERE h.event_time < w.wm) / 1e6
         AS max_behind_seconds
FROM click_history h JOIN w USING (ingested_at)
GROUP BY 1
"""

def late_event_report(events: DataFrame, delay_seconds: float = 5.0) -> DataFrame:
    """Rows per ingestion day behind the watermark of earlier batches.

    A batch is the set of rows sharing one ``ingested_at``. Its watermark is
    the newest event time among all earlier batches minus the delay. Batches
    are summarised to one row each; the running maximum is taken per
    ingestion day (a window over that day's batches) and across days (a
    window over one row per day), so no task holds more than a day of batch
    summaries. The watermarks are joined back to the rows on ``ingested_at``.
    """
    batches = (events.groupBy("ingested_at").agg(F.max("event_time").alias("batch_max"))
               .withColumn("_day", utc_day("ingested_at")))
    earlier_today = (Window.partitionBy("_day").orderBy("ingested_at")
                     .rowsBetween(Window.unboundedPreceding, -1))
    within = batches.withColumn("_today", F.max("batch_max").over(earlier_today))
    days = batches.groupBy("_day").agg(F.max("batch_max").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("_day", F.max("_day_max").over(earlier_days).alias("_before"))
    delay_micros = int(delay_seconds * 1_000_000)
    newest = F.greatest("_today", "_before")
    marks = (within.join(prior, "_day", "left")
             .select("ingested_at",
                     F.timestamp_micros(F.unix_micros(newest) - F.lit(delay_micros)).alias("watermark")))
    joined = events.select("ingested_at", "event_time").join(marks, "ingested_at", "left")
    behind = (F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = F.col("event_time") < F.col("watermark")
    return (joined.groupBy(utc_day("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(F.when(late, behind)).alias("max_behind_seconds")))
