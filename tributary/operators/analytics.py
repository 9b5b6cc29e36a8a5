"""Batch metrics over the typed events table (``click_history``).

Each function is a plain ``DataFrame -> DataFrame`` transformation over rows
with the event-table columns (``event_id, user, action, event_time, company,
page, ingested_at``). Values are compared verbatim: ``'Click'`` is not
``'click'`` and ``'/pricing/'`` is not ``'/pricing'``. Days, hours and minutes
are UTC regardless of the session time zone.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (a crawler user, the home page) is combined inside each task before
the shuffle and never lands whole on one reducer. Each ``*_SQL`` constant
states the same result in plain SQL over the raw tables; the test suite runs
it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import utc_day, utc_hour

CLICK = "click"


def is_action(action: str) -> F.Column:
    """Exact match on the raw action text; NULL never matches."""
    return F.col("action") == F.lit(action)


# ---------------------------------------------------------------- rows

HISTORY_ROWS_SQL = """
SELECT event_id, "user", action, event_time AT TIME ZONE 'UTC' AS event_time, company, page,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM click_history
"""

CLICK_ROWS_SQL = """
SELECT event_id, "user", action, event_time AT TIME ZONE 'UTC' AS event_time, company, page,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM click_history WHERE action = 'click'
"""

PROJECT_RENAME_SQL = """
SELECT event_id, "user", action, event_time AT TIME ZONE 'UTC' AS event_time, company FROM click_history
"""


# ---------------------------------------------------------------- counts

PAGE_VIEWS_SQL = """
SELECT page, count(*) AS views
FROM click_history WHERE action = 'click'
GROUP BY page
"""


def page_views(events: DataFrame, dim: str = "page", action: str = CLICK) -> DataFrame:
    """Rows with the given action per value of ``dim`` (NULL is its own group)."""
    return (events.where(is_action(action))
            .groupBy(dim)
            .agg(F.count(F.lit(1)).alias("views")))


CLICKS_PER_USER_SQL = """
SELECT "user", count(*) AS clicks
FROM click_history WHERE action = 'click'
GROUP BY "user"
"""


def clicks_per_user(events: DataFrame) -> DataFrame:
    return (events.where(is_action(CLICK))
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("clicks")))


ACTIONS_PER_COMPANY_SQL = """
SELECT company, action, count(*) AS events
FROM click_history
GROUP BY company, action
"""


def actions_per_company(events: DataFrame) -> DataFrame:
    return events.groupBy("company", "action").agg(F.count(F.lit(1)).alias("events"))


HOURLY_ACTION_COUNTS_SQL = """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour, action, count(*) AS events
FROM click_history
GROUP BY 1, 2
"""


def hourly_action_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(utc_hour("event_time").alias("hour"), "action")
            .agg(F.count(F.lit(1)).alias("events")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT "user") AS users
FROM click_history
GROUP BY 1
"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per UTC day.

    Deduplicating ``(day, user)`` first keeps the distinct step a plain
    two-level aggregate: the partial step removes repeats inside each task.
    """
    pairs = events.select(utc_day("event_time").alias("day"), "user").where(F.col("user").isNotNull())
    return (pairs.distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("users")))


TOP_PAGES_DAILY_SQL = """
SELECT day, rank, page, clicks FROM (
  SELECT day, page, clicks,
         CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, page) AS INTEGER) AS rank
  FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, page, count(*) AS clicks
        FROM click_history WHERE action = 'click' AND page IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""


def top_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked pages per UTC day; ties go to the smaller page text.

    The filter on ``row_number`` lets Spark insert a per-partition group limit
    before the window's shuffle, so each task ships at most ``k`` rows per day
    instead of every distinct page.
    """
    counts = (events.where(is_action(CLICK) & F.col("page").isNotNull())
              .groupBy(utc_day("event_time").alias("day"), "page")
              .agg(F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("day").orderBy(F.col("clicks").desc(), F.col("page").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "page", "clicks"))


CLICK_SHARE_BY_COMPANY_SQL = """
SELECT company, count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CAST(count(*) FILTER (WHERE action = 'click') AS DOUBLE) / count(*) AS click_share
FROM click_history
GROUP BY company
"""


def click_share_by_company(events: DataFrame) -> DataFrame:
    clicks = F.count(F.when(is_action(CLICK), F.lit(1)))
    return (events.groupBy("company")
            .agg(F.count(F.lit(1)).alias("events"), clicks.alias("clicks"))
            .withColumn("click_share", F.col("clicks").cast("double") / F.col("events")))


USER_FIRST_LAST_SEEN_SQL = """
SELECT "user", min(event_time) AT TIME ZONE 'UTC' AS first_seen,
       max(event_time) AT TIME ZONE 'UTC' AS last_seen,
       count(*) AS events, count(DISTINCT page) AS pages
FROM click_history
GROUP BY "user"
"""


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """First and last event time, events and distinct pages per user.

    The distinct pages are counted from ``(user, page)`` pairs that are
    deduplicated map-side, then summed per user together with the pairs'
    partial counts and extremes; a heavy user therefore never has its raw
    rows gathered in one task.
    """
    pairs = (events.groupBy("user", "page")
             .agg(F.min("event_time").alias("first_seen"),
                  F.max("event_time").alias("last_seen"),
                  F.count(F.lit(1)).alias("events")))
    return (pairs.groupBy("user")
            .agg(F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.count("page").alias("pages")))


NORMALIZED_PAGE_VIEWS_SQL = r"""
SELECT CASE WHEN p = '' THEN '/' ELSE p END AS path, count(*) AS views
FROM (SELECT regexp_replace(regexp_extract(page, '^[^?#]*', 0), '/+$', '') AS p
      FROM click_history WHERE action = 'click' AND page IS NOT NULL)
GROUP BY 1
"""


def page_path(page: F.Column) -> F.Column:
    """A page cut before its first ``?`` or ``#``, trailing slashes removed
    (``/`` when nothing else is left). Case and percent-escapes are kept."""
    stripped = F.regexp_replace(F.regexp_extract(page, r"^[^?#]*", 0), r"/+\z", "")
    return F.when(stripped == "", F.lit("/")).otherwise(stripped)


def normalized_page_views(events: DataFrame) -> DataFrame:
    return (events.where(is_action(CLICK) & F.col("page").isNotNull())
            .groupBy(page_path(F.col("page")).alias("path"))
            .agg(F.count(F.lit(1)).alias("views")))


SLIDING_WINDOW_CLICKS_SQL = """
SELECT window_start AT TIME ZONE 'UTC' AS window_start,
       (window_start + INTERVAL 10 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS clicks, count(DISTINCT "user") AS users
FROM (SELECT "user", time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL 5 MINUTE * k AS window_start
      FROM click_history, (VALUES (0), (1)) AS shift(k)
      WHERE action = 'click')
GROUP BY window_start
"""


def sliding_window_clicks(events: DataFrame, length: str = "10 minutes",
                          slide: str = "5 minutes") -> DataFrame:
    """Clicks and distinct clicking users per sliding event-time window.

    ``window`` with a slide assigns each row to every window holding it
    (two here); windows are aligned to the epoch in UTC. Distinct users come
    from ``(window, user)`` pairs deduplicated map-side.
    """
    clicks = events.where(is_action(CLICK)).select(F.window("event_time", length, slide).alias("w"), "user")
    per_user = clicks.groupBy("w", "user").agg(F.count(F.lit(1)).alias("_n"))
    return (per_user.groupBy("w")
            .agg(F.sum("_n").cast("bigint").alias("clicks"), F.count("user").alias("users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks", "users"))
