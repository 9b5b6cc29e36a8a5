"""User behaviour over the events table: sessions, funnels, paths and segments.

Per-user sequence steps use ``tributary.operators.sequences`` so a crawler's
rows are spread over many tasks; aggregates are hash aggregates with map-side
partial steps; distinct counts deduplicate their pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import MICROS_PER_MINUTE, floor_micros, utc_day, utc_hour, utc_minute
from tributary.operators.analytics import CLICK, is_action
from tributary.operators.sequences import with_previous
from tributary.session import ensure_checkpoint_dir

TRANSITION_ORDER = ["event_time", "ingested_at", "event_id", "page"]


# --------------------------------------------------------------- sessions

SESSIONIZE_USERS_SQL = """
WITH o AS (SELECT "user", event_time, action, page,
                  lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time) AS prev
           FROM click_history),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT "user", min(event_time) AT TIME ZONE 'UTC' AS session_start,
       max(event_time) AT TIME ZONE 'UTC' AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(DISTINCT page) AS pages
FROM s GROUP BY "user", sid
"""


def sessionize_users(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions per user: a new one starts at a user's first row and wherever
    more than ``gap_minutes`` passed since the previous row.

    Rows of one user that fall into the same stretch of ``gap_minutes`` are
    always in one session. So they are aggregated first, and only stretches are
    put in order: a user with very many rows costs no more than one who is
    always active. Rows without a user count as one user's, those without a
    time are a session of their own.
    """
    gap = int(gap_minutes * MICROS_PER_MINUTE)
    visits = (events.groupBy("user", floor_micros("event_time", max(gap, 1)).alias("_from"), "page")
              .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                   F.count(F.lit(1)).alias("_events"), F.count(F.when(is_action(CLICK), F.lit(1))).alias("_clicks")))
    in_order = Window.partitionBy("user").orderBy("_from")
    spans = visits.groupBy("user", "_from").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = spans.withColumn("_start", F.when(pause.isNull() | (pause > gap), F.col("_first")))
    known = starts.select(F.struct("user", "_from").alias("_of"),
                          F.last("_start", ignorenulls=True).over(in_order).alias("session_start"))
    per_page = (visits.join(known, F.col("user").eqNullSafe(F.col("_of.user")) & F.col("_from").eqNullSafe(F.col("_of._from")))
                .groupBy("user", "session_start", "page")
                .agg(F.max("_last").alias("_last"), F.sum("_events").alias("_events"), F.sum("_clicks").alias("_clicks")))
    return (per_page.groupBy("user", "session_start")
            .agg(F.max("_last").alias("session_end"), F.sum("_events").alias("events"), F.sum("_clicks").alias("clicks"),
                 F.count("page").alias("pages")))


# ----------------------------------------------------------------- funnel

ACTION_FUNNEL_SQL = """
WITH r AS (SELECT "user", CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, action, event_time
           FROM click_history),
f AS (SELECT "user", day, min(event_time) FILTER (WHERE action = 'view') AS first_view,
             max(event_time) FILTER (WHERE action = 'submit') AS last_submit
      FROM r GROUP BY 1, 2),
c AS (SELECT r."user", r.day, min(r.event_time) AS first_click
      FROM r JOIN f ON r."user" = f."user" AND r.day = f.day
      WHERE r.action = 'click' AND r.event_time > f.first_view GROUP BY 1, 2)
SELECT f.day, count(f.first_view) AS viewed, count(c.first_click) AS clicked,
       count(*) FILTER (WHERE f.last_submit > c.first_click) AS submitted
FROM f LEFT JOIN c ON f."user" = c."user" AND f.day = c.day
GROUP BY f.day
"""


def action_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: users who viewed; who clicked after some view that day;
    who submitted after such a click. Actions are matched verbatim."""
    rows = events.select("user", utc_day("event_time").alias("day"), "action", "event_time")
    firsts = (rows.groupBy("user", "day")
              .agg(F.min(F.when(is_action("view"), F.col("event_time"))).alias("first_view"),
                   F.max(F.when(is_action("submit"), F.col("event_time"))).alias("last_submit")))
    clicks = rows.where(is_action(CLICK)).select("user", "day", F.col("event_time").alias("click_time"))
    first_click = (clicks.join(firsts.where(F.col("first_view").isNotNull()), ["user", "day"])
                   .where(F.col("click_time") > F.col("first_view"))
                   .groupBy("user", "day").agg(F.min("click_time").alias("first_click")))
    per_user = firsts.join(first_click, ["user", "day"], "left")
    return (per_user.groupBy("day")
            .agg(F.count(F.when(F.col("first_view").isNotNull(), F.lit(1))).alias("viewed"),
                 F.count(F.when(F.col("first_click").isNotNull(), F.lit(1))).alias("clicked"),
                 F.count(F.when(F.col("last_submit") > F.col("first_click"), F.lit(1))).alias("submitted")))


# ------------------------------------------------------------------ rates

HIGH_RATE_USERS_SQL = """
WITH m AS (SELECT "user", date_trunc('minute', event_time AT TIME ZONE 'UTC') AS minute, count(*) AS n
           FROM click_history GROUP BY 1, 2),
p AS (SELECT "user", max(n) AS peak_events, count(*) FILTER (WHERE n > 60) AS busy_minutes
      FROM m GROUP BY 1)
SELECT p."user", min(m.minute) AS peak_minute, p.peak_events, p.busy_minutes
FROM p JOIN m ON p."user" = m."user" AND m.n = p.peak_events
WHERE p.peak_events > 60
GROUP BY p."user", p.peak_events, p.busy_minutes
"""


def high_rate_users(events: DataFrame, threshold: int = 60) -> DataFrame:
    """Users with a UTC minute of more than ``threshold`` events: the peak
    count, the earliest minute reaching it and the number of busy minutes."""
    minutes = (events.groupBy("user", utc_minute("event_time").alias("minute"))
               .agg(F.count(F.lit(1)).alias("events")))
    # max over (count, -minute) finds the peak and its earliest minute at once
    peak = F.max(F.struct(F.col("events"), (-F.unix_micros("minute")).alias("neg")))
    return (minutes.groupBy("user")
            .agg(peak.alias("_peak"),
                 F.count(F.when(F.col("events") > threshold, F.lit(1))).alias("busy_minutes"))
            .where(F.col("_peak.events") > threshold)
            .select("user",
                    F.timestamp_micros(-F.col("_peak.neg")).alias("peak_minute"),
                    F.col("_peak.events").alias("peak_events"),
                    "busy_minutes"))


# -------------------------------------------------------------- retention

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT "user", CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM click_history),
c AS (SELECT "user", min(day) AS cohort_day FROM a GROUP BY 1)
SELECT c.cohort_day, CAST(a.day - c.cohort_day AS INTEGER) AS day_offset, count(*) AS users
FROM a JOIN c USING ("user")
GROUP BY 1, 2
"""


def cohort_retention(events: DataFrame) -> DataFrame:
    """Users of each first-day cohort active ``day_offset`` days later."""
    active = events.select("user", utc_day("event_time").alias("day")).distinct()
    cohorts = active.groupBy("user").agg(F.min("day").alias("cohort_day"))
    return (active.join(cohorts, "user")
            .groupBy("cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset"))
            .agg(F.count(F.lit(1)).alias("users")))


# ------------------------------------------------------------ page paths

PAGE_TRANSITIONS_SQL = """
SELECT prev_page AS from_page, page AS to_page, count(*) AS moves
FROM (SELECT page, lag(page) OVER (PARTITION BY "user"
                                   ORDER BY event_time, ingested_at, event_id, page NULLS FIRST) AS prev_page
      FROM click_history)
WHERE prev_page IS NOT NULL AND page IS NOT NULL
GROUP BY 1, 2
"""

NEXT_PAGE_MODEL_SQL = """
WITH t AS (""" + PAGE_TRANSITIONS_SQL + """),
s AS (SELECT from_page, sum(moves) AS support FROM t GROUP BY 1),
b AS (SELECT from_page, to_page, moves,
             row_number() OVER (PARTITION BY from_page ORDER BY moves DESC, to_page) AS r FROM t)
SELECT b.from_page, b.to_page AS next_page, b.moves / s.support AS probability, CAST(s.support AS BIGINT) AS support
FROM b JOIN s USING (from_page) WHERE r = 1
"""


def page_transitions(events: DataFrame) -> DataFrame:
    """Moves between consecutive rows of a user where both pages are set."""
    rows = events.select(*TRANSITION_ORDER, "user")
    prev = with_previous(rows, "user", TRANSITION_ORDER, ["page"])
    return (prev.where(F.col("prev_page").isNotNull() & F.col("page").isNotNull())
            .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("moves")))


def next_page_model(transitions: DataFrame) -> DataFrame:
    """Most likely next page per page, with its probability and support."""
    totals = transitions.groupBy("from_page").agg(F.sum("moves").cast("bigint").alias("support"))
    order = Window.partitionBy("from_page").orderBy(F.col("moves").desc(), F.col("to_page").asc())
    best = (transitions.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("from_page", F.col("to_page").alias("next_page"), "moves"))
    return (best.join(totals, "from_page")
            .select("from_page", "next_page",
                    (F.col("moves") / F.col("support")).alias("probability"), "support"))


# Rank vectors of at most this many bytes are broadcast into the edge join;
# larger ones are joined by shuffling on the page.
MAX_BROADCAST_BYTES = 64 << 20


def page_rank(spark: SparkSession, transitions: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-9, block: int = 10) -> DataFrame:
    """PageRank on the page-transition graph, by distributed power iteration.

    Edge weights are moves over all moves leaving the source page. Rank that
    sits on pages with no outgoing move is spread evenly, like the teleport
    step. With both spread uniformly, the PageRank vector is the normalised
    solution of ``x = damping * W x + (1 - damping) / N``, which needs no
    global sum inside an iteration, and a page nobody moves to keeps the
    constant teleport value, so only pages with incoming moves are stored.

    Pages are numbered first, so the iterations move numbers, not page text.
    Each iteration joins the edges with the current values (broadcast when
    their size in bytes, which is measured first, is small enough) and sums by
    target page: one shuffle. ``block`` iterations run as one chained plan,
    the result is checkpointed to cut the lineage, and the L1 change between
    the last two normalised iterates decides whether to go on; iteration
    stops once it is below ``tolerance``.
    """
    ensure_checkpoint_dir(spark)
    named = (transitions.select(F.explode(F.array("from_page", "to_page")).alias("name")).distinct()
             .withColumn("page", F.monotonically_increasing_id()).checkpoint())
    n = named.count()
    size, nodes = 32 * n, named.select("page")
    source, target = (named.select(F.col("name").alias(c), F.col("page").alias(i)) for c, i in (("from_page", "src"), ("to_page", "dst")))
    out_w = transitions.groupBy("from_page").agg(F.sum("moves").alias("_out"))
    edges = (transitions.join(out_w, "from_page").join(source, "from_page").join(target, "to_page")
             .select("src", "dst", (F.col("moves") / F.col("_out")).alias("w")).checkpoint())
    if n == 0:
        return named.select(F.col("name").alias("page"), F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    share = F.broadcast if size <= MAX_BROADCAST_BYTES else (lambda df: df)

    def step(x: DataFrame) -> DataFrame:
        values = x.select(F.col("page").alias("src"), "x")
        return (edges.join(share(values), "src", "left")
                .groupBy(F.col("dst").alias("page"))
                .agg((F.lit(teleport) + F.lit(damping)
                      * F.sum(F.col("w") * F.coalesce("x", F.lit(teleport)))).alias("x")))

    x = step(nodes.select("page", F.lit(teleport).alias("x")))
    while True:
        for _ in range(block - 1):
            x = step(x)
        prev = x.select("page", F.col("x").alias("prev"))
        pair = (step(x).join(prev, "page", "full")
                .select("page", F.coalesce("x", F.lit(teleport)).alias("x"),
                        F.coalesce("prev", F.lit(teleport)).alias("prev"))
                .checkpoint())
        stored = pair.agg(F.sum("x").alias("s"), F.sum("prev").alias("p"), F.count(F.lit(1)).alias("k")).first()
        rest = teleport * (n - stored["k"])
        s_cur, s_prev = stored["s"] + rest, stored["p"] + rest
        delta = pair.agg(F.sum(F.abs(F.col("x") / F.lit(s_cur) - F.col("prev") / F.lit(s_prev)))).first()[0]
        delta += rest * abs(1.0 / s_cur - 1.0 / s_prev)
        x = pair.select("page", "x")
        if delta < tolerance:
            break
    ranked = named.join(x, "page", "left")
    return ranked.select(F.col("name").alias("page"), (F.coalesce("x", F.lit(teleport)) / F.lit(s_cur)).alias("rank"))


# --------------------------------------------------------------- segments

def user_features(events: DataFrame) -> DataFrame:
    """Activity features per user: volume, click share, page breadth, active
    days, share of night-time events and actions per active day."""
    per_day = (events.groupBy("user", utc_day("event_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(is_action(CLICK), F.lit(1))).alias("c"),
                    F.count(F.when(F.pmod(F.unix_seconds("event_time"), F.lit(86_400)) < 6 * 3600,
                                   F.lit(1))).alias("night")))
    pages = (events.where(F.col("page").isNotNull()).select("user", "page").distinct()
             .groupBy("user").agg(F.count(F.lit(1)).alias("pages")))
    feats = (per_day.groupBy("user")
             .agg(F.sum("n").alias("events"), F.sum("c").alias("clicks"),
                  F.sum("night").alias("night_events"), F.count(F.lit(1)).alias("active_days"))
             .join(pages, "user", "left"))
    return feats.select(
        "user",
        F.col("events").cast("bigint").alias("events"),
        (F.col("clicks") / F.col("events")).alias("click_share"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.col("active_days").cast("bigint").alias("active_days"),
        (F.col("night_events") / F.col("events")).alias("night_share"),
        (F.col("events") / F.col("active_days")).alias("events_per_day"))


def user_segments(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users by their activity features with k-means (Spark ML).

    Volume features are log-scaled and all features standardized, so a
    crawler's volume does not swamp the other dimensions. Output: the
    features, the segment number and the distance to the segment centre.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = user_features(events)
    prepared = feats.select(
        "*",
        F.log1p("events").alias("_log_events"), F.log1p("pages").alias("_log_pages"),
        F.log1p("events_per_day").alias("_log_rate"))
    inputs = ["_log_events", "click_share", "_log_pages", "active_days", "night_share", "_log_rate"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(prepared)

    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array("_features")
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(arr.alias("x"), F.element_at(centre_cols, F.col("segment") + 1).alias("c")),
        F.lit(0.0), lambda acc, p: acc + (p["x"] - p["c"]) * (p["x"] - p["c"])))
    return scored.select("user", F.col("segment").cast("int").alias("segment"),
                         "events", "click_share", "pages", "active_days", "night_share",
                         "events_per_day", dist.alias("distance"))


# -------------------------------------------------------------- anomalies

def traffic_anomalies(events: DataFrame, z_threshold: float = 3.5) -> DataFrame:
    """Hourly event volume against a learned daily pattern.

    The normal level for each UTC hour of day is the median of that hour's
    volume over all days, and its spread the median absolute deviation
    (robust to the anomalies themselves). Each hour gets a robust z-score,
    ``0.6745 * (events - median) / mad``, and is flagged beyond
    ``z_threshold``.
    """
    hourly = (events.groupBy(utc_hour("event_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("events"))
              .withColumn("hour_of_day", F.pmod(F.unix_seconds("hour") / F.lit(3600), F.lit(24)).cast("int")))
    pattern = (hourly.groupBy("hour_of_day")
               .agg(F.percentile("events", 0.5).alias("expected")))
    dev = (hourly.join(pattern, "hour_of_day")
           .withColumn("_absdev", F.abs(F.col("events") - F.col("expected"))))
    mad = dev.groupBy("hour_of_day").agg(F.percentile("_absdev", 0.5).alias("mad"))
    scored = dev.join(mad, "hour_of_day").withColumn(
        "z_score", F.when(F.col("mad") > 0, F.lit(0.6745) * (F.col("events") - F.col("expected")) / F.col("mad"))
        .otherwise(F.when(F.col("events") == F.col("expected"), F.lit(0.0))
                   .otherwise(F.lit(float("inf")) * F.signum(F.col("events") - F.col("expected")))))
    return scored.select("hour", "hour_of_day", "events", "expected", "mad", "z_score",
                         (F.abs("z_score") > z_threshold).alias("is_anomaly"))

