"""Maintenance and monitoring of the message log and its consumer groups.

A topic has few partitions, so anything keyed by ``(topic, partition)`` alone
is a hot key by construction: a third of the log sits in each partition of
a three-partition topic. Per-partition results are therefore always built
from map-side partial aggregates, and per-partition positions (start offsets,
committed positions) become a filter on the log, which its Parquet files can
be pruned by, rather than a shuffle on the partition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.timefn import millis_to_instant, utc_minute
from tributary.operators import decode as dec
from tributary.operators.sequences import with_previous
from tributary.session import broadcast_if_small
from tributary.sources.registry import DEFAULT_SUBJECT, Registry

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
TOPIC_PARTITION = ["topic", "partition"]

# --------------------------------------------------------------- reports

OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM click_log GROUP BY topic, "partition"
"""

PARTITION_SKEW_REPORT_SQL = """
SELECT topic, "partition", messages, keys, value_bytes,
       messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM (SELECT topic, "partition", count(*) AS messages, count(DISTINCT key) AS keys,
             sum(coalesce(octet_length(value), 0)) AS value_bytes
      FROM click_log GROUP BY topic, "partition")
"""

THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute, topic, "partition",
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS value_bytes
FROM click_log GROUP BY 1, 2, 3
"""

CONSUMER_LAG_SQL = """
WITH current AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS r
    FROM consumer_commits) WHERE r = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM click_log GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       c.committed_at AT TIME ZONE 'UTC' AS committed_at, e.log_end_offset,
       e.log_end_offset - c.committed_offset AS lag
FROM current c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

OFFSET_REWINDS_SQL = """
SELECT group_id, topic, "partition", committed_at AT TIME ZONE 'UTC' AS committed_at, committed_offset,
       previous_offset, previous_offset - committed_offset AS moved_back
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset
      FROM consumer_commits)
WHERE committed_offset < previous_offset
"""

def offset_gap_check(log: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing and repeated
    positions. Distinct offsets are counted from deduplicated pairs."""
    per_offset = (log.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_offset.groupBy(*TOPIC_PARTITION)
            .agg(F.sum("_n").cast("bigint").alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("_distinct"))
            .select(*TOPIC_PARTITION, "messages", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
                    (F.col("messages") - F.col("_distinct")).alias("repeated")))


def partition_skew_report(log: DataFrame) -> DataFrame:
    """Messages, distinct keys, value bytes and share of the topic per partition."""
    per_key = (log.groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_bytes")))
    parts = (per_key.groupBy(*TOPIC_PARTITION)
             .agg(F.sum("_n").cast("bigint").alias("messages"),
                  F.count("key").alias("keys"),
                  F.sum("_bytes").cast("bigint").alias("value_bytes")))
    topic = Window.partitionBy("topic")
    return parts.withColumn("share", F.col("messages") / F.sum("messages").over(topic))


def throughput_per_minute(log: DataFrame) -> DataFrame:
    return (log.groupBy(utc_minute("timestamp").alias("minute"), "topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes")))


COMPACT_BY_KEY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS r
      FROM click_log WHERE key IS NOT NULL)
WHERE r = 1 AND value IS NOT NULL
"""

REPLAY_FROM_TIME_SQL = """
SELECT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       l."timestampType"
FROM click_log l
JOIN (SELECT topic, "partition", min("offset") AS start FROM click_log
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00' GROUP BY 1, 2) s
  ON l.topic = s.topic AND l."partition" = s."partition"
WHERE l."offset" >= s.start
"""

RESUME_FROM_COMMITS_SQL = """
WITH c AS (SELECT topic, "partition", committed_offset FROM (
             SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                          ORDER BY committed_at DESC, committed_offset DESC) AS r
             FROM consumer_commits WHERE group_id = 'clicks-ingest') WHERE r = 1)
SELECT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM click_log l LEFT JOIN c ON l.topic = c.topic AND l."partition" = c."partition"
WHERE c.committed_offset IS NULL OR l."offset" >= c.committed_offset
"""


# ------------------------------------------------------- consumer groups

# Positions of more topic partitions than this are joined instead: a filter
# with a term for each would take longer to plan than it saves.
MAX_LITERAL_POSITIONS = 100


def from_positions(log: DataFrame, positions: DataFrame, others: bool) -> DataFrame:
    """Messages at or after the ``start`` of their topic partition; ``others``
    keeps partitions without a position whole, else they are left out."""
    positions = positions.select(*TOPIC_PARTITION, F.col("start").alias("_start")).where("_start is not null")
    known = positions.limit(MAX_LITERAL_POSITIONS + 1).collect()
    if len(known) > MAX_LITERAL_POSITIONS:
        joined = log.join(broadcast_if_small(positions), TOPIC_PARTITION, "left" if others else "inner")
        return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*log.columns)
    places = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) for r in known]
    keep = reduce(or_, [p & (F.col("offset") >= r["_start"]) for p, r in zip(places, known)], F.lit(False))
    if others:
        keep = keep | ~reduce(or_, places, F.lit(False)) | F.col("topic").isNull() | F.col("partition").isNull()
    return log.where(keep)


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition (ties: higher offset)."""
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(latest.alias("_c"))
            .select("group_id", "topic", "partition",
                    F.col("_c.committed_offset").alias("committed_offset"),
                    F.col("_c.committed_at").alias("committed_at")))


def log_end_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy(*TOPIC_PARTITION).agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of the log."""
    ends = broadcast_if_small(log_end_offsets(log))
    return (current_positions(commits).join(ends, TOPIC_PARTITION, "left")
            .select("group_id", "topic", "partition", "committed_offset", "committed_at",
                    "log_end_offset", (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position back, with the distance moved.

    Each commit is compared with the previous commit of its group and topic
    partition in (time, offset) order; the sequence is split into hourly
    buckets so a long commit history never sits in one task.
    """
    keyed = commits.withColumn("_key", F.struct("group_id", "topic", "partition"))
    prev = with_previous(keyed, "_key", ["committed_at", "committed_offset"], ["committed_offset"],
                         prefix="previous_")
    return (prev.where(F.col("committed_offset") < F.col("previous_committed_offset"))
            .select("group_id", "topic", "partition", "committed_at", "committed_offset",
                    F.col("previous_committed_offset").alias("previous_offset"),
                    (F.col("previous_committed_offset") - F.col("committed_offset")).alias("moved_back")))


def resume_from_commits(log: DataFrame, commits: DataFrame, group: str = "clicks-ingest") -> DataFrame:
    """Messages at or after the group's current position in each partition;
    a partition the group never committed is read from its start."""
    positions = (current_positions(commits.where(F.col("group_id") == group))
                 .withColumnRenamed("committed_offset", "start"))
    return from_positions(log, positions, others=True).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def replay_from_time(log: DataFrame, start: str | F.Column) -> DataFrame:
    """Messages from each partition's first offset stamped at or after
    ``start``, later ones included whatever their timestamps."""
    t = F.lit(start).cast("timestamp") if isinstance(start, str) else start
    starts = log.where(F.col("timestamp") >= t).groupBy(*TOPIC_PARTITION).agg(F.min("offset").alias("start"))
    return from_positions(log, starts, others=False).select(*ENVELOPE)


# ------------------------------------------------------------ compaction

def compact_by_key(log: DataFrame) -> DataFrame:
    """The last message per key in each topic partition; a key whose last
    message has a NULL value is deleted. NULL keys are dropped."""
    last = F.max(F.struct("offset", "value", "timestamp", "timestampType"))
    return (log.where(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key").agg(last.alias("_m"))
            .where(F.col("_m.value").isNotNull())
            .select("key", F.col("_m.value").alias("value"), "topic", "partition",
                    F.col("_m.offset").alias("offset"), F.col("_m.timestamp").alias("timestamp"),
                    F.col("_m.timestampType").alias("timestampType")))


DECODED_EVENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("page", T.StringType()),
])


def decoded_events(log: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Decodable messages as typed events with their message id and key."""
    keep = ["topic", "partition", "offset", "key"]
    decoded = dec.decoded_only(dec.decode_resolved(log.select(*keep, "value"), registry, subject=subject,
                                                   keep=keep, on_error="mark"))
    names = registry.record_schema(None, subject).names
    fields = [millis_to_instant("timestamp").alias("event_time") if n == "timestamp" else F.col(n)
              for n in names]
    return decoded.select(*keep, *fields)


def tombstones(log: DataFrame) -> DataFrame:
    """Per topic partition and key, the highest offset sent with a NULL value."""
    return (log.where(F.col("key").isNotNull() & F.col("value").isNull())
            .groupBy("topic", "partition", "key").agg(F.max("offset").alias("_deleted_at")))


def without_tombstoned(events: DataFrame, log: DataFrame) -> DataFrame:
    """Events minus those whose key was sent with a NULL value at a higher
    offset of the same topic partition; events published again after the
    marker stay."""
    return (events.join(tombstones(log), ["topic", "partition", "key"], "left")
            .where(F.col("_deleted_at").isNull() | (F.col("_deleted_at") < F.col("offset")))
            .drop("_deleted_at"))


def delete_tombstoned_in_place(table, log: DataFrame) -> int:
    """Apply the log's deletion markers to an events snapshot table as one
    new version (a reader sees all rows before or none after)."""
    return table.commit(without_tombstoned(table.read(), log), {"operation": "delete_tombstoned"})


# --------------------------------------------------------- partitioning

def key_partition(key_bytes: F.Column, partitions: int) -> F.Column:
    """The producer's default partition of a key: CRC-32 of its bytes mod N."""
    return F.pmod(F.crc32(key_bytes), F.lit(partitions)).cast("int")
