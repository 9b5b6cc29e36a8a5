"""Events as messages of the log: keyed, framed and numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.timefn import epoch_millis
from tributary.operators.logops import key_partition
from tributary.operators.messages import encode_events
from tributary.operators.ranking import with_positions
from tributary.sources.registry import DEFAULT_SUBJECT, Registry


def event_messages(events: DataFrame, registry: Registry, version: int | None = None,
                   subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """``key, value, timestamp`` of each event: its UTF-8 id, its framed record
    under a registered version (the latest by default) and its event time."""
    if "timestamp" not in events.columns:
        events = events.withColumn("timestamp", epoch_millis("event_time"))
    encoded = encode_events(events.withColumn("_at", F.timestamp_millis("timestamp")), registry, version, subject,
                            keep=["event_id", "_at"])
    return encoded.select(F.encode(F.col("event_id"), "UTF-8").alias("key"), "value", F.col("_at").alias("timestamp"))


def numbered_messages(messages: DataFrame, topic: str = "clickstream", partitions: int = 3,
                      ends: dict[int, int] | None = None) -> DataFrame:
    """Envelope rows of ``messages(key, value, timestamp)``, partitioned by key hash.

    Offsets go on from ``ends``, the log's end offset by partition, in the
    order of time, without gaps, so a consumer's lag counts messages.
    """
    first = F.array(*[F.lit((ends or {}).get(p, 0)).cast("bigint") for p in range(partitions)])
    placed = messages.withColumn("partition", key_partition(F.col("key"), partitions))
    numbered = with_positions(placed, ["partition"], ["timestamp", "key", "value"])
    return numbered.select("key", "value", F.lit(topic).alias("topic"), "partition",
                           (first[F.col("partition")] + F.col("position")).alias("offset"), "timestamp",
                           F.lit(0).alias("timestampType"))
