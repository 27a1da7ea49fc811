"""Message-log bookkeeping: offset gaps, consumer positions, lag and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.encoding import utf8

PARTITION_KEY = ["topic", "partition"]


def offset_audit(log: DataFrame) -> DataFrame:
    """Per partition: distinct offsets against the width of their range."""
    a = log.groupBy(*PARTITION_KEY).agg(F.count_distinct("offset").cast("long").alias("n"),
                                         F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    span = F.col("max_offset") - F.col("min_offset") + 1
    return a.select(*PARTITION_KEY, "n", "min_offset", "max_offset", span.alias("span"), (span - F.col("n")).alias("missing"))


def positions(commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, position``: the commit with the latest
    ``committed_at`` (then the greatest offset) per group and partition."""
    latest = F.max(F.struct("committed_at", "next_offset")).alias("_c")
    return (commits.groupBy("group_id", *PARTITION_KEY).agg(latest)
            .select("group_id", *PARTITION_KEY, F.col("_c.next_offset").alias("position")))


def log_end(log: DataFrame) -> DataFrame:
    return log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Committed position, end of log and lag per group and partition."""
    return (positions(commits).join(log_end(log), PARTITION_KEY, "left")
            .select("group_id", *PARTITION_KEY, "position", "log_end", (F.col("log_end") - F.col("position")).alias("lag")))


def read_from_offsets(log: DataFrame, commits: DataFrame, group: str):
    """Backfill for one consumer group: every distinct message at or after the
    group's position (0 where it never committed), and the next ledger
    ``group_id, topic, partition, next_offset``.

    Returns ``(rows, ledger)``.
    """
    pos = positions(commits.filter(F.col("group_id") == group)).select(*PARTITION_KEY, "position")
    # What lies before the position goes first, so only new messages are shuffled to find repeats.
    rows = (log.join(pos, PARTITION_KEY, "left")
            .filter(F.col("offset") >= F.coalesce(F.col("position"), F.lit(0)))
            .dropDuplicates(["topic", "partition", "offset"])
            .select(*PARTITION_KEY, "offset", utf8("key").alias("key"), utf8("value").alias("value"), "timestamp"))
    read = rows.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_next"))
    ledger = (read.join(pos, PARTITION_KEY, "full")
              .select(F.lit(group).alias("group_id"), *PARTITION_KEY,
                      F.coalesce("_next", "position").cast("long").alias("next_offset")))
    return rows, ledger
