"""Sessions rebuilt from event times by an inactivity gap.

A new session starts at a user's first event and at every event more than
``gap`` seconds after the previous one. Sorting each user's events would
put a very active account's whole history into one task, so the rule is
applied to fixed time buckets of width ``gap`` instead:

* two events in the same bucket are less than ``gap`` apart, so a session
  can only start at the first event of a bucket;
* that first event starts a session exactly when the previous bucket is
  empty or its last event is more than ``gap`` earlier.

Events are rolled up to (user, bucket) with map-side combining, and the
window runs over a user's buckets, which the time span bounds (at most one
per ``gap`` seconds) no matter how many events the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import PURCHASE, count_where, is_type


def _micros(ts: str) -> F.Column:
    """Wall-clock microseconds since 1970 of a timestamp without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts).cast("timestamp_ntz"))


def activity_buckets(events: DataFrame, gap_seconds: int = 1800, key: str = "user_id",
                     ts: str = "event_time") -> DataFrame:
    """Per (key, bucket): first and last event time, rows, purchases and their revenue (null without any)."""
    width = gap_seconds * 1_000_000
    return events.groupBy(key, F.floor(_micros(ts) / width).alias("_b")).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        count_where(is_type(PURCHASE)).alias("_purchases"),
        F.sum(F.when(is_type(PURCHASE), F.col("price"))).alias("_revenue"),
    )


def sessionize_buckets(buckets: DataFrame, gap_seconds: int = 1800, key: str = "user_id") -> DataFrame:
    """Adds ``session_seq`` (1, 2, ... per key in time order) to per-bucket rows."""
    by_time = Window.partitionBy(key).orderBy("_b")
    prev_b = F.lag("_b").over(by_time)
    prev_last = F.lag("_last").over(by_time)
    gap = F.timestamp_diff("MICROSECOND", prev_last, F.col("_first"))
    starts = (prev_b.isNull() | (prev_b != F.col("_b") - 1) | (gap > gap_seconds * 1_000_000)).cast("int")
    flagged = buckets.withColumn("_start", starts)
    running = by_time.rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("session_seq", F.sum("_start").over(running).cast("int"))


def sessions_by_inactivity(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per user and rebuilt session: start, end, event rows and purchase rows.

    All rows count, including those without a session id and exact repeats;
    equal times never split a session.
    """
    seq = sessionize_buckets(activity_buckets(events, gap_seconds), gap_seconds)
    return seq.groupBy("user_id", "session_seq").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_rows").cast("bigint").alias("event_count"),
        F.sum("_purchases").cast("bigint").alias("purchase_count"),
    )
