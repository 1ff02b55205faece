"""Runnable streaming jobs over the ``event_feed`` table of a data folder.

Each job streams the feed from the folder (as a file source, the same code
path a message-bus source would take), runs to the end of the available
input, and returns its final result. State and progress live in checkpoint
folders under a fresh run folder in the shared checkpoint location; a job that
is given the ``tables`` of an earlier run resumes where that one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.sessions import activity_buckets
from shoplens.plans.storage import new_run_folder
from shoplens.sources.feed import EVENT_OUTPUT, feed_health
from shoplens.streaming import feed_jobs as fj

FEED_FILE = "event_feed.parquet"


def ingest(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> fj.FeedTables:
    """Streams the feed of ``data_dir`` into the event table of ``tables`` (a fresh run folder by default)."""
    tables = tables or fj.FeedTables(new_run_folder(spark, "feed"))
    fj.run_ingest(spark, fj.read_feed_stream(spark, f"{data_dir}/{FEED_FILE}"), tables)
    return tables


def stream_ingest_feed(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Validated, deduplicated events of the feed with their first arrival time."""
    tables = ingest(spark, data_dir, tables)
    return fj.read_events(spark, tables).select(*EVENT_OUTPUT, "first_arrived_at")


def stream_hourly_event_counts(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Events, users and revenue per event-time hour and type, updated as messages arrive."""
    tables = ingest(spark, data_dir, tables)
    state = fj.hourly_user_counts(fj.event_stream(spark, tables))
    return fj.hourly_event_counts(
        fj.run_stateful(state, tables, "hourly", ["window_start", "event_type", "user_id"]))


def stream_session_summaries(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Running rollup of each session id in the feed."""
    tables = ingest(spark, data_dir, tables)
    state = fj.session_user_summaries(fj.event_stream(spark, tables))
    return fj.session_summaries(fj.run_stateful(state, tables, "sessions", ["user_session", "user_id"]))


def stream_cart_purchase_matches(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Cart adds matched to a purchase of the same product in the same session within a day."""
    tables = ingest(spark, data_dir, tables)
    state = fj.cart_purchase_moments(fj.event_stream(spark, tables))
    return fj.cart_purchase_matches(
        fj.run_stateful(state, tables, "cart_purchase", ["user_session", "product_id", "event_time"]))


def stream_session_windows(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Per-user activity windows with a 30-minute inactivity gap, merged when late events bridge them."""
    tables = ingest(spark, data_dir, tables)
    state = activity_buckets(fj.event_stream(spark, tables), 1800)
    return fj.activity_windows(fj.run_stateful(state, tables, "windows", ["user_id", "_b"]), 1800)


def stream_feed_health(spark: SparkSession, data_dir: str, tables: fj.FeedTables | None = None) -> DataFrame:
    """Messages, redelivered copies, invalid payloads and late events per arrival day."""
    tables = ingest(spark, data_dir, tables)
    return feed_health(fj.read_message_log(spark, tables))
