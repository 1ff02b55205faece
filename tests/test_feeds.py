"""The message feed and the export files: several files and batches, restarts, reruns and odd lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs
from shoplens.plans.storage import workspace_root
from shoplens.sources.feed import FEED_SCHEMA
from shoplens.streaming import feed_jobs as fj
from shoplens.streaming import jobs as stream_jobs


def message(offset: int, minute: int, user: int) -> tuple:
    # A made-up message.
    event = {"event_time": "2020-01-05T10:00:00Z", "event_type": "view", "product_id": 1, "category_id": 2,
             "price": 3.5, "user_id": user, "user_session": f"s{user}"}
    return 0, offset, dt.datetime(2020, 1, 5, 10, minute), f"s{user}", json.dumps(event)


def test_feed_in_files_and_batches_keeps_the_earliest_arrival(spark):
    root = f"{workspace_root(spark)}/feed-test-{uuid.uuid4().hex[:8]}"
    tables = fj.FeedTables(f"{root}/tables")
    first = [message(1, 5, 7), message(2, 6, 8)]
    later = [message(3, 1, 7), message(4, 9, 9)]  # a copy of the first event that had arrived before it
    for rows in (first, later):  # the second run resumes from the checkpoint
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/event_feed.parquet")
        feed = fj.read_feed_stream(spark, f"{root}/event_feed.parquet", max_files_per_trigger=1)
        fj.run_ingest(spark, feed, tables)
    got = {r.user_id: r.first_arrived_at.minute for r in fj.read_events(spark, tables).collect()}
    assert got == {7: 1, 8: 6, 9: 9}


@pytest.mark.parametrize("job", [stream_jobs.stream_hourly_event_counts, stream_jobs.stream_session_summaries,
                                 stream_jobs.stream_cart_purchase_matches, stream_jobs.stream_session_windows])
def test_report_resumed_with_late_messages_equals_one_run(spark, data_root, job):
    root = f"{workspace_root(spark)}/resume-test-{uuid.uuid4().hex[:8]}"
    tables = fj.FeedTables(f"{root}/tables")
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "event_feed.parquet"))
    for part in range(2):  # the second half of the messages lies between those of the first
        feed.filter(F.col("feed_offset") % 2 == part).coalesce(1).write.mode("append").parquet(f"{root}/event_feed.parquet")
        resumed = job(spark, root, tables)
    whole = job(spark, root)
    assert whole.count() == resumed.count() > 0
    assert resumed.exceptAll(whole).count() == 0


def line(number: int, brand: str, price: str = "3.10") -> tuple:
    return "exports/2020-01/events-000001.csv", number, f"2020-01-05 10:00:00 UTC,view,1,2,,{brand},{price},7,s7"


def test_table_builds_can_be_repeated(spark, data_root):
    root = f"{workspace_root(spark)}/build-test-{uuid.uuid4().hex[:8]}"
    data_dir = os.path.join(data_root, "sf0.001")
    counts = [jobs.build_segmented_events(spark, data_dir, root).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
