"""One event table over everything the shop records: the warehouse log, the monthly exports and the message feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.storage import new_run_folder, write_partitioned
from shoplens.sources import exports
from shoplens.sources.events import EVENT_COLUMNS, LOG_SCHEMA, read_shop_events, table_path
from shoplens.streaming import jobs as stream_jobs
from shoplens.streaming.feed_jobs import FeedTables

UNIFIED_SCHEMA = T.StructType([T.StructField("source", T.StringType()), *LOG_SCHEMA.fields,
                               T.StructField("event_date", T.DateType())])


def _warehouse(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_shop_events(spark, data_dir)


def _exports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    lines = exports.read_export_lines(spark, table_path(data_dir, "export_lines"))
    events = exports.ingest_export_files(spark, lines, f"{folder}/exports/events", f"{folder}/exports/quarantine")
    return events.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))


def _feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    events = stream_jobs.stream_ingest_feed(spark, data_dir, FeedTables(f"{folder}/feed"))
    return events.withColumnRenamed("first_arrived_at", "loaded_at")


SOURCES: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "warehouse": _warehouse, "export": _exports, "feed": _feed}


def unified_event_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Brings all sources of ``data_dir`` into the event table ``events`` in ``folder`` and returns it.

    The table is partitioned by source and event date. Each source is written
    in one step that replaces its own part, so a run that stopped between two
    sources is simply started again, and a rerun adds no rows. Exports and the
    feed are first ingested into tables of their own beside it, which take in
    only new lines and messages and set invalid ones aside. Nothing is cleaned
    here, and equal events of two sources stay two rows. Without a ``folder``
    a fresh one is taken.
    """
    folder = folder or new_run_folder(spark, "unified")
    for source, read in SOURCES.items():
        rows = read(spark, data_dir, folder).select(*EVENT_COLUMNS, "loaded_at", F.to_date("event_time").alias("event_date"))
        write_partitioned(rows, f"{folder}/events/source={source}", "overwrite")
    return spark.read.schema(UNIFIED_SCHEMA).parquet(f"{folder}/events").select(*UNIFIED_SCHEMA.fieldNames())
