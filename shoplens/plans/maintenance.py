"""Keeping derived tables current as new rows load.

Both jobs work on Parquet tables partitioned so that a run rewrites only the
partitions it changes (Spark's dynamic partition overwrite). New partition
contents are first written to a staging folder of the run and then swapped
in, because a Spark job may not overwrite the files it is reading.

Reruns are safe: every run is defined by its load window, recomputes the
same partition contents from the rows loaded before the window plus the
rows in it, and records the window's end only after the swap, so a run
stopped half way is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import orders, quality
from shoplens.operators.segmentation import SCORE_COLUMNS
from shoplens.plans import pipeline
from shoplens.plans.storage import empty_partitions, ensure_checkpoint_dir, path_exists, write_partitioned

_STATE_SCHEMA = T.StructType([T.StructField("loaded_before", T.TimestampNTZType(), False)])
_BROKEN_SCHEMA = "user_session string, found_before bigint"
_EPOCH = dt.datetime(1970, 1, 1)


def _micros(t: dt.datetime) -> int:
    """Microseconds since 1970 of a wall-clock time; used as a plain numeric partition value."""
    return (t - _EPOCH) // dt.timedelta(microseconds=1)


# ------------------------------------------------------------ load watermark


def read_watermark(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The exclusive end of the load window of the last finished run, or None before the first."""
    path = f"{folder}/state_loaded_before"
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(_STATE_SCHEMA).parquet(path).agg(F.max("loaded_before")).first()
    return row[0] if row else None


def write_watermark(spark: SparkSession, folder: str, loaded_before: dt.datetime) -> None:
    spark.createDataFrame([(loaded_before,)], _STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/state_loaded_before"
    )


def load_window(raw: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> tuple[DataFrame, dt.datetime]:
    """Rows with ``since <= loaded_at < until`` and the window's end.

    Without ``until`` the window runs to just after the latest loaded row
    present now (one scan of the new rows, with the bound pushed to Parquet).
    """
    rows = raw if since is None else raw.filter(F.col("loaded_at") >= F.lit(since))
    if until is None:
        latest = rows.agg(F.max("loaded_at")).first()[0]
        until = (latest + dt.timedelta(microseconds=1)) if latest is not None else (since or dt.datetime.min)
    return rows.filter(F.col("loaded_at") < F.lit(until)), until


# ------------------------------------------------------------ clean table


def refresh_clean_table(spark: SparkSession, raw: DataFrame, folder: str, run_folder: str,
                        until: dt.datetime | None = None) -> DataFrame:
    """Brings the clean table under ``folder`` up to the rows loaded before ``until``.

    The first run builds the table whole. Later runs read only the rows
    loaded since the last run and rebuild only the event dates they touch:

    * a new price <= 0 removes its session, on every date the session's
      clean rows sit on; the set of broken sessions is kept beside the table
      so that later rows of an already broken session stay out;
    * a new row of a good session is added on its own date.

    An affected date is rebuilt from its rows loaded before this window
    (minus newly broken sessions) plus the window's good rows, so repeating
    the run gives the same table. The result equals cleaning the whole log
    at once.
    """
    table, broken_path = f"{folder}/clean_events", f"{folder}/state_broken_sessions"
    since = read_watermark(spark, folder)
    window, end = load_window(raw, since, until)
    if since is not None and end <= since:
        return spark.read.parquet(table)
    new_broken = quality.invalid_sessions(window).withColumn("found_before", F.lit(_micros(end)))
    if since is None:
        clean = quality.clean_events(window)
        write_partitioned(clean, table, "overwrite")
        new_broken.write.mode("overwrite").partitionBy("found_before").parquet(broken_path)
        write_watermark(spark, folder, end)
        return spark.read.schema(clean.schema).parquet(table).select(*clean.columns)

    current = spark.read.parquet(table)
    columns = current.columns
    before = current.filter(F.col("loaded_at") < F.lit(since))
    known_broken = (
        spark.read.schema(_BROKEN_SCHEMA).parquet(broken_path)
        .filter(F.col("found_before") <= F.lit(_micros(since)))
        .select("user_session")
    )
    broken_now = new_broken.select("user_session")
    fresh = quality.clean_events(window).join(known_broken, "user_session", "left_anti").select(*columns)
    dropped_dates = before.join(broken_now, "user_session", "left_semi").select("event_date")
    touched = dropped_dates.unionByName(fresh.select("event_date")).distinct()
    rebuilt = (
        before.join(touched, "event_date", "left_semi")
        .join(broken_now, "user_session", "left_anti")
        .select(*columns)
        .unionByName(fresh)
    )
    staged_path = f"{run_folder}/staged_clean"
    rebuilt.write.mode("overwrite").partitionBy("event_date").parquet(staged_path)
    staged = spark.read.schema(current.schema).parquet(staged_path).select(*columns)
    # Dates left without rows (one per calendar day at most, so a short list).
    emptied = [r[0] for r in touched.join(staged.select("event_date").distinct(), "event_date", "left_anti").collect()]
    write_partitioned(staged, table, "overwrite", dynamic=True)
    empty_partitions(spark, table, "event_date", emptied)
    new_broken.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "found_before"
    ).parquet(broken_path)
    write_watermark(spark, folder, end)
    return spark.read.schema(current.schema).parquet(table).select(*columns)


# ------------------------------------------------------------ customer profiles

PROFILE_COLUMNS = ["user_id", "user_segment", "weighted_score", "total_orders", "total_revenue",
                   "last_purchase_date", "last_event_time"]
PROFILE_BUCKETS = 64
"""Hash buckets of the profile table; a run rewrites only buckets holding a change."""


def customer_profiles(raw: DataFrame) -> DataFrame:
    """One profile per member: tier, weighted score, order totals and latest event time.

    The tiers bring the time of each member's last event, so only purchases
    are read again, for the orders.
    """
    tiering = pipeline.tier_events(raw)
    metrics = orders.customer_order_metrics(orders.session_orders(tiering.seg)).select(
        "user_id", "total_orders", "total_revenue", "last_purchase_date"
    )
    # Events without a user are tiered together but are nobody's activity.
    latest = F.when(F.col("user_id").isNotNull(), F.col("last_event_time")).alias("last_event_time")
    tiers = tiering.tiers.select("user_id", *[c for c in SCORE_COLUMNS if c in ("weighted_score", "user_segment")], latest)
    return tiers.join(metrics, "user_id", "left").select(*PROFILE_COLUMNS)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def upsert_profiles(spark: SparkSession, profiles: DataFrame, folder: str, run_folder: str, run: int,
                    buckets: int = PROFILE_BUCKETS) -> DataFrame:
    """Merges ``profiles`` into the profile table under ``folder`` by ``user_id``.

    Changed members are updated (``updated_in_run`` = ``run``), new members
    inserted and former members deleted; a member whose values are all equal
    keeps its row as it was. The merge is a full outer join of the table and
    the new profiles, saved once for the steps that follow; only hash buckets
    with at least one change are rewritten, so repeating a run rewrites nothing.
    """
    ensure_checkpoint_dir(spark)
    table = f"{folder}/profiles"
    incoming = profiles.select(*PROFILE_COLUMNS, _bucket(buckets).alias("bucket"))
    # A first build that stopped half way has no success marker and is done again.
    if not path_exists(spark, f"{table}/_SUCCESS"):
        incoming.withColumn("updated_in_run", F.lit(run)).write.mode("overwrite").partitionBy("bucket").parquet(table)
        return read_profiles(spark, table)

    current = spark.read.parquet(table)
    values = PROFILE_COLUMNS[1:]
    old = current.select("user_id", "bucket", "updated_in_run", *[F.col(c).alias(f"_old_{c}") for c in values])
    merged = old.join(incoming, ["user_id", "bucket"], "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_old_{c}").eqNullSafe(F.col(c))
    present = F.col("_old_user_segment").isNotNull() | F.col("updated_in_run").isNotNull()
    arriving = F.col("user_segment").isNotNull()
    kept = present & arriving & same
    merged = merged.select(
        "user_id", "bucket", *values,
        F.when(kept, F.col("updated_in_run")).otherwise(F.lit(run)).alias("updated_in_run"),
        arriving.alias("_arriving"),
        (~kept).alias("_changed"),
    ).checkpoint()
    changed_buckets = merged.filter("_changed").select("bucket").distinct()
    rebuilt = merged.join(changed_buckets, "bucket", "left_semi").filter("_arriving").select(
        *PROFILE_COLUMNS, "updated_in_run", "bucket"
    )
    staged_path = f"{run_folder}/staged_profiles"
    rebuilt.write.mode("overwrite").partitionBy("bucket").parquet(staged_path)
    staged = spark.read.schema(current.schema).parquet(staged_path)
    # Buckets whose members all left (at most ``buckets`` values).
    emptied = [r[0] for r in changed_buckets.join(staged.select("bucket").distinct(), "bucket", "left_anti").collect()]
    staged.select(*current.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(table)
    empty_partitions(spark, table, "bucket", emptied)
    return read_profiles(spark, table)


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*PROFILE_COLUMNS, F.col("updated_in_run").cast("int"))
