"""Structured Streaming jobs over the event message feed.

Two stages, each a restartable streaming query with its own checkpoint:

1. **Ingest** reads the raw messages, validates the JSON payloads and, per
   micro-batch, lands every message in a message log and invalid ones in a
   quarantine (both written to a folder of the batch id, so a replayed batch
   overwrites its own output), then appends each new distinct event to the
   event table partitioned by event date. Redelivered copies are dropped by
   an anti join on (event date, payload hash) against the table itself, so
   the deduplication state is the table, not an ever-growing state store.
2. **Stateful reports** read the deduplicated event table as a stream and
   keep running sums in Spark's state store, keyed finely (by user, moment or
   half hour) so that every state row has a fixed size, however active an
   hour, a session or a user is. Nothing is dropped for lateness: a late event
   updates its row whenever it arrives. Each micro-batch writes the updated
   rows under its batch id; a reader takes the latest row of each key and
   rolls these up to the report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import CART, PURCHASE, is_type
from shoplens.operators.sessions import sessionize_buckets
from shoplens.plans.storage import path_exists
from shoplens.sources.feed import FEED_SCHEMA, distinct_events, parse_feed

EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField("event_key", T.StringType())]
    + [T.StructField(n, t) for n, t in (
        ("event_time", T.TimestampNTZType()), ("event_type", T.StringType()), ("product_id", T.LongType()),
        ("category_id", T.LongType()), ("category_code", T.StringType()), ("brand", T.StringType()),
        ("price", T.DecimalType(18, 2)), ("user_id", T.LongType()), ("user_session", T.StringType()),
    )]
    + [T.StructField("first_arrived_at", T.TimestampNTZType()), T.StructField("event_date", T.DateType())]
)

LOG_SCHEMA = T.StructType([
    T.StructField("feed_partition", T.IntegerType()), T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("event_key", T.StringType()),
    T.StructField("valid", T.BooleanType()), T.StructField("event_time", T.TimestampNTZType()),
])
LOG_COLUMNS = LOG_SCHEMA.fieldNames()


@dataclass(frozen=True)
class FeedTables:
    """Folders of one feed pipeline, all under ``root``."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def log(self) -> str:
        return f"{self.root}/message_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def result(self, name: str) -> str:
        return f"{self.root}/results/{name}"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path``, one Parquet file or a folder of them, as a stream with the declared message schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file source takes a single file only by way of a pattern; this one matches the path itself.
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("feed_batch", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("feed_batch").parquet(path))


def ingest_batch(tables: FeedTables) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of the ingest query (see the module docstring)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_feed(batch).persist()
        try:
            _overwrite_batch(parsed.select(*LOG_COLUMNS), tables.log, batch_id)
            _overwrite_batch(
                parsed.filter(~F.col("valid")).select("feed_partition", "feed_offset", "arrived_at", "msg_key",
                                                      "payload", "reason"),
                tables.quarantine, batch_id)
            events = distinct_events(parsed)
            if path_exists(spark, tables.events):
                # At most one value per calendar day; only these partitions of the table can hold copies.
                dates = [row.event_date for row in events.select("event_date").distinct().collect()]
                known = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(tables.events).filter(
                    F.col("event_date").isin(dates)).select("event_date", "event_key")
                events = events.join(known, ["event_date", "event_key"], "left_anti")
            (events.select(*[f.name for f in EVENT_TABLE_SCHEMA.fields])
                   .write.mode("append").partitionBy("event_date").parquet(tables.events))
        finally:
            parsed.unpersist()

    return process


def run_ingest(spark: SparkSession, feed: DataFrame, tables: FeedTables) -> None:
    """Runs the ingest query over everything available, then stops; rerunning resumes from the checkpoint."""
    query = (feed.writeStream.foreachBatch(ingest_batch(tables))
             .option("checkpointLocation", tables.checkpoint("ingest"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_events(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The deduplicated event table, batch-read.

    A copy that a later micro-batch delivered may have arrived earlier, so
    ``first_arrived_at`` is taken over all copies in the message log.
    """
    events = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(tables.events)
    arrivals = read_message_log(spark, tables).filter("valid").groupBy("event_key").agg(
        F.min("arrived_at").alias("first_arrived_at"))
    return events.drop("first_arrived_at").join(arrivals, "event_key").select(*events.columns)


def read_message_log(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Every message seen, valid or not, with its payload hash and arrival position."""
    return spark.read.schema(LOG_SCHEMA).parquet(tables.log).select(*LOG_COLUMNS)


def event_stream(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The deduplicated event table read as a stream of newly appended events."""
    return spark.readStream.schema(EVENT_TABLE_SCHEMA).parquet(tables.events)


def _versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_version", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("_version").parquet(path))

    return write


def run_stateful(state: DataFrame, tables: FeedTables, name: str, keys: list[str]) -> DataFrame:
    """Runs the update-mode query ``state`` over everything available and returns the latest row of each key."""
    query = (state.writeStream.outputMode("update").foreachBatch(_versioned_sink(tables.result(name)))
             .option("checkpointLocation", tables.checkpoint(name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([*state.schema.fields, T.StructField("_version", T.LongType())])
    rows = state.sparkSession.read.schema(schema).parquet(tables.result(name))
    values = [c for c in state.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_row"))
    return latest.select(*keys, "_row.*")


# ---------------------------------------------------------------- stateful reports


def _total(column: str | F.Column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")


def _rows(column: str) -> F.Column:
    return F.sum(column).cast("bigint").alias(column)


def hourly_user_counts(events: DataFrame) -> DataFrame:
    """Running events and revenue per event-time hour, event type and user."""
    per = events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type", "user_id").agg(
        F.count(F.lit(1)).alias("events"), _total("price").alias("revenue"))
    return per.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "event_type", "user_id", "events",
                      "revenue")


def hourly_event_counts(per_user: DataFrame) -> DataFrame:
    """Events, distinct users and revenue per hour and event type, from ``hourly_user_counts``."""
    return per_user.groupBy("window_start", "event_type").agg(
        _rows("events"), F.count("user_id").alias("users"), _total("revenue").alias("revenue"))


def session_user_summaries(events: DataFrame) -> DataFrame:
    """Running first and last event, events, purchases and purchase revenue per session id and user."""
    return events.filter(F.col("user_session").isNotNull()).groupBy("user_session", "user_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        _total(F.when(is_type(PURCHASE), F.col("price"))).alias("revenue"),
    )


def session_summaries(per_user: DataFrame) -> DataFrame:
    """Per session id: users, first and last event, events, purchases and revenue, from ``session_user_summaries``."""
    return per_user.groupBy("user_session").agg(
        F.count("user_id").alias("user_count"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        _rows("events"),
        _rows("purchases"),
        _total("revenue").alias("revenue"),
    )


def cart_purchase_moments(events: DataFrame) -> DataFrame:
    """Per session, product and event time: whether the product was put in a cart or bought then, and the smallest buyer."""
    wanted = F.col("user_session").isNotNull() & F.col("event_type").isin(CART, PURCHASE)
    return events.filter(wanted).groupBy("user_session", "product_id", "event_time").agg(
        F.max(is_type(CART)).alias("carted"),
        F.max(is_type(PURCHASE)).alias("bought"),
        F.min(F.when(is_type(PURCHASE), F.col("user_id"))).alias("buyer"),
    )


def cart_purchase_matches(moments: DataFrame, within_hours: int = 24) -> DataFrame:
    """The first purchase at or after the first cart, if within ``within_hours``; the smallest buyer on ties."""
    pair = ["user_session", "product_id"]
    carts = moments.filter("carted").groupBy(*pair).agg(F.min("event_time").alias("first_cart"))
    matches = moments.filter("bought").join(carts, pair).filter(F.col("event_time") >= F.col("first_cart")).groupBy(
        *pair, "first_cart").agg(F.min_by("buyer", "event_time").alias("user_id"),
                                 F.min("event_time").alias("first_purchase"))
    waited = F.timestamp_diff("MICROSECOND", F.col("first_cart"), F.col("first_purchase"))
    minutes = F.timestamp_diff("MINUTE", F.col("first_cart"), F.col("first_purchase"))
    return matches.filter(waited <= within_hours * 3_600_000_000).select(
        *pair, "user_id", "first_cart", "first_purchase", minutes.cast("bigint").alias("minutes"))


def activity_windows(buckets: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user, activity windows split by more than ``gap_seconds`` of inactivity, from running ``activity_buckets``.

    A late event that bridges two windows changes its bucket, and the windows
    are formed when reading, so they merge however late it arrives.
    """
    end = F.timestamp_add("SECOND", F.lit(gap_seconds), F.max("_last"))
    return sessionize_buckets(buckets, gap_seconds).groupBy("user_id", "session_seq").agg(
        F.min("_first").alias("window_start"),
        end.alias("window_end"),
        F.sum("_rows").cast("bigint").alias("events"),
        F.sum("_purchases").cast("bigint").alias("purchases"),
        _total("_revenue").alias("revenue"),
    ).drop("session_seq")
