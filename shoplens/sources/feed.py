"""Event messages from the partitioned feed: schema, JSON validation and typed events.

Payloads are parsed once into Spark's VARIANT type, so every field's JSON
type is known exactly (a ``true`` price or a quoted id is rejected rather
than cast) and everything stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import computed_once, iso_parts_time

FEED_SCHEMA = T.StructType([
    T.StructField("feed_partition", T.IntegerType(), False),
    T.StructField("feed_offset", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("payload", T.StringType(), False),
])
"""Messages as read from the stream: position, arrival time, key and JSON payload."""

EVENT_OUTPUT = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
                "user_id", "user_session"]

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ISO_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"
_NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _field(v: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", as_type)


def _kind(v: Column, name: str) -> Column:
    """JSON type of a payload field as Spark names it (BIGINT, STRING, DECIMAL(4,2), ...); NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_int(kind: Column) -> Column:
    return kind.isin(*_INT_TYPES)


def _is_number(kind: Column) -> Column:
    return _is_int(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _iso_time(text: Column) -> Column:
    return F.when(text.rlike(_ISO_TEXT), iso_parts_time(text))


def parse_feed(messages: DataFrame) -> DataFrame:
    """Adds the typed event fields, ``event_key``, ``valid`` and, for invalid payloads, ``reason``.

    Valid payloads are JSON objects with an ``event_time`` (ISO text ending
    in Z, or integer epoch milliseconds), a non-empty ``event_type`` and
    integer ``product_id``, ``category_id`` and ``user_id``; ``price`` may be
    a number, a numeric string, null or absent. ``user_session`` falls back
    to the message key. Identical payload texts share ``event_key``.
    """
    vv = F.col("_v")
    names = ("event_time", "event_type", "product_id", "category_id", "user_id",
             "price", "user_session", "category_code", "brand")
    parsed = computed_once(computed_once(messages, _v=F.try_parse_json("payload")),
                           **{f"_{name}_kind": _kind(vv, name) for name in names})
    k = {name: F.col(f"_{name}_kind") for name in names}
    iso = _iso_time(_field(vv, "event_time", "string"))
    millis = _field(vv, "event_time", "bigint")
    event_time = (
        F.when(k["event_time"] == "STRING", iso)
        .when(_is_int(k["event_time"]), F.timestamp_add("MILLISECOND", millis, _epoch()))
    )
    event_type = F.when(k["event_type"] == "STRING", _field(vv, "event_type", "string"))
    price_text = _field(vv, "price", "string")
    price = (
        F.when(_is_number(k["price"]), _field(vv, "price", "decimal(18,2)"))
        .when((k["price"] == "STRING") & price_text.rlike(_NUMERIC_TEXT), price_text.try_cast("decimal(18,2)"))
    )
    typed = computed_once(parsed, _time=event_time, _type=event_type, _price=price)
    event_time, event_type, price = F.col("_time"), F.col("_type"), F.col("_price")
    price_ok = k["price"].isNull() | (k["price"] == "VOID") | price.isNotNull()

    def text(name: str) -> Column:
        return F.when(k[name] == "STRING", _field(vv, name, "string"))

    reason = (
        F.when(vv.isNull() | ~F.coalesce(F.schema_of_variant(vv).startswith("OBJECT"), F.lit(False)),
               F.lit("not_a_json_object"))
        .when(event_time.isNull(), F.lit("event_time"))
        .when(event_type.isNull() | (event_type == ""), F.lit("event_type"))
        .when(~F.coalesce(_is_int(k["product_id"]), F.lit(False)), F.lit("product_id"))
        .when(~F.coalesce(_is_int(k["category_id"]), F.lit(False)), F.lit("category_id"))
        .when(~F.coalesce(_is_int(k["user_id"]), F.lit(False)), F.lit("user_id"))
        .when(~price_ok, F.lit("price"))
    )
    return computed_once(typed, event_key=F.sha2(F.col("payload"), 256), reason=reason).select(
        *[c for c in messages.columns],
        "event_key",
        F.col("reason").isNull().alias("valid"),
        "reason",
        event_time.alias("event_time"),
        event_type.alias("event_type"),
        _field(vv, "product_id", "bigint").alias("product_id"),
        _field(vv, "category_id", "bigint").alias("category_id"),
        text("category_code").alias("category_code"),
        text("brand").alias("brand"),
        price.alias("price"),
        _field(vv, "user_id", "bigint").alias("user_id"),
        F.coalesce(text("user_session"), F.col("msg_key")).alias("user_session"),
    )


def distinct_events(parsed: DataFrame) -> DataFrame:
    """One row per distinct valid payload, with the earliest arrival among its copies."""
    fields = [F.first(c, ignorenulls=True).alias(c) for c in EVENT_OUTPUT]
    return (
        parsed.filter(F.col("valid"))
        .groupBy("event_key")
        .agg(*fields, F.min("arrived_at").alias("first_arrived_at"))
        .withColumn("event_date", F.to_date("event_time"))
    )


def feed_health(log: DataFrame) -> DataFrame:
    """Per arrival day: messages, redelivered copies, invalid payloads and valid events over an hour late.

    A copy is redelivered when an identical payload arrived earlier, ordering
    by (arrived_at, feed_partition, feed_offset). Per payload only the first
    copy is original; copies are counted per (payload, arrival day), so no
    window has to hold all copies of a payload.
    """
    with_day = log.withColumn("arrival_date", F.to_date("arrived_at"))
    first = with_day.groupBy("event_key").agg(
        F.min(F.struct("arrived_at", "feed_partition", "feed_offset")).alias("_first")
    ).select("event_key", F.to_date("_first.arrived_at").alias("_first_day"))
    per_day = with_day.groupBy("event_key", "arrival_date").agg(F.count(F.lit(1)).alias("_copies"))
    redelivered = (
        per_day.join(first, "event_key")
        .select("arrival_date",
                (F.col("_copies") - F.when(F.col("_first_day") == F.col("arrival_date"), 1).otherwise(0)).alias("_rep"))
        .groupBy("arrival_date")
        .agg(F.sum("_rep").alias("redelivered"))
    )
    late = F.col("valid") & (F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrived_at")) > 3_600_000_000)
    counts = with_day.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(late).alias("late"),
    )
    return (
        counts.join(redelivered, "arrival_date", "left")
        .select(
            "arrival_date",
            F.col("messages").cast("bigint"),
            F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
            F.col("invalid").cast("bigint"),
            F.col("late").cast("bigint"),
        )
        .orderBy("arrival_date")
    )
