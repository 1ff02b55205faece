"""When and how one tier browses and buys: timing reports for CRM message planning.

Every report takes ``segment`` (default Silver); ``None`` means all members.
Hours and weekdays are UTC; weekdays are Monday to Friday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import (
    CART,
    PURCHASE,
    VIEW,
    count_where,
    day_name,
    is_type,
    is_weekday,
    ladder,
    ladder_order,
    money_sum,
    pct,
    round_ratio,
)


def _tier(seg: DataFrame, segment: str | None) -> DataFrame:
    return seg if segment is None else seg.filter(F.col("user_segment") == F.lit(segment))


def session_durations(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Per (user, session, tier): start, end, minutes between them and event rows."""
    per = _tier(seg, segment).groupBy("user_id", "user_session", "user_segment").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return per.select(
        "user_id",
        "user_session",
        "user_segment",
        "session_start",
        "session_end",
        round_ratio(seconds, F.lit(60)).alias("session_duration_minutes"),
        F.col("event_count").cast("bigint"),
    )


def purchases_by_weekday(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Share of the tier's purchase rows on each weekday (1 = Sunday)."""
    per = (
        _tier(seg, segment)
        .filter(is_type(PURCHASE))
        .groupBy(F.dayofweek("event_time").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return per.select(
        F.col("day_of_week").cast("int"),
        day_name("day_of_week").alias("day_name"),
        F.col("purchase_count").cast("bigint"),
        pct("purchase_count", F.sum("purchase_count").over(Window.partitionBy())).alias("purchase_pct"),
    ).orderBy(F.col("purchase_count").desc(), "day_of_week")


def purchases_by_hour(seg: DataFrame, segment: str | None = "Silver", weekdays_only: bool = True) -> DataFrame:
    """Weekday purchase rows per UTC hour: count, share, distinct buyers and revenue."""
    rows = _tier(seg, segment).filter(is_type(PURCHASE))
    if weekdays_only:
        rows = rows.filter(is_weekday())
    per = rows.groupBy(F.hour("event_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_buyers"),
        money_sum("price").alias("total_revenue"),
    )
    return per.select(
        F.col("hour_of_day").cast("int"),
        F.col("purchase_count").cast("bigint"),
        pct("purchase_count", F.sum("purchase_count").over(Window.partitionBy())).alias("purchase_pct"),
        F.col("unique_buyers").cast("bigint"),
        "total_revenue",
    ).orderBy(F.col("purchase_count").desc(), "hour_of_day")


def view_sessions_per_purchase(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Mean number of sessions viewing a product, over (user, product) pairs with a purchase."""
    pairs = _tier(seg, segment).groupBy("user_id", "product_id").agg(
        F.count_distinct(F.when(is_type(VIEW), F.col("user_session"))).alias("_views"),
        count_where(is_type(PURCHASE)).alias("_buys"),
    )
    return pairs.filter(F.col("_buys") > 0).agg(
        round_ratio(F.sum("_views"), F.count(F.lit(1))).alias("avg_view_sessions_before_purchase")
    )


def views_before_first_purchase(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Mean number of sessions viewing a product strictly before the pair's first purchase.

    The first purchase per (user, product) is a small aggregate joined back to
    the view rows, so no window has to hold a whole pair's history.
    """
    tier = _tier(seg, segment)
    firsts = (
        tier.filter(is_type(PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(F.min("event_time").alias("_first"))
    )
    views = tier.filter(is_type(VIEW) & F.col("user_session").isNotNull()).select(
        "user_id", "product_id", "user_session", "event_time"
    )
    earlier = (
        views.join(firsts, ["user_id", "product_id"])
        .filter(F.col("event_time") < F.col("_first"))
        .select("user_id", "product_id", "user_session")
        .distinct()
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    per_pair = firsts.join(earlier, ["user_id", "product_id"], "left").select(F.coalesce("_views", F.lit(0)).alias("_v"))
    return per_pair.agg(
        round_ratio(F.sum("_v"), F.count(F.lit(1))).alias("avg_view_sessions_before_first_purchase")
    )


SESSION_GAP_BUCKETS: Sequence[tuple[float, str]] = (
    (60, "0-1 Hour"),
    (120, "1-2 Hours"),
    (180, "2-3 Hours"),
    (360, "3-6 Hours"),
    (720, "6-12 Hours"),
    (1440, "12-24 Hours"),
    (2880, "1-2 Days"),
    (4320, "2-3 Days"),
)
"""Inclusive upper bounds in minutes for the cart-to-purchase gap; longer gaps are 'Over 3 Days'."""

ITEM_GAP_BUCKETS: Sequence[tuple[float, str]] = (
    (0, "Within 1 Hour"),
    (3, "1-3 Hours"),
    (6, "4-6 Hours"),
    (12, "7-12 Hours"),
)
"""Inclusive upper bounds in whole hours for the item cart-to-purchase gap; longer is 'Over 12 Hours'."""


def _bucket_shares(gaps: DataFrame, value: str, buckets, overflow: str, label: str, count_col: str,
                   share_col: str) -> DataFrame:
    per = gaps.groupBy(ladder_order(value, buckets).alias("_o"), ladder(value, buckets, overflow).alias(label)).agg(
        F.count(F.lit(1)).alias(count_col)
    )
    return per.select(
        label,
        F.col(count_col).cast("bigint"),
        pct(count_col, F.sum(count_col).over(Window.partitionBy())).alias(share_col),
        "_o",
    ).orderBy("_o").drop("_o")


def session_cart_latency(seg: DataFrame, segment: str | None = "Silver", drop_negative: bool = False) -> DataFrame:
    """Whole minutes from a session's first cart to its first purchase, in nine buckets.

    Clock skew can put the first purchase before the first cart; such
    negative gaps are kept (in the first bucket) unless ``drop_negative``.
    """
    per = _tier(seg, segment).groupBy("user_id", "user_session").agg(
        F.min(F.when(is_type(CART), F.col("event_time"))).alias("_cart"),
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("_buy"),
    )
    gaps = per.filter(F.col("_cart").isNotNull() & F.col("_buy").isNotNull()).select(
        F.timestamp_diff("MINUTE", F.col("_cart"), F.col("_buy")).alias("_gap")
    )
    if drop_negative:
        gaps = gaps.filter(F.col("_gap") >= 0)
    return _bucket_shares(gaps, "_gap", SESSION_GAP_BUCKETS, "Over 3 Days", "gap_bucket", "purchase_count",
                          "percentage")


def item_cart_latency(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Whole hours from first cart to first purchase of the same product in a session, in five buckets.

    Items whose first purchase precedes their first cart are dropped.
    """
    per = _tier(seg, segment).groupBy("user_id", "user_session", "product_id").agg(
        F.min(F.when(is_type(CART), F.col("event_time"))).alias("_cart"),
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("_buy"),
    )
    gaps = per.filter(F.col("_cart").isNotNull() & F.col("_buy").isNotNull() & (F.col("_buy") >= F.col("_cart"))).select(
        F.timestamp_diff("HOUR", F.col("_cart"), F.col("_buy")).alias("_gap")
    )
    return _bucket_shares(gaps, "_gap", ITEM_GAP_BUCKETS, "Over 12 Hours", "time_bucket", "count", "percentage")


def browsing_by_hour(seg: DataFrame, segment: str | None = "Silver", weekdays_only: bool = True) -> DataFrame:
    """Weekday views and cart adds per UTC hour, each as a share of its own type."""
    rows = _tier(seg, segment).filter(F.col("event_type").isin(VIEW, CART))
    if weekdays_only:
        rows = rows.filter(is_weekday())
    per = rows.groupBy(F.hour("event_time").alias("hour_of_day")).agg(
        count_where(is_type(VIEW)).alias("view_count"), count_where(is_type(CART)).alias("atc_count")
    )
    everyone = Window.partitionBy()
    return per.select(
        F.col("hour_of_day").cast("int"),
        "view_count",
        pct("view_count", F.sum("view_count").over(everyone)).alias("view_pct"),
        "atc_count",
        pct("atc_count", F.sum("atc_count").over(everyone)).alias("atc_pct"),
    ).orderBy(F.col("atc_count").desc(), "hour_of_day")


DAYPARTS: Sequence[tuple[str, int, int]] = (("09-14", 9, 14), ("09-13", 9, 13), ("17-20", 17, 20))
"""Named half-open UTC hour windows [start, end); they may overlap."""


def daypart_shares(seg: DataFrame, segment: str | None = "Silver",
                   windows: Sequence[tuple[str, int, int]] = DAYPARTS) -> DataFrame:
    """Share of the tier's weekday rows of each event type that fall in each hour window.

    Rows are counted per (event type, hour) first; the windows are a literal
    table of a few rows, joined by hour range to at most 24 rows per type.
    """
    spark: SparkSession = seg.sparkSession
    hourly = (
        _tier(seg, segment)
        .filter(is_weekday())
        .groupBy("event_type", F.hour("event_time").alias("_h"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    totals = hourly.groupBy("event_type").agg(F.sum("_n").alias("_total"))
    schema = T.StructType([T.StructField("daypart", T.StringType()), T.StructField("_lo", T.IntegerType()),
                           T.StructField("_hi", T.IntegerType())])
    parts = spark.createDataFrame(list(windows), schema)
    inside = hourly.join(F.broadcast(parts), (F.col("_h") >= F.col("_lo")) & (F.col("_h") < F.col("_hi")))
    per = inside.groupBy("daypart", "event_type").agg(F.sum("_n").alias("event_count"))
    return (
        per.join(totals, "event_type")
        .select(
            "daypart",
            "event_type",
            F.col("event_count").cast("bigint"),
            pct("event_count", "_total").alias("share_pct"),
        )
        .orderBy("daypart", "event_type")
    )


def weekday_hour_heatmap(seg: DataFrame) -> DataFrame:
    """Per tier: purchase rows by weekday and hour, as a share of the tier's purchase rows."""
    per = (
        seg.filter(is_type(PURCHASE))
        .groupBy("user_segment", F.dayofweek("event_time").alias("day_of_week"), F.hour("event_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return per.select(
        "user_segment",
        F.col("day_of_week").cast("int"),
        F.col("hour_of_day").cast("int"),
        F.col("purchase_count").cast("bigint"),
        pct("purchase_count", F.sum("purchase_count").over(Window.partitionBy("user_segment"))).alias("tier_share_pct"),
    )


def next_day_conversion(seg: DataFrame, last_date: F.Column, segment: str | None = "Silver") -> DataFrame:
    """Per browsing hour: weekdays on which members looked but did not buy, and how many bought the next day.

    A day counts in each of its browsing hours. ``last_date``, the last day of
    the log, is left out, as its next day is unseen. Events are reduced to one
    row per user and day first, which the calendar bounds.
    """
    events = seg if segment is None else seg.filter(F.col("user_segment") == segment)
    hour, bought = F.hour("event_time"), is_type(PURCHASE)
    days = events.groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.collect_set(F.when(F.col("event_type").isin(VIEW, CART), hour)).alias("hours"),
        F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"),
        F.coalesce(F.bool_or(bought & hour.between(9, 13)), F.lit(False)).alias("morning"))
    following = F.lead(F.struct("day", "bought", "morning")).over(Window.partitionBy("user_id").orderBy("day"))
    browsed = days.withColumn("next", following).filter(
        ~F.col("bought") & F.dayofweek("day").between(2, 6) & (F.col("day") < last_date))
    next_day = F.col("next.day") == F.date_add("day", 1)
    per = browsed.select(F.explode("hours").alias("hour_of_day"), (next_day & F.col("next.bought")).alias("b"),
                         (next_day & F.col("next.morning")).alias("m")).groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("browsing_days"), count_where(F.col("b")).alias("next_day_buys"),
        count_where(F.col("m")).alias("next_morning_buys"))
    return per.select("*", (100 * F.col("next_day_buys") / F.col("browsing_days")).alias("next_day_pct"),
                      (100 * F.col("next_morning_buys") / F.col("browsing_days")).alias("next_morning_pct"))
