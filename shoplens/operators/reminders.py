"""Whom to write to: members with products left in the cart, or interested in a product now on deal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import CART, PURCHASE, VIEW, is_type

CLOCK_SKEW_S = 120
"""Clients' clocks differ by up to this much, so a purchase may carry an earlier time than its cart."""


def daily_activity(clean: DataFrame) -> DataFrame:
    """Clean events reduced to one row per user, product, event type and hour of day.

    ``last_time`` is the latest event with its smallest price, and
    ``last_priced`` the same among events that have a price. Carts, buying
    hours and current prices all follow from these rows, so the log is read once.
    """
    at = F.struct(F.col("event_time").alias("time"), (-F.col("price")).alias("minus_price"))
    return clean.groupBy("user_id", "product_id", "event_type", F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.max(at).alias("last_time"),
        F.max(F.when(F.col("price").isNotNull(), at)).alias("last_priced"))


def _latest(event_type: str) -> Column:
    return F.max(F.when(is_type(event_type), F.col("last_time")))


def open_carts(activity: DataFrame) -> DataFrame:
    """Products whose latest cart add was neither removed nor bought since, with its time and price.

    A removal at the very time of the cart add closes the cart, and so does a
    purchase up to CLOCK_SKEW_S seconds before it.
    """
    pairs = activity.filter(~is_type(VIEW)).groupBy("user_id", "product_id").agg(
        _latest(CART).alias("cart"), _latest("remove_from_cart").alias("removed"), _latest(PURCHASE).alias("bought"))
    skew = F.make_dt_interval(secs=F.lit(CLOCK_SKEW_S))
    closed = (F.col("removed.time") >= F.col("cart.time")) | (F.col("bought.time") >= F.col("cart.time") - skew)
    return pairs.filter(F.col("cart").isNotNull() & ~F.coalesce(closed, F.lit(False))).select(
        "user_id", "product_id", F.col("cart.time").alias("carted_at"), (-F.col("cart.minus_price")).alias("cart_price"))


def buying_hours(activity: DataFrame) -> DataFrame:
    """The hour of day in which each user bought most often, the earliest on ties."""
    hours = activity.filter(is_type(PURCHASE)).groupBy("user_id", "hour").agg(F.sum("events").alias("n"))
    best = F.max(F.struct("n", (-F.col("hour")).alias("minus_hour")))
    return hours.groupBy("user_id").agg(best.alias("best")).select(
        "user_id", (-F.col("best.minus_hour")).cast("int").alias("send_hour"))


def latest_prices(activity: DataFrame) -> DataFrame:
    """Each product's price at its latest priced event, of any user and type; the smallest on ties."""
    return activity.groupBy("product_id").agg(F.max("last_priced").alias("last")).select(
        "product_id", (-F.col("last.minus_price")).alias("latest_price"))


def crm_reminder_list(activity: DataFrame, tiers: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """One row per member of ``segment`` and product left in the cart: when, the price then and now, and the send hour.

    ``activity`` comes from ``daily_activity``; ``tiers`` names the members.
    Without a segment all members are listed.
    """
    members = tiers.select("user_id") if segment is None else tiers.filter(F.col("user_segment") == segment).select("user_id")
    carts = open_carts(activity).join(members, "user_id").join(buying_hours(activity), "user_id", "left")
    return carts.join(latest_prices(activity), "product_id", "left").select(
        "user_id", "product_id", "carted_at", F.col("cart_price").cast("decimal(18,2)"),
        F.col("latest_price").cast("decimal(18,2)"), "send_hour")


def flash_deal_audience(activity: DataFrame, tiers: DataFrame, leaders: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Members of ``segment`` who viewed or carted a product on deal in the latest deal week but never bought it.

    ``leaders`` holds the loss leaders of all weeks; without any the result is empty.
    """
    latest = leaders.agg(F.max("week_start_date")).scalar()
    deals = leaders.filter(F.col("week_start_date") == latest).select(
        "product_id", "week_start_date", "discount_depth", F.col("weekly_avg_price").alias("deal_price"))
    members = tiers.select("user_id") if segment is None else tiers.filter(F.col("user_segment") == segment).select("user_id")
    # Deals are few, so most rows go before the members are looked up.
    pairs = activity.join(deals, "product_id", "left_semi").groupBy("product_id", "user_id").agg(
        F.max(F.when(F.col("event_type").isin(VIEW, CART), F.col("last_time.time"))).alias("last_interest_at"),
        F.coalesce(F.bool_or(is_type(CART)), F.lit(False)).alias("carted"),
        F.coalesce(F.bool_or(is_type(PURCHASE)), F.lit(False)).alias("bought"))
    interested = pairs.filter(F.col("last_interest_at").isNotNull() & ~F.col("bought"))
    return interested.join(members, "user_id").join(deals, "product_id").select(
        "product_id", "user_id", "week_start_date", "discount_depth", "deal_price", "last_interest_at", "carted")
