"""Shopping funnels: which sessions viewed, carted and bought.

Funnel flags are independent presence flags, not an ordered path, so a
session that buys without a cart row still counts as purchasing and step
rates can exceed 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    CART,
    PURCHASE,
    VIEW,
    count_where,
    is_type,
    pct,
    tier_order,
    top_category,
    week_start,
)


def _flag(event_type: str) -> F.Column:
    return F.max(F.when(is_type(event_type), 1).otherwise(0)).cast("int")


def session_funnel_flags(seg: DataFrame, by: Sequence[str] = ("user_segment",)) -> DataFrame:
    """Per ``by`` columns and session id: 0/1 flags for a view, a cart and a purchase.

    A session shared by users of two tiers yields one row per tier. Other
    event types set no flag but still make the session appear.
    """
    return (
        seg.filter(F.col("user_session").isNotNull())
        .groupBy(*by, "user_session")
        .agg(_flag(VIEW).alias("saw_view"), _flag(CART).alias("saw_cart"), _flag(PURCHASE).alias("saw_purchase"))
    )


def segment_funnel(flags: DataFrame) -> DataFrame:
    """Per tier: sessions with each step, cart rate, purchase rate and conversion of all sessions."""
    per = flags.groupBy("user_segment").agg(
        F.sum("saw_view").cast("bigint").alias("view_sessions"),
        F.sum("saw_cart").cast("bigint").alias("cart_sessions"),
        F.sum("saw_purchase").cast("bigint").alias("purchase_sessions"),
        F.count(F.lit(1)).alias("_sessions"),
    )
    return per.select(
        "user_segment",
        "view_sessions",
        "cart_sessions",
        "purchase_sessions",
        pct("cart_sessions", "view_sessions").alias("atc_rate"),
        pct("purchase_sessions", "cart_sessions").alias("purchase_rate"),
        pct("purchase_sessions", "_sessions").alias("cvr"),
    ).orderBy(tier_order())


def monthly_funnel(seg: DataFrame) -> DataFrame:
    """Per month and tier: view-to-cart, cart-to-purchase and view-to-purchase session rates.

    Flags are taken per month, so a session spanning two months counts in both.
    """
    monthly = seg.withColumns({"year": F.year("event_time"), "month": F.month("event_time")})
    flags = session_funnel_flags(monthly, ("year", "month", "user_segment"))
    per = flags.groupBy("year", "month", "user_segment").agg(
        F.sum("saw_view").alias("_v"), F.sum("saw_cart").alias("_c"), F.sum("saw_purchase").alias("_p")
    )
    return per.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "user_segment",
        pct("_c", "_v").alias("view_to_atc_pct"),
        pct("_p", "_c").alias("atc_to_purchase_pct"),
        pct("_p", "_v").alias("session_cvr_pct"),
    ).orderBy(F.col("year").desc(), F.col("month").desc(), tier_order())


def _one_tier(seg: DataFrame, segment: str | None) -> DataFrame:
    return seg if segment is None else seg.filter(F.col("user_segment") == F.lit(segment))


def weekday_conversion(seg: DataFrame, segment: str | None = "Silver") -> DataFrame:
    """Session conversion rate by weekday of session start (1 = Sunday).

    A session is a (user, session id) pair, started at its earliest event.
    """
    sessions = (
        _one_tier(seg, segment)
        .groupBy("user_id", "user_session")
        .agg(F.min("event_time").alias("_start"), F.max(is_type(PURCHASE).cast("int")).alias("_bought"))
    )
    per = sessions.groupBy(F.dayofweek("_start").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_bought").alias("purchase_sessions")
    )
    return per.select(
        F.col("day_of_week").cast("int"),
        F.col("sessions").cast("bigint"),
        F.col("purchase_sessions").cast("bigint"),
        pct("purchase_sessions", "sessions").alias("cvr"),
    ).orderBy("day_of_week")


def cart_abandonment(seg: DataFrame) -> DataFrame:
    """Per tier and week: carting sessions, those that never bought, and their share.

    A session is a (tier, session id) pair, placed in the week of its earliest event.
    """
    sessions = seg.groupBy("user_segment", "user_session").agg(
        F.min("event_time").alias("_start"),
        F.max(is_type(CART).cast("int")).alias("_cart"),
        F.max(is_type(PURCHASE).cast("int")).alias("_bought"),
    )
    per = (
        sessions.filter(F.col("_cart") == 1)
        .groupBy("user_segment", week_start(F.to_date("_start")).alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("cart_sessions"), count_where(F.col("_bought") == 0).alias("abandoned_sessions"))
    )
    return per.select(
        "user_segment",
        "week_start_date",
        F.col("cart_sessions").cast("bigint"),
        F.col("abandoned_sessions").cast("bigint"),
        pct("abandoned_sessions", "cart_sessions").alias("abandonment_pct"),
    ).orderBy(tier_order(), "week_start_date")


def category_funnel(clean: DataFrame) -> DataFrame:
    """Sessions viewing, carting and buying per top-level category, and purchases per view session.

    Distinct (category, event type, session) triples are formed first, so the
    three distinct counts need one shuffle and no row expansion. A category
    with other events only is one triple without type and session, and has
    a row of zeros.
    """
    counted = F.col("event_type").isin(VIEW, CART, PURCHASE)
    triples = clean.select(
        top_category().alias("top_category"), F.when(counted, F.col("event_type")).alias("event_type"),
        F.when(counted, F.col("user_session")).alias("user_session")).distinct()
    per = triples.groupBy("top_category").agg(
        count_where(is_type(VIEW)).alias("view_sessions"),
        count_where(is_type(CART)).alias("cart_sessions"),
        count_where(is_type(PURCHASE)).alias("purchase_sessions"),
    )
    return per.select(
        "top_category",
        "view_sessions",
        "cart_sessions",
        "purchase_sessions",
        pct("purchase_sessions", "view_sessions").alias("purchase_per_view_pct"),
    ).orderBy("top_category")


def product_conversion(clean: DataFrame) -> DataFrame:
    """Per product: view, cart and purchase rows, distinct viewers and buyers, and buyers per viewer.

    Rows are first rolled up per (product, user); distinct viewers and buyers
    are then plain conditional counts, with map-side combining for popular
    products.
    """
    per_user = clean.groupBy("product_id", "user_id").agg(
        count_where(is_type(VIEW)).alias("_v"),
        count_where(is_type(CART)).alias("_c"),
        count_where(is_type(PURCHASE)).alias("_p"),
    )
    per = per_user.groupBy("product_id").agg(
        F.sum("_v").cast("bigint").alias("view_rows"),
        F.sum("_c").cast("bigint").alias("cart_rows"),
        F.sum("_p").cast("bigint").alias("purchase_rows"),
        count_where(F.col("_v") > 0).alias("viewers"),
        count_where(F.col("_p") > 0).alias("buyers"),
    )
    return per.select(
        "product_id",
        "view_rows",
        "cart_rows",
        "purchase_rows",
        "viewers",
        "buyers",
        pct("buyers", "viewers").alias("buyer_rate_pct"),
    )
