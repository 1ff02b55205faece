"""Sketch-based summaries that cost one pass and bounded memory at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import PURCHASE, VIEW, event_date, is_type

QUARTILES = (0.25, 0.5, 0.75)


def approx_daily_active_users(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per day and event type.

    The sketch keeps small groups exactly and has a relative error of about
    1 / sqrt(2 ** lg_k) beyond that.
    """
    return raw.groupBy(event_date("event_time").alias("event_date"), "event_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("approx_users")
    )


def _quartiles(value: str, accuracy: int) -> F.Column:
    return F.percentile_approx(value, list(QUARTILES), accuracy)


def approx_product_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: purchase rows and approximate quartiles of the purchase price.

    Spark's quantile sketch keeps the rank error within 1/``accuracy`` of the
    rows, so small groups get exact values.
    """
    per = (
        clean.filter(is_type(PURCHASE) & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), _quartiles("price", accuracy).alias("_q"))
    )
    return per.select(
        "product_id",
        F.col("purchases").cast("bigint"),
        *[F.col("_q")[i].cast("decimal(18,2)").alias(f"p{int(q * 100)}") for i, q in enumerate(QUARTILES)],
    )


def approx_session_length_quantiles(seg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tier: sessions and approximate quartiles of their event rows and duration in seconds."""
    sessions = seg.groupBy("user_segment", "user_id", "user_session").agg(
        F.count(F.lit(1)).alias("_events"),
        F.timestamp_diff("SECOND", F.min("event_time"), F.max("event_time")).alias("_secs"),
    )
    per = sessions.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("sessions"),
        _quartiles("_events", accuracy).alias("_e"),
        _quartiles("_secs", accuracy).alias("_d"),
    )
    cols = [F.col("_e")[i].cast("bigint").alias(f"events_p{int(q * 100)}") for i, q in enumerate(QUARTILES)]
    cols += [F.col("_d")[i].cast("bigint").alias(f"duration_p{int(q * 100)}") for i, q in enumerate(QUARTILES)]
    return per.select("user_segment", F.col("sessions").cast("bigint"), *cols)


def approx_top_viewed_products(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed products with their view counts.

    Counting views per product combines map-side, so each task ships one
    partial count per product it saw; the final ranking keeps the top ``n``
    per partition before merging. The counts are exact, which is within any
    heavy-hitter error bound.
    """
    counts = raw.filter(is_type(VIEW)).groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_views"))
    top = counts.orderBy(F.col("approx_views").desc(), F.col("product_id").asc()).limit(n)
    # ``top`` holds at most ``n`` rows, so numbering them in one window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("approx_views").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", F.col("approx_views").cast("bigint"))
