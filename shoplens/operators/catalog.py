"""Product and brand revenue per tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import PURCHASE, brand_key, is_type, money_sum, tier_order


def top_products_by_tier(seg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most purchase revenue in each tier, ties by product id.

    The filter on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so each tier's candidates are cut to ``n`` locally
    and no task has to hold a whole tier's product list.
    """
    per = (
        seg.filter(is_type(PURCHASE))
        .groupBy("user_segment", "product_id")
        .agg(money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("units"))
    )
    order = Window.partitionBy("user_segment").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(
            "user_segment",
            F.col("rank").cast("int"),
            "product_id",
            F.col("revenue").cast("decimal(28,2)"),
            F.col("units").cast("bigint"),
        )
        .orderBy(tier_order(), "rank")
    )


def brand_revenue_by_tier(seg: DataFrame) -> DataFrame:
    """Purchase units, revenue and buyers per normalised brand and tier."""
    return (
        seg.filter(is_type(PURCHASE))
        .groupBy(brand_key().alias("brand_key"), "user_segment")
        .agg(
            F.count(F.lit(1)).alias("units"),
            money_sum("price").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select(
            "brand_key",
            "user_segment",
            F.col("units").cast("bigint"),
            F.col("revenue").cast("decimal(28,2)"),
            F.col("buyers").cast("bigint"),
        )
    )
