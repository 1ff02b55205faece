"""Promotions over invented sales, and pairs of products in baskets of any size."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from shoplens.operators import baskets, orders, promotions

MONDAY = dt.date(2020, 1, 6)


def test_uplift_counts_weeks_without_sales(spark):
    def week(product: int, k: int, units: int, price: int) -> tuple:
        return f"s{product}.{k}", "Gold", product, MONDAY + dt.timedelta(weeks=k), units, units, Decimal(units * price), None

    # Product 1 sells in weeks 0 and 5 and, at half price, in week 3; weeks 1, 2 and 4 are empty. Product 2 is never on deal.
    lines = spark.createDataFrame(
        [week(1, 0, 4, 10), week(1, 3, 9, 5), week(1, 5, 1, 12), week(2, 0, 1, 10), week(2, 1, 3, 10)],
        "user_session string, user_segment string, product_id long, week_start_date date, units long, priced long, "
        "revenue decimal(28,2), first_purchase timestamp_ntz")
    rows = promotions.promo_sales_uplift(promotions.product_weeks(lines)).collect()
    assert len(rows) == 1
    assert tuple(rows[0])[:2] == (1, MONDAY + dt.timedelta(weeks=3))
    assert (rows[0].units, rows[0].revenue) == (9, Decimal(45))
    assert (rows[0].normal_units, rows[0].normal_revenue) == (5 / 5, 52 / 5)
    assert (rows[0].unit_uplift, rows[0].revenue_uplift) == (9.0, 45 / (52 / 5))


def test_pairs_of_a_large_basket_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", 10)
    sizes = {"one": 1, "two": 2, "some": 11, "large": 120}
    rows = [(name, k) for name, size in sizes.items() for k in range(size)]
    pairs = baskets.item_pairs(spark.createDataFrame(rows, "user_session string, product_id long"))
    found = pairs.withColumn("task", F.spark_partition_id()).select("a.product_id", F.col("b.product_id").alias("b"), "task").collect()
    assert Counter((r.product_id, r.b) for r in found) == Counter(
        pair for size in sizes.values() for pair in combinations(range(size), 2))


def test_ten_thousand_products_in_one_basket(spark):
    items = spark.range(10_000).select(F.lit("bulk").alias("user_session"), F.col("id").alias("product_id"))
    pairs = baskets.item_pairs(items).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in pairs.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(per_task) == 10_000 * 9_999 // 2
    assert len(per_task) >= 4 and max(per_task) < sum(per_task) / 3


def test_recency_counts_to_the_given_date(spark):
    metrics = spark.createDataFrame(
        [(1, "Gold", Decimal(30), 3, 2, MONDAY, MONDAY + dt.timedelta(days=4))],
        "user_id long, user_segment string, total_revenue decimal(28,2), total_orders long, active_days long, "
        "first_purchase_date date, last_purchase_date date")
    row = orders.segment_order_kpis(metrics, F.lit(MONDAY + dt.timedelta(days=14))).first()
    assert tuple(row) == ("Gold", 1, 10.0, 3.0, 10.0, 4.0)
