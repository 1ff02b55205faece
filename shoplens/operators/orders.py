"""Orders rebuilt from purchase rows, and order economics per member and tier.

The log has no order id: an order is a user's purchase rows in one session
on one calendar day, so a session buying on both sides of midnight makes two
orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    PURCHASE,
    TIERS,
    cents,
    is_type,
    money_pct,
    money_ratio,
    money_sum,
    pct,
    round_ratio,
    tier_order,
)
from shoplens.operators.selection import exact_medians


def session_orders(seg: DataFrame) -> DataFrame:
    """One order per user, tier, session and purchase date, with its amount."""
    return (
        seg.filter(is_type(PURCHASE))
        .groupBy("user_id", "user_segment", "user_session", F.to_date("event_time").alias("order_date"))
        .agg(money_sum("price").alias("order_amount"))
    )


def customer_order_metrics(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per member, and per value of ``keys``: revenue, orders, active days and first and last purchase dates."""
    return orders.groupBy(*keys, "user_id", "user_segment").agg(
        F.sum("order_amount").cast("decimal(28,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("order_date").cast("bigint").alias("active_days"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    ).select(
        *keys,
        "user_id",
        "user_segment",
        "total_revenue",
        "total_orders",
        "active_days",
        "first_purchase_date",
        "last_purchase_date",
    )


def segment_order_kpis(metrics: DataFrame, as_of: F.Column, keys: Sequence[str] = ()) -> DataFrame:
    """Per tier: average order value, orders per user, days since last purchase, purchase cycle.

    Recency runs from each user's last purchase date to ``as_of``. The
    purchase cycle is the mean over users with more than one active day of
    (last - first) / (active days - 1). With ``keys``, columns of ``metrics``
    such as a month, figures are taken within each of their values.
    """
    days_since = F.datediff(as_of, F.col("last_purchase_date"))
    multi = F.col("active_days") > 1
    cycle = F.datediff("last_purchase_date", "first_purchase_date") / (F.col("active_days") - 1)
    per = metrics.withColumn("_since", days_since).groupBy(*keys, "user_segment").agg(
        F.count(F.lit(1)).alias("user_cnt"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("total_orders").alias("_orders"),
        F.sum("_since").alias("_days"),
        F.avg(F.when(multi, cycle.cast("double"))).alias("_cycle"),
    )
    return per.select(
        *keys,
        "user_segment",
        F.col("user_cnt").cast("bigint"),
        money_ratio("_rev", "_orders").alias("aov"),
        round_ratio("_orders", "user_cnt").alias("aof"),
        round_ratio("_days", "user_cnt", places=1).alias("avg_recency"),
        F.round(F.col("_cycle") + F.lit(1e-9), 1).cast("double").alias("avg_purchase_cycle_days"),
    ).orderBy(*keys, tier_order())


def segment_profile(revenue: DataFrame, kpis: DataFrame, baseline: str = TIERS[0]) -> DataFrame:
    """One row per tier: shares, order value, frequency, recency, cumulative revenue and gaps to a baseline tier.

    Both inputs hold one row per tier, so the join and the windows work on
    three rows.
    """
    joined = revenue.select("user_segment", "user_ratio_pct", "revenue_contribution_pct").join(
        kpis.select("user_segment", "aov", "aof", "avg_recency"), "user_segment", "left"
    )
    in_order = Window.orderBy(tier_order(), "user_segment").rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()

    def gap(metric: str) -> F.Column:
        base = F.max(F.when(F.col("user_segment") == baseline, F.col(metric))).over(everyone)
        base_c = cents(base.cast("decimal(20,2)"))
        this_c = cents(F.col(metric).cast("decimal(20,2)"))
        return F.when(base != 0, round_ratio(base_c - this_c, base_c, factor=100))

    return joined.select(
        "user_segment",
        "user_ratio_pct",
        "revenue_contribution_pct",
        F.round(F.sum("revenue_contribution_pct").over(in_order), 2).alias("cumulative_revenue_pct"),
        "aov",
        "aof",
        "avg_recency",
        gap("aov").alias("aov_gap_pct"),
        gap("aof").alias("aof_gap_pct"),
    ).orderBy(tier_order())


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Days between a member's consecutive purchase days, counted per tier and gap length.

    Each user's window covers their distinct order dates only, which the
    calendar bounds however active the user is.
    """
    days = orders.select("user_id", "user_segment", "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("user_id", "user_segment").orderBy("order_date"))
    gaps = days.select("user_id", "user_segment", F.datediff("order_date", prev).alias("gap_days")).filter(
        F.col("gap_days").isNotNull()
    )
    return (
        gaps.groupBy("user_segment", "gap_days")
        .agg(F.count(F.lit(1)).alias("gaps"), F.count_distinct("user_id").alias("users"))
        .select(
            "user_segment",
            F.col("gap_days").cast("int"),
            F.col("gaps").cast("bigint"),
            F.col("users").cast("bigint"),
        )
        .orderBy(tier_order(), "gap_days")
    )


def _month_index(ts: str = "event_time") -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again 0, 1, 2, ... months later."""
    active = clean.filter(is_type(PURCHASE)).select("user_id", _month_index().alias("_m")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("_m").alias("_c"))
    joined = active.join(cohorts, "user_id")
    per = joined.groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_buyers")
    )
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.pmod(F.col("_c"), F.lit(12)) + 1).cast("int"))
    return (
        per.join(sizes, "_c")
        .select(
            label.alias("cohort_month"),
            F.col("month_offset").cast("int"),
            F.col("cohort_size").cast("bigint"),
            F.col("active_buyers").cast("bigint"),
            pct("active_buyers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def first_purchase_latency(clean: DataFrame) -> DataFrame:
    """Per buyer: first event, first purchase, and whole hours between them."""
    per = clean.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("first_purchase"),
    )
    return per.filter(F.col("first_purchase").isNotNull()).select(
        "user_id",
        "first_seen",
        "first_purchase",
        F.timestamp_diff("HOUR", F.col("first_seen"), F.col("first_purchase")).cast("bigint").alias(
            "hours_to_first_purchase"
        ),
    )



def monthly_median_order_values(seg: DataFrame) -> DataFrame:
    """Per month and tier, and per month over all tiers: orders, exact median price and order value, mean order value.

    Purchase rows without a price are left out, and with them orders that have no other rows.
    """
    everyone = F.explode(F.array("user_segment", F.lit("All"))).alias("user_segment")
    month = F.date_format("event_time", "yyyy-MM").alias("order_month")
    priced = seg.filter(is_type(PURCHASE) & F.col("price").isNotNull())
    values = priced.groupBy(month, "user_segment", "user_id", "user_session", F.to_date("event_time")).agg(
        money_sum("price").alias("value")).select("order_month", everyone, "value").checkpoint()
    keys = ["order_month", "user_segment"]
    means = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("value").cast("double") / F.count(F.lit(1))).alias("mean_order_value"))
    return (
        means.join(exact_medians(priced.select(month, everyone, "price"), keys, "price", "median_price"), keys)
        .join(exact_medians(values, keys, "value", "median_order_value"), keys)
        .select(*keys, "orders", "median_price", "median_order_value", "mean_order_value")
    )


def linked_account_revenue(linked: DataFrame, tiers: DataFrame, clean: DataFrame) -> DataFrame:
    """Per group of linked accounts: accounts by tier, purchases, revenue and its share of all revenue.

    ``linked`` has user_id and group_id. Purchases are added up per user
    first, so a group that holds most users is a sum of partial sums.
    """
    sales = clean.filter(is_type(PURCHASE)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("price").alias("spent"))
    users = linked.select("group_id", "user_id").join(tiers.select("user_id", "user_segment"), "user_id", "left").join(
        sales, "user_id", "left")
    tier = F.col("user_segment")
    total = clean.agg(money_sum("price", is_type(PURCHASE))).scalar()
    return users.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        *(F.count_if(tier == name).alias(f"{name.lower()}_accounts") for name in TIERS),
        F.count_if(tier.isNull()).alias("untiered_accounts"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"),
        money_sum("spent").alias("revenue"),
        money_sum("spent", tier.isNull()).alias("untiered_revenue"),
    ).withColumn("revenue_share_pct", money_pct("revenue", total))
