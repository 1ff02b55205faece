"""Loss-leader promotions and the baskets around them.

A product-week is a loss leader when its mean purchase price sits at least
30% below the product's baseline, the unweighted mean of its weekly means.
Baskets (purchasing sessions) holding a loss leader of their own week are
compared with normal baskets: size, revenue and cherry-picking (buying only
the discounted item).
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    PURCHASE,
    TIERS,
    count_where,
    is_type,
    ladder,
    ladder_order,
    money_ratio,
    money_sum,
    pct,
    round_ratio,
    week_display,
    week_start,
)


def basket_lines(seg: DataFrame) -> DataFrame:
    """Tiered events reduced to one row per session, tier, product bought and Monday week.

    All reports here start from these rows, so the events are read once. A
    session's other events leave one row without units, which tells the
    tiers of its users. ``units`` counts purchase rows, ``priced`` those with
    a price.
    """
    bought = is_type(PURCHASE)
    return seg.groupBy(
        "user_session", "user_segment", F.when(bought, F.col("product_id")).alias("product_id"),
        F.when(bought, week_start(F.to_date("event_time"))).alias("week_start_date"),
    ).agg(
        count_where(bought).alias("units"),
        count_where(bought & F.col("price").isNotNull()).alias("priced"),
        money_sum("price", bought).alias("revenue"),
        F.min(F.when(bought, F.col("event_time"))).alias("first_purchase"),
    )


def product_weeks(lines: DataFrame) -> DataFrame:
    """Units, priced units and revenue per product and week, with the week's mean price and the product's baseline.

    The baseline is the mean of the weekly means and so weighs every week
    the same whatever its row count. The window is per product over its
    weekly rows, which the calendar bounds.
    """
    weekly = lines.filter(F.col("units") > 0).groupBy("product_id", "week_start_date").agg(
        F.sum("units").alias("units"), F.sum("priced").alias("priced"), F.sum("revenue").alias("revenue"))
    mean = F.when(F.col("priced") > 0, F.col("revenue").cast("double") / F.col("priced"))
    baseline = F.avg("weekly_avg_price").over(Window.partitionBy("product_id"))
    return weekly.withColumn("weekly_avg_price", mean).withColumn("total_avg_price", baseline)


def weekly_product_price(weeks: DataFrame) -> DataFrame:
    """Mean purchase price per product and Monday week, and the product's baseline."""
    return weeks.select("product_id", "week_start_date", "weekly_avg_price", "total_avg_price")


def discount_depth() -> F.Column:
    return (F.col("total_avg_price") - F.col("weekly_avg_price")) / F.col("total_avg_price")


def loss_leaders(weekly: DataFrame, min_discount: float = 0.30) -> DataFrame:
    """Product-weeks whose mean price is at least ``min_discount`` below the baseline."""
    return (
        weekly.filter(F.col("total_avg_price") > 0)
        .select("product_id", "week_start_date", "weekly_avg_price", "total_avg_price",
                discount_depth().alias("discount_depth"))
        .filter(F.col("discount_depth") >= min_discount)
    )


def session_baskets(lines: DataFrame) -> DataFrame:
    """One basket per purchasing session id: week of its first purchase, distinct products, revenue, product list."""
    per = lines.filter(F.col("units") > 0).groupBy("user_session").agg(
        F.min("first_purchase").alias("_first"),
        money_sum("revenue").alias("session_revenue"),
        F.sort_array(F.collect_set("product_id")).alias("product_list"),
    )
    return per.select(
        "user_session",
        week_start(F.to_date("_first")).alias("week_start_date"),
        F.size("product_list").cast("bigint").alias("items_in_basket"),
        "session_revenue",
        "product_list",
    )


def loss_leader_baskets(baskets: DataFrame, leaders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each basket once per tier of its users, flagged when it holds a loss leader of its own week.

    The flag is a semi join of the exploded product list on (product, week),
    reduced to distinct sessions before joining back, so several loss leaders
    never multiply a basket.
    """
    items = baskets.select("user_session", "week_start_date", F.explode("product_list").alias("product_id"))
    flagged = (
        items.join(leaders.select("product_id", "week_start_date"), ["product_id", "week_start_date"], "left_semi")
        .select("user_session")
        .distinct()
        .withColumn("_ll", F.lit(True))
    )
    tiers = lines.select("user_session", "user_segment").distinct()
    return (
        baskets.drop("product_list")
        .join(tiers, "user_session")
        .join(flagged, "user_session", "left")
        .select(
            "user_session",
            "week_start_date",
            "items_in_basket",
            "session_revenue",
            "user_segment",
            F.coalesce(F.col("_ll"), F.lit(False)).alias("has_loss_leader"),
        )
    )


def weekly_promo_performance(flagged: DataFrame) -> DataFrame:
    """Per week: size and revenue of loss-leader baskets against normal ones, cherry-picking and tier mix."""
    ll = F.col("has_loss_leader")
    per = flagged.groupBy("week_start_date").agg(
        count_where(ll).alias("_nf"),
        count_where(~ll).alias("_nn"),
        F.sum(F.when(ll, F.col("items_in_basket"))).alias("_if"),
        F.sum(F.when(~ll, F.col("items_in_basket"))).alias("_in"),
        F.sum(F.when(ll, F.col("session_revenue"))).alias("_rf"),
        count_where(ll & (F.col("items_in_basket") == 1)).alias("_one"),
        *[count_where(ll & (F.col("user_segment") == t)).alias(f"_t{i}") for i, t in enumerate(TIERS)],
    )
    return per.select(
        week_display("week_start_date").alias("week_display"),
        "week_start_date",
        round_ratio("_if", "_nf").alias("ll_session_items"),
        round_ratio("_in", "_nn").alias("normal_session_items"),
        money_ratio("_rf", "_nf").alias("ll_session_revenue"),
        pct("_one", "_nf").alias("cherry_pick_rate"),
        pct("_t0", "_nf").alias("ll_gold_pct"),
        pct("_t1", "_nf").alias("ll_silver_pct"),
        pct("_t2", "_nf").alias("ll_bronze_pct"),
    ).orderBy("week_start_date")


def segment_basket_lift(flagged: DataFrame) -> DataFrame:
    """Per tier, pooling all weeks: basket lift of loss-leader baskets over normal ones and cherry-picking.

    Lift = (items_f / n_f) / (items_n / n_n) is rounded once from the exact
    integer ratio (items_f * n_n) / (n_f * items_n).
    """
    ll = F.col("has_loss_leader")
    per = flagged.groupBy("user_segment").agg(
        count_where(ll).alias("flagged_baskets"),
        count_where(~ll).alias("normal_baskets"),
        F.coalesce(F.sum(F.when(ll, F.col("items_in_basket"))), F.lit(0)).alias("_if"),
        F.coalesce(F.sum(F.when(~ll, F.col("items_in_basket"))), F.lit(0)).alias("_in"),
        count_where(ll & (F.col("items_in_basket") == 1)).alias("_one"),
    )
    num = F.col("_if").cast("decimal(38,0)") * F.col("normal_baskets")
    den = F.col("flagged_baskets").cast("decimal(38,0)") * F.col("_in")
    return per.select(
        "user_segment",
        F.col("flagged_baskets").cast("bigint"),
        F.col("normal_baskets").cast("bigint"),
        F.when((F.col("flagged_baskets") > 0) & (F.col("normal_baskets") > 0), round_ratio(num, den)).alias(
            "basket_lift"
        ),
        pct("_one", "flagged_baskets").alias("cherry_pick_rate"),
    )


DEPTH_BUCKETS: Sequence[tuple[float, str]] = ((0.0, "<=0"), (0.15, "0-0.15"), (0.20, "0.15-0.20"), (0.30, "0.20-0.30"))
"""Inclusive upper edges of the discount-depth buckets; deeper discounts fall in '>0.30'."""


def discount_depth_distribution(weeks: DataFrame, buckets: Sequence[tuple[float, str]] = DEPTH_BUCKETS,
                                overflow: str = ">0.30") -> DataFrame:
    """Priced purchase rows by the discount depth of their product-week, with the cumulative share."""
    # Means of equal prices differ in their last digits: nine places keep a constant price at a depth of zero.
    depth = weeks.filter(F.col("priced") > 0).select(
        F.col("priced").alias("_rows"), F.round(discount_depth(), 9).alias("_d"))
    per = depth.groupBy(ladder_order("_d", buckets).alias("bucket_order"), ladder("_d", buckets, overflow).alias(
        "depth_bucket"
    )).agg(F.sum("_rows").alias("purchase_count"))
    everyone = Window.partitionBy()
    running = Window.orderBy("bucket_order").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        F.col("bucket_order").cast("int"),
        "depth_bucket",
        F.col("purchase_count").cast("bigint"),
        pct("purchase_count", F.sum("purchase_count").over(everyone)).alias("purchase_pct"),
        pct(F.sum("purchase_count").over(running), F.sum("purchase_count").over(everyone)).alias("cumulative_pct"),
    ).orderBy("bucket_order")


def promo_sales_uplift(weeks: DataFrame, min_discount: float = 0.30) -> DataFrame:
    """Per loss leader: its week's units and revenue against the product's ordinary weeks.

    Ordinary are all weeks from the product's first sale to its last in which
    it was no loss leader. Weeks without sales belong to them: they add
    nothing to the sums, so only their number is needed, not their rows.
    """
    deep = loss_leaders(weeks, min_discount).select("product_id", "week_start_date", "discount_depth")
    marked = weeks.join(deep, ["product_id", "week_start_date"], "left")
    ordinary = F.col("discount_depth").isNull()
    product = Window.partitionBy("product_id")
    n_weeks = F.datediff(F.max("week_start_date").over(product), F.min("week_start_date").over(product)) / 7 + 1
    n_ordinary = n_weeks - F.count("discount_depth").over(product)

    def normal(value: str) -> F.Column:
        total = F.coalesce(F.sum(F.when(ordinary, F.col(value))).over(product), F.lit(0)).cast("double")
        return F.when(n_ordinary > 0, total / n_ordinary)

    measured = marked.withColumn("normal_units", normal("units")).withColumn("normal_revenue", normal("revenue"))
    return measured.filter(~ordinary).select(
        "product_id", "week_start_date", "discount_depth", F.col("units").cast("bigint"),
        F.col("revenue").cast("decimal(28,2)"), "normal_units", "normal_revenue",
        F.try_divide("units", "normal_units").alias("unit_uplift"),
        F.try_divide(F.col("revenue").cast("double"), "normal_revenue").alias("revenue_uplift"),
    )


def discount_threshold_comparison(lines: DataFrame, weeks: DataFrame, percents: Sequence[int] = (20, 30)) -> DataFrame:
    """``segment_basket_lift`` for loss leaders of several minimum discounts, side by side."""
    baskets = session_baskets(lines)
    reports = [segment_basket_lift(loss_leader_baskets(baskets, loss_leaders(weeks, percent / 100), lines)).select(
        F.lit(percent).alias("min_discount_pct"), "*") for percent in percents]
    return functools.reduce(DataFrame.unionByName, reports)


def promo_buyer_returns(orders: DataFrame, flagged: DataFrame, last_date: F.Column, days: int = 30) -> DataFrame:
    """Per tier: how many buyers return within ``days`` of their first loss-leader basket and of their first normal one.

    ``orders`` are ``session_orders`` and ``flagged`` are ``loss_leader_baskets``.
    Baskets too close to ``last_date``, the end of the log, are left out.
    """
    baskets = orders.groupBy("user_id", "user_segment", "user_session").agg(F.max("order_date").alias("day"))
    firsts = baskets.join(flagged.select("user_session", "user_segment", "has_loss_leader"), ["user_session", "user_segment"]
                          ).groupBy("user_id", "user_segment", "has_loss_leader").agg(F.min("day").alias("day"))
    observed = firsts.filter(F.date_add("day", days) <= last_date)
    after = F.datediff("order_date", "day")
    # At most two rows per user meet the user's order days.
    per_day = orders.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    followed = observed.join(per_day, "user_id").groupBy("user_id", "user_segment", "has_loss_leader").agg(
        F.coalesce(F.sum(F.when(after.between(1, days), F.col("n"))), F.lit(0)).alias("n"))
    return followed.groupBy("user_segment", "has_loss_leader").agg(
        F.count(F.lit(1)).alias("buyers"), count_where(F.col("n") > 0).alias("returned"), F.sum("n").alias("_n")
    ).select("user_segment", "has_loss_leader", "buyers", "returned",
             (100 * F.col("returned") / F.col("buyers")).alias("return_rate_pct"),
             (F.col("_n") / F.col("buyers")).alias("avg_followup_orders"))
