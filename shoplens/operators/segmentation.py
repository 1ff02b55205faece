"""RFM tiering of repeat buyers and the reports built on the tiers.

Each member gets a recency, frequency and monetary value, a quintile score
for each (5 is best), a weighted score, and a tier from the percent rank of
that score: Gold for the top 10%, Silver to 40%, Bronze for the rest. Because
the weighted score has few distinct values and ties share a rank, real tier
shares drift from the nominal 10/30/60 split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    PURCHASE,
    TIERS,
    count_where,
    is_type,
    money_pct,
    money_ratio,
    money_sum,
    pct,
    tier_order,
)
from shoplens.operators.ranking import ntile, percent_rank_small_domain
from shoplens.plans.storage import ensure_checkpoint_dir

SCORE_COLUMNS = ["r_score", "f_score", "m_score", "weighted_score", "user_segment"]
TIER_COLUMNS = ["user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                "weighted_score", "score_rank", "user_segment"]


def rfm_metrics(members: DataFrame, as_of: dt.date | None = None, min_purchases: int | None = None) -> DataFrame:
    """Per member: recency in days, frequency (purchase rows) and monetary (purchase total).

    Recency runs from the user's last event date (any type) to ``as_of``, by
    default the date of the last member event overall. The per-user table is
    written first and the anchor is taken from it, so the events are read and
    aggregated once. With ``min_purchases`` the input may be any clean event
    table: users with fewer purchase rows are dropped before the anchor is
    taken. The time of the user's last event stays as ``last_event_time``.
    """
    ensure_checkpoint_dir(members.sparkSession)
    per_user = members.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_time"),
        count_where(is_type(PURCHASE)).alias("frequency"),
        money_sum("price", is_type(PURCHASE)).alias("monetary"),
    )
    if min_purchases is not None:
        per_user = per_user.filter(F.col("frequency") >= min_purchases)
    per_user = per_user.checkpoint()
    anchor = F.lit(as_of) if as_of is not None else per_user.agg(F.to_date(F.max("last_event_time"))).scalar()
    return per_user.select(
        "user_id",
        F.datediff(anchor, F.to_date("last_event_time")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(28,2)"),
        "last_event_time",
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, weights: Sequence[int] = (2, 4, 4),
               partitions: int | None = None, by: str | None = None) -> DataFrame:
    """Adds equal-count tiles per metric and their weighted sum.

    ``r_score`` orders by recency descending, ``f_score`` and ``m_score`` by
    frequency and monetary ascending, all with ``user_id`` ascending on ties,
    so a higher tile is always better and equal users are split
    deterministically.

    Each tiling is a distributed range sort (see
    :mod:`shoplens.operators.ranking`), so no task holds an unbounded number
    of users. With ``by``, a column of few values, the tiles are computed
    within each of its groups.
    """
    uid = F.col("user_id").asc()
    orders = {
        "r_score": [F.col("recency").desc(), uid],
        "f_score": [F.col("frequency").asc(), uid],
        "m_score": [F.col("monetary").asc(), uid],
    }
    scored = metrics
    for name, o in orders.items():
        scored = ntile(scored, o, tiles, name, partitions, by)
    wr, wf, wm = weights
    weighted = F.col("r_score") * wr + F.col("f_score") * wf + F.col("m_score") * wm
    return scored.select(
        *[c for c in scored.columns if c not in ("r_score", "f_score", "m_score")],
        F.col("r_score").cast("int"),
        F.col("f_score").cast("int"),
        F.col("m_score").cast("int"),
        weighted.cast("int").alias("weighted_score"),
    )


def rfm_tiers(scores: DataFrame, cutoffs: Sequence[float] = (0.10, 0.40), by: str | None = None) -> DataFrame:
    """Adds ``score_rank`` (percent rank by weighted score, descending) and ``user_segment``.

    Ties share a rank; there is deliberately no tie-breaker. The rank comes
    from a histogram of the (at most tiles cubed) score values.
    """
    gold, silver = cutoffs
    ranked = percent_rank_small_domain(scores, "weighted_score", "score_rank", by).select(*scores.columns, "score_rank")
    seg = (
        F.when(F.col("score_rank") <= gold, TIERS[0])
        .when(F.col("score_rank") <= silver, TIERS[1])
        .otherwise(TIERS[2])
    )
    return ranked.withColumn("user_segment", seg)


def user_rfm_tiers(members: DataFrame, as_of: dt.date | None = None, tiles: int = 5,
                   weights: Sequence[int] = (2, 4, 4), cutoffs: Sequence[float] = (0.10, 0.40),
                   partitions: int | None = None) -> DataFrame:
    """One row per member: metrics, the three scores, weighted score, rank and tier."""
    scores = rfm_scores(rfm_metrics(members, as_of), tiles, weights, partitions)
    tiers = rfm_tiers(scores, cutoffs)
    return tiers.select(*TIER_COLUMNS)


def segmented_events(members: DataFrame, tiers: DataFrame) -> DataFrame:
    """The tiered table: each member event with its user's scores and tier.

    An equi-join on ``user_id``; adaptive execution splits the partition of a
    very active account instead of leaving it to one task.
    """
    scores = tiers.select("user_id", *SCORE_COLUMNS)
    return members.join(scores, "user_id", "inner").select(*members.columns, *SCORE_COLUMNS)


def rfm_metric_ranges(metrics: DataFrame) -> DataFrame:
    """Distinct values, minimum and maximum of recency, frequency and monetary."""
    long = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("Recency(Days)").alias("metric"), F.col("recency").cast("double").alias("v")),
                F.struct(F.lit("Frequency(Counts)").alias("metric"), F.col("frequency").cast("double").alias("v")),
                F.struct(F.lit("Monetary(Amount)").alias("metric"), F.col("monetary").cast("double").alias("v")),
            )
        ).alias("m")
    ).select("m.metric", "m.v")
    order = F.when(F.col("metric") == "Recency(Days)", 1).when(F.col("metric") == "Frequency(Counts)", 2).otherwise(3)
    return (
        long.groupBy("metric")
        .agg(
            F.count_distinct("v").alias("unique_values"),
            F.min("v").alias("min_val"),
            F.max("v").alias("max_val"),
        )
        .select("metric", F.col("unique_values").cast("bigint"), "min_val", "max_val")
        .orderBy(order)
    )


def segment_revenue(tiers: DataFrame) -> DataFrame:
    """Per tier: members, purchase rows, revenue, revenue share and revenue per user.

    ``tiers`` has one row per member with its purchase rows and spend, so
    the events need not be read again.
    """
    per = tiers.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("frequency").alias("total_sales_volume"),
        F.sum("monetary").alias("total_revenue"),
    )
    # At most three tier rows: the grand-total windows are tiny.
    everyone = Window.partitionBy()
    return per.select(
        "user_segment",
        F.col("user_count").cast("bigint"),
        pct(F.col("user_count"), F.sum("user_count").over(everyone)).alias("user_ratio_pct"),
        F.col("total_sales_volume").cast("bigint"),
        F.col("total_revenue").cast("decimal(28,2)"),
        money_pct(F.col("total_revenue"), F.sum("total_revenue").over(everyone)).alias("revenue_contribution_pct"),
        money_ratio(F.col("total_revenue"), F.col("user_count")).alias("arpu"),
    ).orderBy(F.col("total_revenue").desc(), tier_order())


def _month_index(ts: str = "event_time"):
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_activation(seg: DataFrame) -> DataFrame:
    """Per observed month and tier: cumulative members, that month's buyers and the rate.

    A member joins the cumulative base in the month of their first event of
    any type. One aggregation reduces the events to a row per member and
    month; new members and buyers are counted on it, and a running sum over
    the small (tier x month) table gives the base.
    """
    active = seg.groupBy("user_id", "user_segment", _month_index().alias("_m")).agg(
        F.bool_or(is_type(PURCHASE)).alias("_bought"))
    first = F.min("_m").over(Window.partitionBy("user_id"))
    months = active.withColumn("_first", first).groupBy("user_segment", "_m").agg(
        count_where(F.col("_m") == F.col("_first")).alias("_new"), count_where(F.col("_bought")).alias("active_buyers"))
    running = Window.partitionBy("user_segment").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    table = months.select("user_segment", "_m", F.sum("_new").over(running).alias("total_members"), "active_buyers")
    return table.select(
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("_m"), F.lit(12)) + 1).cast("int").alias("month"),
        "user_segment",
        F.col("total_members").cast("bigint"),
        F.col("active_buyers").cast("bigint"),
        pct(F.col("active_buyers"), F.col("total_members")).alias("active_rate_pct"),
    ).orderBy("year", "month", tier_order())


def weighted_score_distribution(tiers: DataFrame) -> DataFrame:
    """Members per weighted score, its shared rank and tier, and the cumulative share from the top."""
    per = tiers.groupBy("weighted_score").agg(
        F.count(F.lit(1)).alias("users"),
        F.max("score_rank").alias("score_rank"),
        F.max("user_segment").alias("user_segment"),
    )
    # One row per score value (at most tiles cubed), so these windows are small.
    from_top = Window.orderBy(F.col("weighted_score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        F.col("weighted_score").cast("int"),
        F.col("users").cast("bigint"),
        F.col("score_rank").cast("double"),
        "user_segment",
        pct(F.sum("users").over(from_top), F.sum("users").over(Window.partitionBy())).alias("cumulative_users_pct"),
    ).orderBy(F.col("weighted_score").desc())


def monthly_tier_revenue(seg: DataFrame) -> DataFrame:
    """Per month and tier: purchase units, revenue, buyers and the tier's share of the month's revenue."""
    per = (
        seg.filter(is_type(PURCHASE))
        .groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month"), "user_segment")
        .agg(
            F.count(F.lit(1)).alias("units"),
            money_sum("price").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "user_segment",
        F.col("units").cast("bigint"),
        F.col("revenue").cast("decimal(28,2)"),
        F.col("buyers").cast("bigint"),
        money_pct(F.col("revenue"), month_total).alias("revenue_share_pct"),
    ).orderBy("year", "month", tier_order())
