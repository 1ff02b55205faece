"""Month-end RFM snapshots and the tier moves between them.

A snapshot as of month M repeats the whole tiering chain (cleaning, member
filter, scoring) on the rows whose ``event_time`` falls before the first day
of month M+1. Rerunning the chain once per month would scan the log once per
month; instead the log is read once and reduced to one row per session, user
and event month, which is all the chain needs:

* a session is dropped from snapshot M when it holds a price <= 0 dated in
  or before M, so each session carries the month of its first such row;
* a user's recency, frequency and spend as of M are the latest event date
  and the purchase count and total over the session-months kept in M.

Each reduced row then fans out to the (few) snapshots it belongs to, and the
per-user table of every snapshot is scored with the same ranking code as the
single tiering, so large member counts stay distributed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import PURCHASE, count_where, is_type, money_sum, pct
from shoplens.operators.orders import customer_order_metrics, segment_order_kpis
from shoplens.operators.segmentation import rfm_scores, rfm_tiers

SNAPSHOT_COLUMNS = ["snapshot_month", "user_id", "weighted_score", "user_segment"]


def month_index(ts: str | F.Column = "event_time") -> F.Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    return F.year(ts) * 12 + F.month(ts) - 1


def parse_month(month: str) -> int:
    """``'yyyy-MM'`` -> month index."""
    year, mon = month.split("-")
    return int(year) * 12 + int(mon) - 1


def month_label(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every ``'yyyy-MM'`` label from ``first`` to ``last`` inclusive."""
    return [month_label(i) for i in range(parse_month(first), parse_month(last) + 1)]


def _sessions_until(raw: DataFrame, last_month: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a session up to ``last_month``, and the month of each broken session's first price <= 0."""
    after = last_month + 1
    rows = raw.filter(F.col("user_session").isNotNull() & (F.col("event_time") < F.lit(dt.date(after // 12, after % 12 + 1, 1))))
    return rows, rows.filter(F.col("price") <= 0).groupBy("user_session").agg(F.min(month_index()).alias("bad_month"))


def session_months(raw: DataFrame, last_month: int) -> DataFrame:
    """One row per session, user and event month up to ``last_month`` with the session's first bad month.

    ``bad_month`` is the month of the session's earliest row with a price
    <= 0 (NULL when there is none). Those rows are few and their scan
    pushes the price bound to Parquet, so adaptive execution can broadcast
    the small per-session result into the join.
    """
    rows, bad = _sessions_until(raw, last_month)
    reduced = rows.groupBy("user_session", "user_id", month_index().alias("month")).agg(
        F.max(F.to_date("event_time")).alias("last_date"),
        count_where(is_type(PURCHASE)).alias("purchases"),
        money_sum("price", is_type(PURCHASE)).alias("spend"),
    )
    return reduced.join(bad, "user_session", "left")


def in_snapshots(reduced: DataFrame, months: Sequence[int]) -> DataFrame:
    """One copy of each row, which has ``month`` and ``bad_month``, for every snapshot that it belongs to.

    A row belongs to snapshot M when ``month <= M`` and its session has no bad
    price up to M (``bad_month`` NULL or after M).
    """
    first, last = min(months), max(months)
    upper = F.least(F.lit(last), F.coalesce(F.col("bad_month") - 1, F.lit(last)))
    lower = F.greatest(F.col("month"), F.lit(first))
    copies = reduced.filter(lower <= upper).select(F.explode(F.sequence(lower, upper)).alias("snapshot"), "*")
    return copies.filter(F.col("snapshot").isin(list(months)))


def snapshot_metrics(reduced: DataFrame, months: Sequence[int], min_purchases: int = 2) -> DataFrame:
    """Per snapshot month and member: the RFM metrics over the rows of that snapshot.

    Recency is anchored, per snapshot, on the latest event date of its members.
    """
    per_user = (
        in_snapshots(reduced, months).groupBy("snapshot", "user_id")
        .agg(
            F.max("last_date").alias("_last"),
            F.sum("purchases").alias("frequency"),
            F.sum("spend").alias("monetary"),
        )
        .filter(F.col("frequency") >= min_purchases)
    )
    # One anchor row per snapshot month: a bounded broadcast, where a window
    # over the snapshot would put all of a month's members in one task.
    anchors = per_user.groupBy("snapshot").agg(F.max("_last").alias("_anchor"))
    return per_user.join(F.broadcast(anchors), "snapshot").select(
        "snapshot",
        "user_id",
        F.datediff(F.col("_anchor"), F.col("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(28,2)"),
    )


def monthly_rfm_snapshots(raw: DataFrame, months: Sequence[str], tiles: int = 5,
                          weights: Sequence[int] = (2, 4, 4), cutoffs: Sequence[float] = (0.10, 0.40),
                          min_purchases: int = 2) -> DataFrame:
    """Member tiers as of the end of each month in ``months`` (``'yyyy-MM'`` labels).

    The reduced per-snapshot metrics are checkpointed once and all snapshots
    are scored together, each within its own month.
    """
    index = [parse_month(m) for m in months]
    metrics = snapshot_metrics(session_months(raw, max(index)), index, min_purchases).checkpoint(eager=True)
    label = F.create_map(*[x for m in index for x in (F.lit(m), F.lit(month_label(m)))])
    tiers = rfm_tiers(rfm_scores(metrics, tiles, weights, by="snapshot"), cutoffs, by="snapshot")
    return tiers.select(label[F.col("snapshot")].alias("snapshot_month"), "user_id", "weighted_score", "user_segment")


def monthly_order_kpis(raw: DataFrame, snapshots: DataFrame, months: Sequence[str]) -> DataFrame:
    """``segment_order_kpis`` as of each month end, with the tiers of that month's snapshot.

    Figures are cumulative from the start of the log, and recency counts to
    the last day of the month. The log is read once: purchases are reduced to
    orders, and each order goes to the snapshots that it belongs to. A session
    that gets a bad price later only counts in the snapshots before.
    """
    index = [parse_month(m) for m in months]
    rows, bad = _sessions_until(raw, max(index))
    sold = rows.filter(is_type(PURCHASE)).groupBy(
        "user_session", "user_id", F.to_date("event_time").alias("order_date")).agg(money_sum("price").alias("order_amount"))
    dated = sold.withColumn("month", month_index("order_date")).join(bad, "user_session", "left")
    month = F.date_format(F.make_date(F.floor(F.col("snapshot") / 12), F.pmod("snapshot", F.lit(12)) + 1, F.lit(1)), "yyyy-MM")
    orders = in_snapshots(dated, index).withColumn("snapshot_month", month).join(
        snapshots.select("snapshot_month", "user_id", "user_segment"), ["snapshot_month", "user_id"])
    metrics = customer_order_metrics(orders, ["snapshot_month"])
    return segment_order_kpis(metrics, F.last_day(F.to_date("snapshot_month", "yyyy-MM")), ["snapshot_month"])


REPURCHASE_DAYS = 30


def segment_repurchase_rates(snapshots: DataFrame, clean: DataFrame, last_date: F.Column) -> DataFrame:
    """Per month-end snapshot and tier: members, and those who bought within the next REPURCHASE_DAYS days.

    ``last_date`` is the last day that the log covers. ``observed_days`` tells
    how much of a window it covers; without any the rate is NULL.
    """
    day, first = F.to_date("event_time"), F.trunc("day", "month")
    days = clean.filter(is_type(PURCHASE)).select("user_id", day.alias("day")).distinct()
    # A window starts on the first of a month and can reach into the month after.
    starts = days.select("user_id", "day", F.explode(F.array(first, F.add_months(first, -1))).alias("start"))
    bought = starts.filter(F.datediff("day", "start") < REPURCHASE_DAYS).select(
        "user_id", F.date_format(F.add_months("start", -1), "yyyy-MM").alias("snapshot_month")).distinct()
    members = snapshots.join(bought.withColumn("again", F.lit(1)), ["snapshot_month", "user_id"], "left")
    start = F.add_months(F.to_date("snapshot_month", "yyyy-MM"), 1)
    observed = F.greatest(F.lit(0), F.least(F.lit(REPURCHASE_DAYS), F.datediff(last_date, start) + 1))
    return members.groupBy("snapshot_month", "user_segment").agg(
        F.count(F.lit(1)).alias("members"), F.count("again").alias("repurchasers")
    ).withColumn("observed_days", observed.cast("int")).withColumn(
        "repurchase_rate_pct", F.when(F.col("observed_days") > 0, pct("repurchasers", "members")))


def tier_transitions(snapshots: DataFrame, months: Sequence[str]) -> DataFrame:
    """Users moving between tiers from each snapshot month to the next.

    A user absent from one side of a pair shows as ``'None'`` there, so new
    and lapsed members are counted too. Every snapshot row is sent to the
    pair it starts and the pair it ends, and one aggregation on user and
    pair lines the two sides up: one shuffle instead of a join per pair.
    """
    order = {m: i for i, m in enumerate(months)}
    pos = F.coalesce(*[F.when(F.col("snapshot_month") == m, F.lit(i)) for m, i in order.items()])
    rows = snapshots.select("user_id", "user_segment", pos.alias("_i")).filter(F.col("_i").isNotNull())
    last = len(months) - 1
    sides = rows.filter(F.col("_i") < last).select(
        "user_id", F.col("_i").alias("_pair"), F.col("user_segment").alias("_f"), F.lit(None).cast("string").alias("_t")
    ).unionByName(
        rows.filter(F.col("_i") > 0).select(
            "user_id", (F.col("_i") - 1).alias("_pair"), F.lit(None).cast("string").alias("_f"),
            F.col("user_segment").alias("_t"),
        )
    )
    per_user = sides.groupBy("user_id", "_pair").agg(F.max("_f").alias("_f"), F.max("_t").alias("_t"))
    label = F.create_map(*[x for i, m in enumerate(months) for x in (F.lit(i), F.lit(m))])
    return per_user.groupBy("_pair", "_f", "_t").agg(F.count(F.lit(1)).alias("users")).select(
        label[F.col("_pair")].alias("from_month"),
        label[F.col("_pair") + 1].alias("to_month"),
        F.coalesce("_f", F.lit("None")).alias("from_segment"),
        F.coalesce("_t", F.lit("None")).alias("to_segment"),
        F.col("users").cast("bigint"),
    )
