"""Auditing and cleaning the raw event log, and the member filter.

The cleaning rule works on whole sessions: one zero or negative price marks
the session as broken and every one of its rows is dropped, so later
per-session reports never see half a session.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    PURCHASE,
    cents,
    count_where,
    event_date,
    is_type,
    money_ratio,
    money_sum,
    pct,
    price_status,
    round_ratio,
)
from shoplens.operators.selection import exact_medians
from shoplens.plans.storage import ensure_checkpoint_dir


def price_status_audit(raw: DataFrame) -> DataFrame:
    """Rows per event type and price status, with the share of the type and the price range."""
    per = raw.groupBy("event_type", price_status().alias("price_status")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    # At most (event types x 3) rows remain, so this window is small.
    type_rows = F.sum("event_count").over(Window.partitionBy("event_type"))
    return per.select(
        "event_type",
        "price_status",
        "event_count",
        pct(F.col("event_count"), type_rows).alias("type_ratio_pct"),
        "min_price",
        "max_price",
    ).orderBy("event_type", "price_status")


def invalid_sessions(raw: DataFrame) -> DataFrame:
    """Session ids of rows with a zero or negative price; an id may repeat."""
    return raw.filter(F.col("user_session").isNotNull() & (F.col("price") <= 0)).select("user_session")


def clean_events(raw: DataFrame) -> DataFrame:
    """The clean table: rows with a session whose prices are all positive or NULL.

    Drops every row of a session holding a price <= 0 and every row without a
    session; duplicates stay. Adds ``event_date``. The anti join lets adaptive
    execution broadcast the (usually few) broken sessions at run time. They
    are not made distinct first, because adaptive execution only splits a
    very long session between tasks if the join reads two plain shuffles.
    """
    cols = [c for c in raw.columns if c != "event_date"]
    kept = raw.filter(F.col("user_session").isNotNull()).join(invalid_sessions(raw), "user_session", "left_anti")
    return kept.select(*cols, event_date("event_time").alias("event_date"))


def cleaning_impact(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct sessions before and after cleaning, the number removed and its share."""
    before = raw.agg(F.count_distinct("user_session").alias("total_sessions"))
    after = clean.agg(F.count_distinct("user_session").alias("cleaned_sessions"))
    both = before.select("total_sessions", after.scalar().alias("cleaned_sessions"))
    removed = F.col("total_sessions") - F.col("cleaned_sessions")
    return both.select(
        F.col("total_sessions").cast("bigint"),
        F.col("cleaned_sessions").cast("bigint"),
        removed.cast("bigint").alias("removed_sessions"),
        pct(removed, F.col("total_sessions")).alias("removal_pct"),
    )


def price_fluctuation(clean: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products whose prices vary most relative to their lowest price.

    Only products with more than one distinct non-NULL price qualify. Ties
    are broken by product id; a NULL percentage (lowest price 0) ranks last.
    """
    per = (
        clean.filter(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("price").alias("price_count"),
        )
        .filter(F.col("price_count") > 1)
    )
    gap = (F.col("max_price") - F.col("min_price")).cast("decimal(18,2)")
    fluct = round_ratio(cents(gap), cents(F.col("min_price")), factor=100)
    return (
        per.select(
            "product_id",
            "min_price",
            "max_price",
            F.col("price_count").cast("bigint"),
            gap.alias("price_gap"),
            fluct.alias("fluctuation_pct"),
        )
        .orderBy(F.col("fluctuation_pct").desc_nulls_last(), "product_id")
        .limit(n)
    )


def daily_price_history(clean: DataFrame, product_id: int) -> DataFrame:
    """One product's prices per day, with the event types that saw each price."""
    return (
        clean.filter(F.col("product_id") == F.lit(product_id))
        .groupBy(event_date("event_time").alias("event_date"), "price")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.array_join(F.sort_array(F.collect_set("event_type")), ", ").alias("event_types"),
        )
        .orderBy("event_date", "price")
    )


def price_summary(clean: DataFrame, accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Distinct products and the mean, median, minimum and maximum price, weighted by event.

    The median is one of the prices themselves, chosen by Spark's quantile
    sketch (rank error at most 1/``accuracy`` of the rows), so it scales to any
    table size in one pass. With ``exact`` it is the price at position
    ceil(N / 2), for which the prices are counted in a pass of their own.
    """
    median = exact_medians(clean, [], "price", "median").scalar() if exact else F.col("median_price")
    return clean.agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("price").alias("_sum"),
        F.count("price").alias("_n"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select(
        F.col("unique_products").cast("bigint"),
        money_ratio(F.col("_sum"), F.col("_n")).alias("avg_price"),
        median.cast("decimal(18,2)").alias("median_price"),
        "min_price",
        "max_price",
    )


def session_coverage(events: DataFrame) -> DataFrame:
    """Distinct users, and distinct users with at least one row lacking a session id."""
    return events.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct(F.when(F.col("user_session").isNull(), F.col("user_id"))).alias("users_with_no_session"),
    ).select(F.col("total_users").cast("bigint"), F.col("users_with_no_session").cast("bigint"))


def repeat_buyers(clean: DataFrame, min_purchases: int = 2, counted: DataFrame | None = None) -> DataFrame:
    """User ids with at least ``min_purchases`` purchase rows (rows, not orders), and at least one.

    ``counted`` is a table that has each such user's purchase rows as
    ``frequency`` already; the events are not read for them again.
    """
    if counted is None:
        counted = clean.filter(is_type(PURCHASE)).groupBy("user_id").agg(F.count(F.lit(1)).alias("frequency"))
    return counted.filter(F.col("frequency") >= max(min_purchases, 1)).select("user_id")


def repeat_buyer_events(clean: DataFrame, min_purchases: int = 2, counted: DataFrame | None = None) -> DataFrame:
    """The member table: every clean event, of any type, of a repeat buyer (``counted`` as in ``repeat_buyers``).

    The list of repeat buyers is written first: the join then reads two plain
    shuffles, of which adaptive execution splits a very active account's rows
    between tasks.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    buyers = repeat_buyers(clean, min_purchases, counted).checkpoint()
    return clean.join(buyers, "user_id", "left_semi").select(*clean.columns)


def monthly_sales(members: DataFrame, accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Members' purchase rows per calendar month: volume, revenue, mean and median price.

    The median is approximate or ``exact`` as in ``price_summary``.
    """
    sales = members.filter(is_type(PURCHASE)).select(
        F.year("event_time").alias("year"), F.month("event_time").alias("month"), "price")
    if exact:
        report = monthly_sales(members, accuracy).drop("median_selling_price")
        medians = exact_medians(sales, ["year", "month"], "price", "median_selling_price")
        return report.join(medians, ["year", "month"], "left").orderBy(F.col("year").desc(), F.col("month").desc())
    return (
        sales.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("sales_volume"),
            F.sum("price").alias("_sum"),
            F.count("price").alias("_n"),
            F.percentile_approx("price", 0.5, accuracy).alias("median_selling_price"),
        )
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.col("sales_volume").cast("bigint"),
            F.col("_sum").cast("decimal(28,2)").alias("total_revenue"),
            money_ratio(F.col("_sum"), F.col("_n")).alias("avg_selling_price"),
            F.col("median_selling_price").cast("decimal(18,2)"),
        )
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def duplicate_row_audit(raw: DataFrame) -> DataFrame:
    """Per event day: rows, distinct rows over all columns, and exact repeats.

    One aggregation over all columns (NULLs compare equal) gives each distinct
    row and its multiplicity; a second, small one rolls those up per day. The
    table is shuffled once, with map-side combining of repeats.
    """
    cols = [c for c in raw.columns if c != "event_date"]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return (
        groups.groupBy(event_date("event_time").alias("event_date"))
        .agg(F.sum("_k").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            "event_date",
            F.col("total_rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        )
        .orderBy("event_date")
    )


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows more than a day late, and how far back they reach."""
    delay_s = F.timestamp_diff("SECOND", F.col("event_time"), F.col("loaded_at"))
    return (
        raw.groupBy(F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            count_where(delay_s > 86400).alias("late_rows"),
            F.min(event_date("event_time")).alias("earliest_event_date"),
            F.max(F.timestamp_diff("HOUR", F.col("event_time"), F.col("loaded_at"))).alias("max_delay_hours"),
        )
        .select(
            "load_date",
            F.col("rows_loaded").cast("bigint"),
            F.col("late_rows").cast("bigint"),
            "earliest_event_date",
            F.col("max_delay_hours").cast("bigint"),
        )
        .orderBy("load_date")
    )


def shared_session_audit(raw: DataFrame) -> DataFrame:
    """Session ids used by two or more users, with their rows and time span."""
    return (
        raw.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("user_count") >= 2)
        .select(
            "user_session",
            F.col("user_count").cast("bigint"),
            F.col("row_count").cast("bigint"),
            "first_time",
            "last_time",
        )
    )


EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
"""The event types the shop's client emits."""

RULES = ("null_session", "nonpositive_price", "null_price", "unknown_event_type", "loaded_before_event",
         "duplicate_row")
"""Data rules checked by ``validate_event_log``, in report order."""


def _row_rules() -> list[tuple[str, F.Column]]:
    return [
        ("null_session", F.col("user_session").isNull()),
        ("nonpositive_price", F.coalesce(F.col("price") <= 0, F.lit(False))),
        ("null_price", F.col("price").isNull()),
        ("unknown_event_type", ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("loaded_before_event", F.coalesce(F.col("loaded_at") < F.col("event_time"), F.lit(False))),
    ]


def rule_violations(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row breaking a rule: the row, its copies and the rules it breaks.

    Equal rows are grouped first (NULLs compare equal), so a group of ``k``
    identical rows is one record with ``row_copies = k``; it breaks
    ``duplicate_row`` with ``k - 1`` extra copies. Grouping combines map-side,
    so even a heavily repeated row costs one partial count per task.
    """
    cols = [c for c in raw.columns if c != "event_date"]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_copies"))
    flags = [F.when(cond, F.lit(name)) for name, cond in _row_rules()]
    flags.append(F.when(F.col("row_copies") > 1, F.lit("duplicate_row")))
    named = groups.withColumn("rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return named.filter(F.size("rules") > 0)


def validate_event_log(violations: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows breaking each rule and their share of all rows; always one row per rule."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    k = F.col("row_copies")
    sums = violations.agg(
        *[F.sum(F.when(F.array_contains("rules", name), k)).alias(name) for name in RULES[:-1]],
        F.sum(F.when(F.array_contains("rules", "duplicate_row"), k - 1)).alias("duplicate_row"),
    )
    pairs = F.array(*[F.struct(F.lit(i).alias("_o"), F.lit(name).alias("rule"),
                               F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violating_rows"))
                      for i, name in enumerate(RULES)])
    long = sums.select(F.explode(pairs).alias("r")).select("r._o", "r.rule", "r.violating_rows")
    return long.select(
        "rule",
        "violating_rows",
        pct(F.col("violating_rows"), total).alias("violating_pct"),
        "_o",
    ).orderBy("_o").drop("_o")


def daily_kpis(clean: DataFrame) -> DataFrame:
    """Per event day of the clean table: events, users, sessions, purchases, revenue and buyers."""
    buy = is_type(PURCHASE)
    return (
        clean.groupBy(event_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("user_session").alias("sessions"),
            count_where(buy).alias("purchases"),
            money_sum("price", buy).alias("revenue"),
            F.count_distinct(F.when(buy, F.col("user_id"))).alias("buyers"),
        )
        .select(
            "event_date",
            F.col("events").cast("bigint"),
            F.col("users").cast("bigint"),
            F.col("sessions").cast("bigint"),
            F.col("purchases").cast("bigint"),
            "revenue",
            F.col("buyers").cast("bigint"),
        )
        .orderBy("event_date")
    )


def monthly_revenue_restatements(raw: DataFrame) -> DataFrame:
    """How each month's clean sales grow and shrink from one month-start report to the next while late rows load.

    A report cleans the rows loaded before its date, so a late bad price takes
    back sales of its session that earlier reports counted. Sales are
    therefore changes: they are added in the first report that has their row
    and taken back in the first that has the bad price. Running sums over
    these few changes give every report from one read of the log.
    """
    def month_of(ts: str) -> F.Column:
        return F.year(ts) * 12 + F.month(ts) - 1

    sessions = raw.filter(F.col("user_session").isNotNull())
    sold = sessions.filter(is_type(PURCHASE)).groupBy(
        "user_session", month_of("event_time").alias("month"), (month_of("loaded_at") + 1).alias("since")
    ).agg(F.count(F.lit(1)).alias("n"), money_sum("price").alias("amount"))
    broken = sessions.filter(F.col("price") <= 0).groupBy("user_session").agg((F.min(month_of("loaded_at")) + 1).alias("until"))
    counted = sold.join(broken, "user_session", "left").filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    change = F.explode(F.array(
        F.struct(F.col("since").alias("report"), "n", "amount"),
        F.struct(F.col("until").alias("report"), (-F.col("n")).alias("n"), (-F.col("amount")).cast("decimal(28,2)").alias("amount")),
    )).alias("c")
    changes = counted.select("month", change).filter(F.col("c.report").isNotNull()).groupBy(
        "month", F.greatest(F.col("c.report"), F.col("month") + 1).alias("report")
    ).agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount"))

    last = raw.agg(F.greatest(F.max(month_of("event_time")), F.max(month_of("loaded_at"))) + 1).scalar()
    reports = raw.filter(is_type(PURCHASE)).select(month_of("event_time").alias("month")).distinct().select(
        "month", F.explode(F.sequence(F.col("month") + 1, last)).alias("report"))
    so_far = Window.partitionBy("month").orderBy("report").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("month")
    totals = reports.join(changes, ["month", "report"], "left").select(
        "month", "report", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("amount").over(whole), F.lit(0)).cast("double").alias("final"))

    def first_day(month: str) -> F.Column:
        return F.make_date(F.floor(F.col(month) / 12), F.pmod(month, F.lit(12)) + 1, F.lit(1))

    return totals.select(
        F.date_format(first_day("month"), "yyyy-MM").alias("event_month"), first_day("report").alias("report_date"),
        "purchases", "revenue",
        F.when(F.col("final") != 0, 100 * F.col("revenue").cast("double") / F.col("final")).alias("share_of_final_pct"))


def reconcile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, users, sessions, purchases and revenue of each event table, one row per table."""
    return functools.reduce(DataFrame.unionByName, [table.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"), count_where(is_type(PURCHASE)).alias("purchases"),
        money_sum("price", is_type(PURCHASE)).alias("revenue"),
    ).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()])
