"""Runnable jobs over the shop's event log.

Each job takes a SparkSession and the folder holding the input tables
(``shop_events.parquet`` and friends) and returns the report as a lazy
DataFrame. Jobs that build tables write them under a fresh folder inside the
shared checkpoint location and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (
    approx,
    baskets,
    behaviour,
    catalog,
    funnel,
    graph,
    models,
    orders,
    promotions,
    quality,
    reminders,
    segmentation,
    sessions,
    snapshots,
)
from shoplens.plans import maintenance, pipeline
from shoplens.plans.storage import ensure_checkpoint_dir, new_run_folder
from shoplens.sources import events, exports
from shoplens.sources.events import read_shop_events, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_events(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_events(_raw(spark, data_dir))


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeat_buyer_events(_clean(spark, data_dir))


def _tiering(spark: SparkSession, data_dir: str) -> pipeline.Tiering:
    return pipeline.tier_events(_raw(spark, data_dir))


def _seg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiering(spark, data_dir).seg


# ---------------------------------------------------------------- preparation


def price_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and positive prices per event type in the raw log."""
    return quality.price_status_audit(_raw(spark, data_dir))


def build_clean_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the clean table (partitioned by event date, failing if it exists) to ``folder`` and returns it.

    Here and in the other table builds, a fresh folder is taken if none is named.
    """
    folder = folder or new_run_folder(spark, "clean")
    return pipeline.save_and_reload(spark, quality.clean_events(_raw(spark, data_dir)), f"{folder}/clean_events",
                                    "errorifexists")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions before and after cleaning."""
    raw = _raw(spark, data_dir)
    return quality.cleaning_impact(raw, quality.clean_events(raw))


def price_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products with the widest clean price range relative to their lowest price."""
    return quality.price_fluctuation(_clean(spark, data_dir), 100)


def daily_price_history(spark: SparkSession, data_dir: str, product_id: int = 4100003) -> DataFrame:
    """Daily prices of one product and the event types that saw them."""
    return quality.daily_price_history(_clean(spark, data_dir), product_id)


def price_summary(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Distinct products and the mean, median (approximate or ``exact``) and range of clean prices."""
    return quality.price_summary(_clean(spark, data_dir), exact=exact)


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, and users with rows lacking a session id, in the raw log."""
    return quality.session_coverage(_raw(spark, data_dir))


def build_member_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the member table (partitioned by event date, replaced whole) and returns it."""
    folder = folder or new_run_folder(spark, "members")
    return pipeline.save_and_reload(spark, _members(spark, data_dir), f"{folder}/member_events", "overwrite")


def monthly_sales(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Members' monthly purchase volume, revenue, mean and median price (approximate or ``exact``)."""
    return quality.monthly_sales(_members(spark, data_dir), exact=exact)


def monthly_median_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median selling price and order value per month and tier, beside the mean."""
    return orders.monthly_median_order_values(_seg(spark, data_dir))


# ---------------------------------------------------------------- tiering


def user_rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's RFM metrics, quintile scores, weighted score, rank and tier."""
    return _tiering(spark, data_dir).tiers.select(*segmentation.TIER_COLUMNS)


def rfm_metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of recency, frequency and monetary values before scoring."""
    return segmentation.rfm_metric_ranges(segmentation.rfm_metrics(_members(spark, data_dir)))


def build_segmented_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Builds clean, member and tiered tables in order and returns the tiered one."""
    folder = folder or new_run_folder(spark, "tiering")
    return pipeline.build_tables(spark, _raw(spark, data_dir), folder).seg


def rebuild_shop_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuilds the clean, member and tiered tables in ``folder``, replacing earlier ones, and reconciles them with the log."""
    raw = _raw(spark, data_dir)
    built = pipeline.build_tables(spark, raw, folder or new_run_folder(spark, "shop-tables"))
    return quality.reconcile({"raw": raw, "clean": built.clean, "members": built.members, "tiered": built.seg})


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, purchase volume, revenue, revenue share and revenue per user of each tier."""
    return segmentation.segment_revenue(_tiering(spark, data_dir).tiers)


def monthly_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative members, monthly buyers and activation rate per tier."""
    return segmentation.monthly_activation(_seg(spark, data_dir))


def weighted_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per weighted score with the shared rank and tier."""
    return segmentation.weighted_score_distribution(_tiering(spark, data_dir).tiers)


def monthly_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchase revenue, units and buyers per tier, with revenue shares."""
    return segmentation.monthly_tier_revenue(_seg(spark, data_dir))


# ---------------------------------------------------------------- audits


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct rows and exact repeats per event day."""
    return quality.duplicate_row_audit(_raw(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per day, how many were over a day late, and how far back they reach."""
    return quality.late_arrival_audit(_raw(spark, data_dir))


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as reported at every later month start, while late rows load."""
    return quality.monthly_revenue_restatements(_raw(spark, data_dir))


def shared_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids used by more than one user."""
    return quality.shared_session_audit(_raw(spark, data_dir))


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts rows breaking each data rule and writes the breaking rows to a quarantine table."""
    raw = _raw(spark, data_dir)
    folder = new_run_folder(spark, "validation")
    violations = quality.rule_violations(raw)
    violations.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    saved = spark.read.schema(violations.schema).parquet(f"{folder}/quarantine")
    return quality.validate_event_log(saved, raw)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users, sessions, purchases, revenue and buyers after cleaning."""
    return quality.daily_kpis(_clean(spark, data_dir))


def sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt per user from a 30-minute inactivity gap, ignoring the supplied ids."""
    return sessions.sessions_by_inactivity(_raw(spark, data_dir), 1800)


# ---------------------------------------------------------------- funnels and orders


def session_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, cart and purchase flags per tier and session."""
    return funnel.session_funnel_flags(_seg(spark, data_dir))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel step counts and rates per tier."""
    return funnel.segment_funnel(funnel.session_funnel_flags(_seg(spark, data_dir)))


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel step rates per tier."""
    return funnel.monthly_funnel(_seg(spark, data_dir))


def weekday_conversion(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Session conversion by weekday of session start for one tier."""
    return funnel.weekday_conversion(_seg(spark, data_dir), segment)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carting sessions that never bought, per tier and week."""
    return funnel.cart_abandonment(_seg(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session funnel per top-level category of the clean table."""
    return funnel.category_funnel(_clean(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases, viewers and buyers per product."""
    return funnel.product_conversion(_clean(spark, data_dir))


def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders rebuilt from tiered purchase rows."""
    return orders.session_orders(_seg(spark, data_dir))


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, active days and purchase dates per member."""
    return orders.customer_order_metrics(orders.session_orders(_seg(spark, data_dir)))


def _last_date(tiering: pipeline.Tiering) -> F.Column:
    """The date of the last member event, from the per-user table, so that the events are read once."""
    return tiering.tiers.agg(F.to_date(F.max("last_event_time"))).scalar()


def _order_kpis(tiering: pipeline.Tiering, as_of: dt.date | None) -> DataFrame:
    date = F.lit(as_of) if as_of else _last_date(tiering)
    return orders.segment_order_kpis(orders.customer_order_metrics(orders.session_orders(tiering.seg)), date)


def segment_order_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Average order value, orders per user, recency and purchase cycle per tier.

    Recency counts up to ``as_of``, by default the date of the last member event.
    """
    return _order_kpis(_tiering(spark, data_dir), as_of)


def segment_profile(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One profile row per tier with shares, order economics and gaps to Gold; ``as_of`` as in ``segment_order_kpis``."""
    tiering = _tiering(spark, data_dir)
    return orders.segment_profile(segmentation.segment_revenue(tiering.tiers), _order_kpis(tiering, as_of))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive purchase days per tier."""
    return orders.repeat_purchase_gaps(orders.session_orders(_seg(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyer retention by first-purchase cohort."""
    return orders.cohort_retention(_clean(spark, data_dir))


def first_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from each buyer's first event to their first purchase."""
    return orders.first_purchase_latency(_clean(spark, data_dir))


# ---------------------------------------------------------------- promotions


MIN_DISCOUNT = 0.30
"""How far below its baseline a product's weekly price makes it a loss leader."""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.basket_lines(_seg(spark, data_dir))


def _saved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines written once, for reports that go over them several times."""
    return _lines(spark, data_dir).checkpoint()


def weekly_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean purchase price per product and its baseline."""
    return promotions.weekly_product_price(promotions.product_weeks(_lines(spark, data_dir)))


def loss_leaders(spark: SparkSession, data_dir: str, min_discount: float = MIN_DISCOUNT) -> DataFrame:
    """Product-weeks sold at least ``min_discount`` below the product's baseline."""
    return promotions.loss_leaders(promotions.product_weeks(_lines(spark, data_dir)), min_discount)


def session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per purchasing session."""
    return promotions.session_baskets(_lines(spark, data_dir))


def loss_leader_baskets(spark: SparkSession, data_dir: str, min_discount: float = MIN_DISCOUNT) -> DataFrame:
    """Baskets per tier flagged by whether they hold a loss leader of their week."""
    lines = _saved_lines(spark, data_dir)
    leaders = promotions.loss_leaders(promotions.product_weeks(lines), min_discount)
    return promotions.loss_leader_baskets(promotions.session_baskets(lines), leaders, lines)


def weekly_promo_performance(spark: SparkSession, data_dir: str, min_discount: float = MIN_DISCOUNT) -> DataFrame:
    """Weekly loss-leader basket report."""
    return promotions.weekly_promo_performance(loss_leader_baskets(spark, data_dir, min_discount))


def segment_basket_lift(spark: SparkSession, data_dir: str, min_discount: float = MIN_DISCOUNT) -> DataFrame:
    """Basket lift and cherry-picking per tier over all weeks."""
    return promotions.segment_basket_lift(loss_leader_baskets(spark, data_dir, min_discount))


def discount_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lift and cherry-picking per tier for loss leaders at 20% and at 30% off."""
    lines = _saved_lines(spark, data_dir)
    return promotions.discount_threshold_comparison(lines, promotions.product_weeks(lines).checkpoint())


def discount_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by discount depth of their product-week, with cumulative share."""
    return promotions.discount_depth_distribution(promotions.product_weeks(_lines(spark, data_dir)))


def promo_sales_uplift(spark: SparkSession, data_dir: str, min_discount: float = MIN_DISCOUNT) -> DataFrame:
    """Units and revenue of each loss leader's week against the product's ordinary weeks."""
    return promotions.promo_sales_uplift(promotions.product_weeks(_lines(spark, data_dir)).checkpoint(), min_discount)


def promo_pair_lift(spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS) -> DataFrame:
    """Lift of frequent product pairs inside loss-leader baskets against all baskets."""
    lines = _saved_lines(spark, data_dir)
    leaders = promotions.loss_leaders(promotions.product_weeks(lines), MIN_DISCOUNT)
    return baskets.promo_pair_lift(promotions.session_baskets(lines), leaders, min_baskets)


def promo_buyer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers returning within 30 days of a loss-leader basket and of a normal one, per tier."""
    tiering = _tiering(spark, data_dir)
    lines = promotions.basket_lines(tiering.seg).checkpoint()
    leaders = promotions.loss_leaders(promotions.product_weeks(lines), MIN_DISCOUNT)
    flagged = promotions.loss_leader_baskets(promotions.session_baskets(lines), leaders, lines)
    return promotions.promo_buyer_returns(orders.session_orders(tiering.seg).checkpoint(), flagged, _last_date(tiering))


# ---------------------------------------------------------------- messages to members


def crm_reminder_list(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """What each member of one tier left in the cart, its price then and now, and when to send the reminder."""
    tiering = _tiering(spark, data_dir)
    return reminders.crm_reminder_list(reminders.daily_activity(tiering.clean).checkpoint(), tiering.tiers, segment)


def flash_deal_audience(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Members of one tier who showed interest in a product now on deal but never bought it."""
    tiering = _tiering(spark, data_dir)
    weeks = promotions.product_weeks(promotions.basket_lines(tiering.seg)).checkpoint()
    return reminders.flash_deal_audience(reminders.daily_activity(tiering.clean), tiering.tiers,
                                         promotions.loss_leaders(weeks, MIN_DISCOUNT), segment)


# ---------------------------------------------------------------- timing of one tier


def session_durations(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Start, end, minutes and events of each session of one tier."""
    return behaviour.session_durations(_seg(spark, data_dir), segment)


def purchases_by_weekday(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Share of one tier's purchases per weekday."""
    return behaviour.purchases_by_weekday(_seg(spark, data_dir), segment)


def purchases_by_hour(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """One tier's weekday purchases by hour."""
    return behaviour.purchases_by_hour(_seg(spark, data_dir), segment)


def view_sessions_per_purchase(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Mean view sessions per bought product for one tier."""
    return behaviour.view_sessions_per_purchase(_seg(spark, data_dir), segment)


def session_cart_latency(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Session first-cart to first-purchase gap distribution for one tier."""
    return behaviour.session_cart_latency(_seg(spark, data_dir), segment)


def browsing_by_hour(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """One tier's weekday views and carts by hour."""
    return behaviour.browsing_by_hour(_seg(spark, data_dir), segment)


def item_cart_latency(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Item first-cart to first-purchase gap distribution for one tier."""
    return behaviour.item_cart_latency(_seg(spark, data_dir), segment)


def item_cart_latency_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item cart-to-purchase gap distribution over all members."""
    return behaviour.item_cart_latency(_seg(spark, data_dir), None)


def daypart_shares(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Share of one tier's weekday events inside the message send windows."""
    return behaviour.daypart_shares(_seg(spark, data_dir), segment)


def views_before_first_purchase(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """Mean view sessions before the first purchase of a product, for one tier."""
    return behaviour.views_before_first_purchase(_seg(spark, data_dir), segment)


def next_day_conversion(spark: SparkSession, data_dir: str, segment: str | None = "Silver") -> DataFrame:
    """How often one tier's members who browsed without buying buy the next day, per browsing hour."""
    tiering = _tiering(spark, data_dir)
    return behaviour.next_day_conversion(tiering.seg, _last_date(tiering), segment)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per tier by weekday and hour."""
    return behaviour.weekday_hour_heatmap(_seg(spark, data_dir))


# ---------------------------------------------------------------- catalog and sketches


def top_products_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten top-revenue products per tier."""
    return catalog.top_products_by_tier(_seg(spark, data_dir), 10)


def brand_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue, units and buyers per normalised brand and tier."""
    return catalog.brand_revenue_by_tier(_seg(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and event type."""
    return approx.approx_daily_active_users(_raw(spark, data_dir))


def approx_product_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate purchase price quartiles per product."""
    return approx.approx_product_price_quantiles(_clean(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of session events and durations per tier."""
    return approx.approx_session_length_quantiles(_seg(spark, data_dir))


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most viewed products."""
    return approx.approx_top_viewed_products(_raw(spark, data_dir), 20)


# ---------------------------------------------------------------- logs in local time


def import_local_time_log(spark: SparkSession, data_dir: str, tz: str = "Pacific/Fiji") -> DataFrame:
    """Reads the event times as the shop's local clock and converts them to UTC, marking clock changes."""
    return events.import_local_time_log(_raw(spark, data_dir), tz)


# ---------------------------------------------------------------- CSV exports


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_export_lines(spark, table_path(data_dir, "export_lines"))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the export lines into typed events, quarantining invalid lines, and returns the event table."""
    folder = new_run_folder(spark, "exports")
    return exports.ingest_export_files(spark, _export_lines(spark, data_dir), f"{folder}/events", f"{folder}/quarantine")


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, blank, valid, invalid and re-exported lines per export file."""
    return exports.export_file_audit(_export_lines(spark, data_dir))


# ---------------------------------------------------------------- month-end snapshots

SNAPSHOT_FIRST, SNAPSHOT_LAST = "2019-10", "2020-02"
"""Default snapshot months: the months the event log covers."""


def _snapshot_months(first: str, last: str) -> list[str]:
    return snapshots.month_range(first, last)


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST,
                          last: str = SNAPSHOT_LAST) -> DataFrame:
    """Member tiers recomputed as of each month end, from the rows dated before it."""
    ensure_checkpoint_dir(spark)
    return snapshots.monthly_rfm_snapshots(_raw(spark, data_dir), _snapshot_months(first, last))


def tier_transitions(spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST,
                     last: str = SNAPSHOT_LAST) -> DataFrame:
    """Members moving between tiers from one month-end snapshot to the next, new and lapsed included."""
    months = _snapshot_months(first, last)
    snaps = monthly_rfm_snapshots(spark, data_dir, first, last)
    # Written once so the transition step reads each snapshot instead of rescoring it.
    folder = new_run_folder(spark, "snapshots")
    snaps.write.mode("overwrite").partitionBy("snapshot_month").parquet(f"{folder}/snapshots")
    written = spark.read.schema(snaps.schema).parquet(f"{folder}/snapshots")
    return snapshots.tier_transitions(written, months)


def monthly_order_kpis(spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST,
                       last: str = SNAPSHOT_LAST) -> DataFrame:
    """Order value, order frequency, recency and purchase cycle per tier as of each month end."""
    snaps = monthly_rfm_snapshots(spark, data_dir, first, last)
    return snapshots.monthly_order_kpis(_raw(spark, data_dir), snaps, _snapshot_months(first, last))


def segment_repurchase_rates(spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST,
                             last: str = SNAPSHOT_LAST) -> DataFrame:
    """Share of each month-end tier's members who buy again within 30 days."""
    last_date = _raw(spark, data_dir).agg(F.max(F.to_date("event_time"))).scalar()
    return snapshots.segment_repurchase_rates(
        monthly_rfm_snapshots(spark, data_dir, first, last), _clean(spark, data_dir), last_date)


# ---------------------------------------------------------------- baskets and graphs


def _basket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return baskets.baskets(_clean(spark, data_dir)).checkpoint(eager=True)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS) -> DataFrame:
    """Every product set bought together in at least ``min_baskets`` baskets, of any size."""
    return baskets.frequent_itemsets(_basket_table(spark, data_dir), min_baskets)


def frequent_product_pairs(spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS) -> DataFrame:
    """Product pairs in at least ``min_baskets`` baskets with support, confidence and lift."""
    ensure_checkpoint_dir(spark)
    return baskets.frequent_pairs(baskets.basket_items(_clean(spark, data_dir)).checkpoint(eager=True), min_baskets)


def co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into clusters linked by being bought in the same basket."""
    items = baskets.basket_items(_clean(spark, data_dir))
    edges = graph.group_star_edges(items, "user_session", "product_id")
    return graph.connected_components(items.select("product_id"), edges, "product_id")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked through shared session ids, with the smallest account of each group as its id."""
    pairs = _raw(spark, data_dir).filter(F.col("user_session").isNotNull()).select("user_session", "user_id")
    edges = graph.group_star_edges(pairs, "user_session", "user_id")
    linked = edges.select(F.col("src").alias("user_id")).unionByName(edges.select(F.col("dst").alias("user_id")))
    groups = graph.connected_components(linked, edges, "user_id")
    return groups.filter(F.col("component_size") >= 2).select(
        "user_id", F.col("component_id").alias("group_id"), F.col("component_size").alias("group_size")
    )


def linked_account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and tier mix of each group of linked accounts."""
    tiering = _tiering(spark, data_dir)
    return orders.linked_account_revenue(linked_accounts(spark, data_dir), tiering.tiers, tiering.clean)


# ---------------------------------------------------------------- incremental tables

FIRST_LOAD_BEFORE = dt.datetime(2020, 1, 15)
"""The load cutoff of the first run in the two-run jobs below."""


def incremental_clean_refresh(spark: SparkSession, data_dir: str,
                              first_load_before: dt.datetime = FIRST_LOAD_BEFORE) -> DataFrame:
    """Builds the clean table from the early loads, then refreshes it with the later ones."""
    folder = new_run_folder(spark, "clean-refresh")
    raw = _raw(spark, data_dir)
    maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/run-1", first_load_before)
    return maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/run-2")


def upsert_customer_profiles(spark: SparkSession, data_dir: str,
                             first_load_before: dt.datetime = FIRST_LOAD_BEFORE) -> DataFrame:
    """Merges profiles of the early loads, then of all loads, into one profile table."""
    folder = new_run_folder(spark, "profiles")
    raw = _raw(spark, data_dir)
    early = raw.filter(F.col("loaded_at") < F.lit(first_load_before))
    maintenance.upsert_profiles(spark, maintenance.customer_profiles(early), folder, f"{folder}/run-1", 1)
    return maintenance.upsert_profiles(spark, maintenance.customer_profiles(raw), folder, f"{folder}/run-2", 2)


# ---------------------------------------------------------------- learned models


def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Members clustered by k-means on recency, frequency and spend, beside their rule-based tier."""
    tiering = _tiering(spark, data_dir)
    return models.rfm_kmeans_segments(tiering.tiers.select("user_id", "recency", "frequency", "monetary"),
                                      tiering.tiers, k)


def purchase_propensity_model(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Sessions without a purchase in their first minutes, scored for buying later by what they did in them."""
    scored, _ = models.purchase_propensity(_clean(spark, data_dir), minutes)
    return scored


def repurchase_risk_model(spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST,
                          last: str = "2020-01") -> DataFrame:
    """Members of the last snapshot scored for buying again within 30 days, by a model of earlier months."""
    ensure_checkpoint_dir(spark)
    raw = _raw(spark, data_dir)
    scored, _ = models.repurchase_risk(raw, quality.clean_events(raw), _snapshot_months(first, last))
    return scored


def product_recommendations(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top products per user from implicit-feedback matrix factorisation."""
    ensure_checkpoint_dir(spark)
    return models.product_recommendations(_clean(spark, data_dir), top_n)


def kmeans_cluster_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per k-means cluster: members, mean recency, frequency and spend, and the share of each tier."""
    return models.kmeans_cluster_profile(rfm_kmeans_segments(spark, data_dir, k))
