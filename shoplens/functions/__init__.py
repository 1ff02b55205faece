"""Reusable Column expressions: exact rounded ratios, week labels, buckets and keys."""

from shoplens.functions.expressions import (
    CART,
    DAY_NAMES,
    PURCHASE,
    TIERS,
    VIEW,
    brand_key,
    cents,
    count_where,
    day_name,
    event_date,
    is_type,
    is_weekday,
    ladder,
    ladder_order,
    money_pct,
    money_ratio,
    money_sum,
    pct,
    price_status,
    round_half_up,
    round_ratio,
    sum_where,
    tier_order,
    top_category,
    week_display,
    week_start,
)

__all__ = [
    "CART",
    "DAY_NAMES",
    "PURCHASE",
    "TIERS",
    "VIEW",
    "brand_key",
    "cents",
    "count_where",
    "day_name",
    "event_date",
    "is_type",
    "is_weekday",
    "ladder",
    "ladder_order",
    "money_pct",
    "money_ratio",
    "money_sum",
    "pct",
    "price_status",
    "round_half_up",
    "round_ratio",
    "sum_where",
    "tier_order",
    "top_category",
    "week_display",
    "week_start",
]
