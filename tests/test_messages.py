"""Reminders and deal audiences over a few invented events whose outcome can be read off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import reminders

SCHEMA = "event_time timestamp_ntz, event_type string, product_id long, price decimal(18,2), user_id long"


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 6, hour, minute, second)


def event(time: dt.datetime, kind: str, product: int, price: str | None = "2.00", user: int = 1) -> tuple:
    return time, kind, product, None if price is None else Decimal(price), user


@pytest.fixture(scope="module")
def activity(spark):
    rows = [
        # 1: removed and carted again, so open; 2: removed at the time of the cart; 3: bought by a clock two minutes slow.
        event(at(9), "cart", 1), event(at(10), "remove_from_cart", 1), event(at(11), "cart", 1, "1.50"),
        event(at(11), "cart", 1, "1.20"), event(at(11), "cart", 1, None),
        event(at(9), "cart", 2), event(at(9), "remove_from_cart", 2),
        event(at(9, 2), "cart", 3), event(at(9), "purchase", 3),
        # 4: bought just too early to belong to this cart; 5: another user's price comes later, a missing one later still.
        event(at(9, 2, 1), "cart", 4, None), event(at(9), "purchase", 4), event(at(10), "cart", 5, "7.00"),
        event(at(12), "view", 5, "6.00", 2), event(at(12), "view", 5, "5.50", 2), event(at(13), "view", 5, None, 2),
        # Hours 9 and 15 hold two purchases each.
        event(at(15), "purchase", 9), event(at(15, 30), "purchase", 9), event(at(20), "purchase", 9),
    ]
    rows.append(rows[0])
    return reminders.daily_activity(spark.createDataFrame(rows, SCHEMA).withColumn("brand", F.lit("x"))).checkpoint()


@pytest.fixture(scope="module")
def tiers(spark):
    return spark.createDataFrame([(1, "Silver"), (2, "Gold")], "user_id long, user_segment string")


def test_reminders(activity, tiers):
    got = {r.product_id: r for r in reminders.crm_reminder_list(activity, tiers).collect()}
    assert set(got) == {1, 4, 5}
    assert tuple(got[1])[2:] == (at(11), Decimal("1.20"), Decimal("1.20"), 9)
    assert (got[4].cart_price, got[4].latest_price) == (None, Decimal("2.00"))
    assert (got[5].cart_price, got[5].latest_price) == (Decimal("7.00"), Decimal("5.50"))
    assert reminders.crm_reminder_list(activity, tiers, "Bronze").count() == 0


def test_deal_audience(spark, activity, tiers):
    leaders = spark.createDataFrame(
        [(5, dt.date(2020, 1, 6), 0.4, 5.5), (3, dt.date(2020, 1, 6), 0.3, 1.0), (1, dt.date(2019, 12, 30), 0.5, 1.0)],
        "product_id long, week_start_date date, discount_depth double, weekly_avg_price double")
    got = reminders.flash_deal_audience(activity, tiers, leaders, None).collect()
    assert sorted((r.product_id, r.user_id, r.last_interest_at, r.carted) for r in got) == [(5, 1, at(10), True), (5, 2, at(13), False)]
    assert reminders.flash_deal_audience(activity, tiers, leaders.where("false")).count() == 0
