"""Month-end snapshots equal the tiering run on the truncated log.

For every snapshot month the expected tiers come from the DuckDB statement
of the single tiering, run over a view of the log cut at the next month's
first day; the transitions are then counted from those snapshots in Python.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from frames import diff, duckdb_for, rows_of
from pyspark.sql import functions as F

from shoplens.operators import snapshots
from shoplens.plans import jobs
from shoplens.reference_sql import reference_sql

MONTHS = ["2019-10", "2019-11", "2019-12", "2020-01", "2020-02"]
CUTS = ["2019-11-01", "2019-12-01", "2020-01-01", "2020-02-01", "2020-03-01"]


def truncated_tiers(data_dir: str) -> dict[str, dict[int, tuple[int, str]]]:
    out = {}
    for month, cut in zip(MONTHS, CUTS):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(
            f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{data_dir}/shop_events.parquet') "
            f"WHERE event_time < TIMESTAMP '{cut} 00:00:00'"
        )
        rows = con.execute(reference_sql("user_rfm_tiers")).fetchall()
        out[month] = {r[0]: (r[7], r[9]) for r in rows}
    return out


@pytest.fixture(scope="module")
def expected(data_root):
    return {folder: truncated_tiers(os.path.join(data_root, folder)) for folder in ("odd", "sf0.001")}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_snapshot_equals_tiering_of_truncated_log(spark, data_root, expected, folder):
    got: dict[str, dict] = {m: {} for m in MONTHS}
    df = jobs.monthly_rfm_snapshots(spark, os.path.join(data_root, folder))
    assert df.columns == ["snapshot_month", "user_id", "weighted_score", "user_segment"]
    for r in df.collect():
        assert r.user_id not in got[r.snapshot_month]
        got[r.snapshot_month][r.user_id] = (r.weighted_score, r.user_segment)
    assert got == expected[folder]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_transitions_count_moves_between_snapshots(spark, data_root, expected, folder):
    snaps = expected[folder]
    want: Counter = Counter()
    for a, b in zip(MONTHS, MONTHS[1:]):
        for user in set(snaps[a]) | set(snaps[b]):
            f = snaps[a].get(user, (None, "None"))[1]
            t = snaps[b].get(user, (None, "None"))[1]
            want[(a, b, f, t)] += 1
    got = {(r.from_month, r.to_month, r.from_segment, r.to_segment): r.users
           for r in jobs.tier_transitions(spark, os.path.join(data_root, folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("members", [1, 3, 12])
def test_tiles_per_month_match_a_plain_window(spark, members):
    # Made-up metrics with many ties, fewer members than tiles, and a month with a single member.
    from shoplens.operators.segmentation import rfm_scores

    rows = [(m, u, u % 3, u % 2, u % 4) for m in (1, 2) for u in range(members if m == 1 else 1)]
    df = spark.createDataFrame(rows, "snapshot int, user_id long, recency int, frequency long, monetary long")
    got = {(r.snapshot, r.user_id): (r.r_score, r.f_score, r.m_score) for r in rfm_scores(df, by="snapshot").collect()}
    df.createOrReplaceTempView("metrics")
    tile = "ntile(5) OVER (PARTITION BY snapshot ORDER BY {}, user_id)"
    want = spark.sql(f"SELECT snapshot, user_id, {tile.format('recency DESC')}, {tile.format('frequency')}, "
                     f"{tile.format('monetary')} FROM metrics").collect()
    assert got == {(r[0], r[1]): tuple(r[2:]) for r in want}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_monthly_order_figures_equal_a_rebuild_on_each_truncated_log(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = []
    for month, cut in zip(MONTHS, CUTS, strict=True):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{data_dir}/shop_events.parquet') "
                    f"WHERE event_time < TIMESTAMP '{cut} 00:00:00'")
        # Recency counts to the last day of the month, whatever the last event.
        sql = reference_sql("segment_order_kpis").replace("(SELECT MAX(CAST(event_time AS DATE)) FROM seg)", f"DATE '{cut}' - 1")
        rows += [(month, *row) for row in con.execute(sql).fetchall()]
    df = jobs.monthly_order_kpis(spark, data_dir)
    assert df.columns == ["snapshot_month", "user_segment", "user_cnt", "aov", "aof", "avg_recency", "avg_purchase_cycle_days"]
    assert diff(rows_of([tuple(r) for r in df.collect()]), rows_of(rows)) == ""


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repurchase_rates(spark, data_root, expected, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb_for(data_dir)
    clean = reference_sql("build_clean_events")
    bought = set(con.execute(f"SELECT user_id, event_date FROM ({clean}) WHERE event_type = 'purchase'").fetchall())
    end = con.execute("SELECT CAST(MAX(event_time) AS DATE) FROM shop_events").fetchone()[0]
    rows = []
    for month, cut in zip(MONTHS, CUTS, strict=True):
        window = [dt.date.fromisoformat(cut) + dt.timedelta(days=k) for k in range(30)]
        observed = sum(day <= end for day in window)
        for tier in {t for _, t in expected[folder][month].values()}:
            users = [u for u, (_, t) in expected[folder][month].items() if t == tier]
            again = sum(any((u, day) in bought for day in window) for u in users)
            rate = math.floor(10_000 * again / len(users) + 0.5) / 100 if observed else None
            rows.append((month, tier, len(users), again, observed, rate))
    assert {r[4] for r in rows} >= {0, 30}
    got = jobs.segment_repurchase_rates(spark, data_dir)
    assert diff(rows_of([tuple(r) for r in got.collect()]), rows_of(rows)) == ""


def test_window_cut_short_by_the_end_of_the_log(spark):
    snaps = spark.createDataFrame([("2020-01", 1, 50, "Gold"), ("2020-01", 2, 50, "Gold")],
                                  "snapshot_month string, user_id long, weighted_score int, user_segment string")
    clean = spark.createDataFrame([(dt.datetime(2020, 3, 1, 23), "purchase", 1), (dt.datetime(2020, 3, 2), "purchase", 2)],
                                  "event_time timestamp_ntz, event_type string, user_id long")
    for last, observed in ((dt.date(2020, 2, 10), 10), (dt.date(2020, 6, 1), 30)):
        # February 2020 has 29 days, so the window of 30 ends on 1 March.
        assert tuple(snapshots.segment_repurchase_rates(snaps, clean, F.lit(last)).first()) == (
            "2020-01", "Gold", 2, 1, observed, 50.0)
