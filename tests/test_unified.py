"""The unified event table: rows of all sources, reruns, and a run that stops between two sources."""

from __future__ import annotations

import os

import pytest
from frames import duckdb_for

from shoplens.operators import orders
from shoplens.plans import jobs, unified
from shoplens.plans.storage import new_run_folder
from shoplens.streaming import jobs as stream_jobs


def test_all_sources_and_reruns(spark, data_root, monkeypatch):
    data_dir, folder = os.path.join(data_root, "odd"), new_run_folder(spark, "unified-test")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setitem(unified.SOURCES, "feed", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            unified.unified_event_log(spark, data_dir, folder)
    events = {name: rows.select(*unified.EVENT_COLUMNS) for name, rows in {
        "warehouse": spark.read.parquet(f"{data_dir}/shop_events.parquet"), "export": jobs.ingest_export_files(spark, data_dir),
        "feed": stream_jobs.stream_ingest_feed(spark, data_dir)}.items()}
    for _ in range(2):
        log = unified.unified_event_log(spark, data_dir, folder)
        assert log.columns == unified.UNIFIED_SCHEMA.fieldNames()
        assert log.where("event_date <> date(event_time)").count() == 0
        for source, rows in events.items():
            part = log.where(log.source == source).select(*unified.EVENT_COLUMNS)
            assert part.count() == rows.count() > 0
            assert part.exceptAll(rows).count() == 0
    assert log.where("source = 'export' AND loaded_at IS NOT NULL").count() == 0
    assert log.where("source = 'feed' AND loaded_at IS NULL").count() == 0


def test_groups_that_never_bought_and_all_revenue(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = jobs.linked_account_revenue(spark, data_dir).collect()
    linked = jobs.linked_accounts(spark, data_dir).collect()
    assert {r.group_id: r.accounts for r in rows} == {r.group_id: r.group_size for r in linked}
    con = duckdb_for(data_dir)
    spent = dict(con.execute(
        "SELECT user_id, SUM(price) FROM shop_events WHERE event_type = 'purchase' AND user_session NOT IN (SELECT user_session "
        "FROM shop_events WHERE price <= 0 AND user_session IS NOT NULL) GROUP BY 1").fetchall())
    for r in rows:
        assert r.gold_accounts + r.silver_accounts + r.bronze_accounts + r.untiered_accounts == r.accounts
        assert r.revenue == sum(spent.get(x.user_id) or 0 for x in linked if x.group_id == r.group_id)

    users = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5)], "user_id long, group_id long")
    tiers = spark.createDataFrame([(1, "Gold")], "user_id long, user_segment string")
    clean = spark.createDataFrame([(1, "purchase", "9"), (2, "purchase", "1"), (7, "purchase", "10"), (5, "view", "3")],
                                  "user_id long, event_type string, price string").selectExpr(
        "user_id", "event_type", "CAST(price AS DECIMAL(18,2)) AS price")
    got = {r.group_id: tuple(r)[1:] for r in orders.linked_account_revenue(users, tiers, clean).collect()}
    assert got == {1: (2, 1, 0, 0, 1, 2, 10, 1, 50.0), 5: (2, 0, 0, 0, 2, 0, 0, 0, 0.0)}
