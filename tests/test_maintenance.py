"""Incremental clean table and profile merge: equal to a full rebuild, and safe to repeat."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

from frames import diff, duck_rows, duckdb_for, rows_of, spark_rows
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans import jobs, maintenance, pipeline
from shoplens.plans.storage import workspace_root
from shoplens.reference_sql import reference_sql
from shoplens.sources.events import LOG_SCHEMA, read_shop_events

CUT = dt.datetime(2020, 1, 15)


def counting(df):
    """``df`` and an accumulator of the rows that have been computed of it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(passed, df.schema), seen


def fresh_folder(spark, name: str) -> str:
    return f"{workspace_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def table_files(spark, path: str) -> list[str]:
    return sorted(spark.read.parquet(path).inputFiles())


def test_incremental_clean_equals_full_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    cols, rows = spark_rows(jobs.incremental_clean_refresh(spark, data_dir))
    ref_cols, ref_rows = duck_rows(duckdb_for(data_dir), reference_sql("build_clean_events"))
    assert cols == ref_cols
    assert diff(rows_of(rows), rows_of(ref_rows)) == ""


def test_incremental_clean_rewrites_only_touched_dates_and_repeats_cleanly(spark):
    # Made-up rows: session s1 spans two dates and gets a late bad price,
    # s2 gets a late good row, s3 is untouched, s4 was broken before and
    # gets a late good row that must stay out.
    t = dt.datetime
    rows = [
        (t(2020, 1, 1, 10), "view", 1, 1, None, None, 5.0, 10, "s1", t(2020, 1, 1, 11)),
        (t(2020, 1, 2, 10), "cart", 1, 1, None, None, 5.0, 10, "s1", t(2020, 1, 2, 11)),
        (t(2020, 1, 3, 10), "view", 2, 1, None, None, 7.0, 11, "s2", t(2020, 1, 3, 11)),
        (t(2020, 1, 4, 10), "view", 3, 1, None, None, 7.0, 12, "s3", t(2020, 1, 4, 11)),
        (t(2020, 1, 4, 10), "view", 3, 1, None, None, 7.0, 12, "s3", t(2020, 1, 4, 11)),
        (t(2020, 1, 5, 10), "view", 4, 1, None, None, 0.0, 13, "s4", t(2020, 1, 5, 11)),
        (t(2020, 1, 6, 10), "view", 4, 1, None, None, 3.0, 14, None, t(2020, 1, 6, 11)),
        (t(2020, 1, 2, 12), "view", 1, 1, None, None, -1.0, 10, "s1", t(2020, 1, 20)),
        (t(2020, 1, 3, 12), "purchase", 2, 1, None, None, 7.0, 11, "s2", t(2020, 1, 20)),
        (t(2020, 1, 5, 12), "view", 4, 1, None, None, 9.0, 13, "s4", t(2020, 1, 20)),
    ]
    raw = spark.createDataFrame(
        [(*r[:6], None if r[6] is None else __import__("decimal").Decimal(str(r[6])), *r[7:]) for r in rows],
        LOG_SCHEMA,
    )
    folder = fresh_folder(spark, "clean")
    maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r1", CUT)
    before = set(table_files(spark, f"{folder}/clean_events"))
    out = maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r2")
    got = sorted((r.user_session, r.event_type, str(r.event_date)) for r in out.collect())
    assert got == [("s2", "purchase", "2020-01-03"), ("s2", "view", "2020-01-03"),
                   ("s3", "view", "2020-01-04"), ("s3", "view", "2020-01-04")]
    after = set(table_files(spark, f"{folder}/clean_events"))
    untouched = {f for f in before if "event_date=2020-01-04" in f}
    assert untouched and untouched <= after
    again = maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r3")
    assert sorted((r.user_session, r.event_type, str(r.event_date)) for r in again.collect()) == got
    assert set(table_files(spark, f"{folder}/clean_events")) == after


def test_profiles_merge_equals_fresh_build(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = read_shop_events(spark, data_dir)
    merged = {r.user_id: r for r in jobs.upsert_customer_profiles(spark, data_dir).collect()}
    fresh = {r.user_id: r for r in maintenance.customer_profiles(raw).collect()}
    early = {r.user_id: r for r in maintenance.customer_profiles(raw.filter(raw.loaded_at < CUT)).collect()}
    assert merged.keys() == fresh.keys()
    for user, row in merged.items():
        values = [row[c] for c in maintenance.PROFILE_COLUMNS]
        assert values == [fresh[user][c] for c in maintenance.PROFILE_COLUMNS]
        unchanged = user in early and [early[user][c] for c in maintenance.PROFILE_COLUMNS] == values
        assert row.updated_in_run == (1 if unchanged else 2)
    assert 1 in {r.updated_in_run for r in merged.values()} or not early


def test_repeating_a_profile_run_rewrites_nothing(spark, data_root):
    raw = read_shop_events(spark, os.path.join(data_root, "odd"))
    folder = fresh_folder(spark, "profiles")
    profiles = maintenance.customer_profiles(raw).checkpoint(eager=True)
    maintenance.upsert_profiles(spark, profiles, folder, f"{folder}/r1", 1)
    files = table_files(spark, f"{folder}/profiles")
    again = maintenance.upsert_profiles(spark, profiles, folder, f"{folder}/r2", 2)
    assert table_files(spark, f"{folder}/profiles") == files
    assert {r.updated_in_run for r in again.collect()} == {1}


def test_profiles_to_merge_are_computed_once(spark, data_root):
    raw = read_shop_events(spark, os.path.join(data_root, "odd"))
    folder = fresh_folder(spark, "profiles-once")
    profiles = maintenance.customer_profiles(raw).checkpoint()
    maintenance.upsert_profiles(spark, profiles.where("user_id % 3 > 0"), folder, f"{folder}/r1", 1)
    incoming, seen = counting(profiles)
    out = maintenance.upsert_profiles(spark, incoming, folder, f"{folder}/r2", 2)
    assert seen.value == profiles.count() == out.count()


def test_profiles_of_missing_users_and_repeated_rows(spark):
    # Made-up rows: user 1 buys in two orders, one of them with its row twice, and looks around later; the other
    # purchases name no user, and user 2 buys only once.
    t = dt.datetime
    bought = [(t(2020, 1, 1, 10), "purchase", 1, "a"), (t(2020, 1, 1, 10), "purchase", 1, "a"),
              (t(2020, 1, 3, 9), "purchase", 1, "b"), (t(2020, 1, 4, 8, 30), "view", 1, "c"),
              (t(2020, 1, 5), "purchase", None, "d"), (t(2020, 1, 6), "purchase", None, "d"), (t(2020, 1, 7), "purchase", 2, "e")]
    raw = spark.createDataFrame([(at, kind, 1, 1, None, None, decimal.Decimal(5), user, session, at)
                                 for at, kind, user, session in bought], LOG_SCHEMA)
    got = {r.user_id: tuple(r)[3:] for r in maintenance.customer_profiles(raw).collect()}
    assert got == {1: (2, 15, dt.date(2020, 1, 3), t(2020, 1, 4, 8, 30)), None: (None, None, None, None)}


def test_former_members_are_deleted_even_from_emptied_buckets(spark):
    # Made-up profiles: user 1 leaves, user 2 changes tier, user 3 arrives;
    # with one bucket per user id the bucket of user 1 is emptied.
    cols = "user_id bigint, user_segment string, weighted_score int, total_orders bigint, " \
           "total_revenue decimal(28,2), last_purchase_date date, last_event_time timestamp_ntz"
    d, t = dt.date(2020, 1, 1), dt.datetime(2020, 1, 1)
    first = spark.createDataFrame([(1, "Gold", 40, 3, None, d, t), (2, "Bronze", 20, 1, None, d, t)], cols)
    second = spark.createDataFrame([(2, "Silver", 30, 2, None, d, t), (3, "Gold", 40, 4, None, d, t)], cols)
    folder = fresh_folder(spark, "profiles-small")
    maintenance.upsert_profiles(spark, first, folder, f"{folder}/r1", 1, buckets=1000)
    out = maintenance.upsert_profiles(spark, second, folder, f"{folder}/r2", 2, buckets=1000)
    assert sorted((r.user_id, r.user_segment, r.updated_in_run) for r in out.collect()) == [
        (2, "Silver", 2), (3, "Gold", 2)]


def test_a_refresh_stopped_before_its_watermark_reruns_to_the_same_table(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    raw = read_shop_events(spark, data_dir)
    folder = fresh_folder(spark, "clean-stop")
    maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r1", CUT)
    real = maintenance.write_watermark

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(maintenance, "write_watermark", stop)
    try:
        maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r2")
    except RuntimeError:
        pass
    monkeypatch.setattr(maintenance, "write_watermark", real)
    out = maintenance.refresh_clean_table(spark, raw, folder, f"{folder}/r3")
    cols, rows = spark_rows(out)
    ref_cols, ref_rows = duck_rows(duckdb_for(data_dir), reference_sql("build_clean_events"))
    assert cols == ref_cols
    assert diff(rows_of(rows), rows_of(ref_rows)) == ""


def test_member_table_is_copied_without_another_shuffle(spark, data_root, monkeypatch):
    shuffles, write = {}, pipeline.write_partitioned

    def counted(df, path, *args, **options):
        before = df if options.get("gathered") else df.hint("rebalance", "event_date")
        shuffles[os.path.basename(path)] = before._jdf.queryExecution().executedPlan().toString().count("Exchange")
        write(df, path, *args, **options)

    monkeypatch.setattr(pipeline, "write_partitioned", counted)
    raw = read_shop_events(spark, os.path.join(data_root, "odd"))
    built = pipeline.build_tables(spark, raw, fresh_folder(spark, "member-copy"))
    assert shuffles["member_events"] == 0 < shuffles["segmented_events"]
    expected = quality.repeat_buyer_events(built.clean)
    assert built.members.count() == expected.count() == built.seg.count() > 0
    assert built.members.exceptAll(expected).count() == 0


def test_clean_events_are_read_once_for_the_tiers_and_once_for_the_members(spark, data_root, monkeypatch):
    save, reads = pipeline.save_and_reload, {}

    def counted(spark, df, path, *args, **options):
        saved = save(spark, df, path, *args, **options)
        if not path.endswith("clean_events"):
            return saved
        reads["rows"] = saved.count()
        saved, reads["seen"] = counting(saved)
        return saved

    monkeypatch.setattr(pipeline, "save_and_reload", counted)
    raw = read_shop_events(spark, os.path.join(data_root, "odd"))
    pipeline.build_tables(spark, raw, fresh_folder(spark, "clean-reads"))
    assert reads["seen"].value == 2 * reads["rows"] > 0


def test_purchases_counted_before_choose_the_same_members(spark):
    # Made-up rows: user 1 has one purchase twice, user 2 a single one, user 3 none, and one buyer is missing.
    clean = spark.createDataFrame([(1, "purchase"), (1, "purchase"), (1, "view"), (2, "purchase"), (2, "view"), (3, "view"),
                                   (None, "purchase"), (None, "purchase")], "user_id long, event_type string")
    counted = clean.groupBy("user_id").agg(F.count_if(F.col("event_type") == "purchase").alias("frequency"))
    for least in (0, 1, 2, 3):
        expected = sorted(map(tuple, quality.repeat_buyer_events(clean, least).collect()))
        assert sorted(map(tuple, quality.repeat_buyer_events(clean, least, counted).collect())) == expected
