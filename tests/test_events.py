"""Local event times around clock changes, and joins that must not leave a busy key to one task."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.sources import events


def plain(local: dt.datetime, zone: ZoneInfo) -> tuple[dt.datetime, str]:
    def utc(fold: int) -> dt.datetime:
        return local.replace(tzinfo=zone, fold=fold).astimezone(dt.UTC).replace(tzinfo=None)

    shown = utc(0).replace(tzinfo=dt.UTC).astimezone(zone).replace(tzinfo=None)
    return utc(0), "skipped" if shown != local else "normal" if utc(0) == utc(1) else "repeated"


@pytest.mark.parametrize("tz", ["Pacific/Fiji", "Europe/Berlin", "America/St_Johns", "Australia/Lord_Howe", "UTC"])
def test_local_times_of_two_years(spark, tmp_path, tz):
    # Every quarter of an hour passes all changes of the clock, forward and back.
    start = dt.datetime(2019, 1, 1)
    times = [start + dt.timedelta(minutes=15 * k) for k in range(2 * 365 * 96)]
    log = spark.createDataFrame([(t,) for t in [*times, None]], "event_time timestamp_ntz")
    zone = ZoneInfo(tz)
    rows = events.import_local_time_log(log, tz).collect()
    assert len(rows) == len(times) + 1
    for r in rows:
        if r.local_time is None:
            assert (r.event_time, r.clock_status, r.event_date) == (None, None, None)
        else:
            assert (r.event_time, r.clock_status) == plain(r.local_time, zone)
            assert r.event_date == r.event_time.date()


def test_reader_converts_on_load(spark, data_root):
    path = events.table_path(f"{data_root}/sf0.001", "shop_events")
    utc, local = events.read_event_log(spark, path), events.read_event_log(spark, path, "Asia/Tokyo")
    assert local.schema == utc.schema
    later = local.withColumn("event_time", F.col("event_time") + F.make_dt_interval(hours=F.lit(9)))
    assert later.exceptAll(utc).count() == 0


def test_busy_keys_are_split_between_tasks(spark):
    # One account and one session hold half of all rows.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    busy = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    raw = spark.range(0, 200_000, 1, 16).select(
        F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz").alias("event_time"), F.lit("purchase").alias("event_type"),
        busy.alias("user_id"), busy.cast("string").alias("user_session"), (F.col("id") % 1999 - 1).cast("decimal(18,2)").alias("price"),
        F.sha2(F.col("id").cast("string"), 256).alias("brand"))
    raw = raw.withColumn("price", F.when(F.col("user_id") == 0, 1).otherwise(F.col("price")))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        clean = quality.clean_events(raw)
        for result in (clean, quality.repeat_buyer_events(raw)):
            assert result.count() >= 100_000
            result.write.format("noop").mode("overwrite").save()
            result.collect()
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"SortMergeJoin\(skew=true\)", plan), plan
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
