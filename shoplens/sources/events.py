"""The typed event log: schema, reader and column conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = (
    ("event_time", T.TimestampNTZType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DecimalType(18, 2)),
    ("user_id", T.LongType()),
    ("user_session", T.StringType()),
)

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
"""The nine columns every event source is conformed to."""

LOG_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)])
"""The warehouse event log: the event columns plus the time each row was loaded."""

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """Casts the known columns to their declared types, keeping extra columns after them."""
    known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*known, *extra)


def read_event_log(spark: SparkSession, path: str, tz: str = "UTC") -> DataFrame:
    """Reads the warehouse event log (Parquet) with the declared schema.

    Declaring the schema skips inference and lets Catalyst push filters and
    column pruning into the scan. ``tz`` names the zone of the clock that wrote
    ``event_time``, which is converted to UTC; see ``local_to_utc``.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if tz == "UTC":
        return log
    return log.withColumn("event_time", local_to_utc("event_time", tz))


def local_to_utc(local: str | Column, tz: str) -> Column:
    """The UTC time of a wall-clock time in zone ``tz``.

    A time that the clock shows twice, when it is set back, means the first
    occurrence. A time that it skips, when it is set forward, is read with the
    offset from before the change.
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local)


def clock_status(local: str | Column, tz: str) -> Column:
    """'repeated' for wall-clock times that occur twice in zone ``tz``, 'skipped' for those that never do, else 'normal'."""
    local = F.col(local) if isinstance(local, str) else local
    utc, day = local_to_utc(local, tz), F.make_dt_interval(F.lit(1))

    def shown(at: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(tz), at)

    # The same reading under the offset of a day later is another instant only if the clock changes in between.
    again = local - (shown(utc + day) - (utc + day))
    return F.when(shown(utc) != local, "skipped").when((again != utc) & (shown(again) == local), "repeated").when(
        local.isNotNull(), "normal")


def import_local_time_log(log: DataFrame, tz: str) -> DataFrame:
    """Converts the event times of a log written in zone ``tz`` to UTC, keeping the reading and marking clock changes.

    Adds ``local_time`` (the time as written), ``clock_status`` and
    ``event_date`` (of the UTC time). ``loaded_at`` is UTC already.
    """
    status = clock_status("event_time", tz)
    marked = log.withColumns({"local_time": F.col("event_time"), "clock_status": status})
    return marked.withColumn("event_time", local_to_utc("local_time", tz)).withColumn("event_date", F.to_date("event_time"))


def read_shop_events(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """The ``shop_events`` table inside ``data_dir``; ``tz`` as in ``read_event_log``."""
    return read_event_log(spark, table_path(data_dir, "shop_events"), tz)
