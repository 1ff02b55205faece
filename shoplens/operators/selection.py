"""Exact medians of large groups, without bringing a group together.

Sorting a month of prices, or a whole log of them, to find the one in the
middle puts the group into one task. Here the rows are first counted per value,
and then each group's range of values is narrowed: it is cut into equal steps,
rows are counted per step, and the step that holds the median is kept, until it
holds a single value. A range of a billion values needs three such turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.storage import ensure_checkpoint_dir

STEPS = 1024
"""Steps that a range is cut into per turn; a group never has more partial counts than this."""


def exact_medians(rows: DataFrame, keys: list[str], amount: str, name: str) -> DataFrame:
    """Per group of ``keys`` the median of the decimal column ``amount``, as column ``name``.

    The median of N values is the one at position ceil(N / 2) in ascending
    order, so it is always one of them. Null amounts don't count, and a group
    without any other has no row. Null keys form groups like any other value;
    without keys the whole table is one group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kind = rows.schema[amount].dataType
    unit = 10**kind.scale
    group = F.struct(F.lit(0).alias("all"), *keys).alias("group")
    values = rows.where(F.col(amount).isNotNull()).groupBy(group, (F.col(amount) * unit).cast("bigint").alias("value")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    ranges = values.groupBy("group").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.expr("(sum(n) + 1) DIV 2").alias("rank")).checkpoint()
    before = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    # The widest range, a single number, tells whether another turn is needed.
    while ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0]:
        step = F.expr(f"(value - low) DIV ((high - low) DIV {STEPS} + 1)").alias("step")
        steps = values.join(ranges, "group").where("value BETWEEN low AND high").groupBy("group", "rank", step).agg(
            F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        passed = steps.withColumn("passed", F.coalesce(F.sum("n").over(before), F.lit(0)))
        ranges = passed.where("passed < rank AND rank <= passed + n").select(
            "group", "low", "high", (F.col("rank") - F.col("passed")).alias("rank")).checkpoint()
    median = (F.col("low").cast("decimal(38,0)") / unit).cast(kind)
    return ranges.select(*(F.col("group")[key].alias(key) for key in keys), median.alias(name))
