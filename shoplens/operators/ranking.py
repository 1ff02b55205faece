"""Exact global ranking without pulling every row into one partition.

``ntile`` and ``percent_rank`` over an un-partitioned window move the whole
table into a single task. Here the table is range-partitioned and sorted on
the full ordering key (which must be unique, e.g. a metric plus ``user_id``),
written to the checkpoint folder so that its partitions and row order are
fixed, and each row's global position is its partition's offset (a running
sum over one count per partition) plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.storage import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition index above bit 33


def _partitions(spark: SparkSession, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "_pos",
                     total_col: str = "_n", partitions: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (no two rows equal on it), otherwise the
    positions of tied rows are arbitrary. The sorted table is checkpointed
    (eagerly, to the folder named by ``spark.checkpoint.dir``), which both
    pins the row order and cuts the lineage, so a lost executor recomputes
    from the checkpoint rather than from a re-sampled range partitioning.
    Only one count per partition travels to the driver side of the plan.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(spark, partitions)
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias(total_col),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    joined = indexed.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return joined.withColumn(pos_col, F.col("_offset") + local + 1).drop("_pid", "_mid", "_offset")


def tile_of(pos: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of 1-based position ``pos`` among ``total`` rows.

    Tiles hold ``total div tiles`` rows each and the first ``total mod tiles``
    tiles one more, the rule SQL's ``NTILE`` follows.
    """
    q = F.floor(total / tiles).cast("bigint")
    r = (total - q * tiles).cast("bigint")
    big = r * (q + 1)
    in_big = F.ceil(pos / (q + 1)).cast("int")
    in_small = (r + F.ceil((pos - big) / F.when(q > 0, q))).cast("int")
    return F.when(pos <= big, in_big).otherwise(in_small)


def ntile(df: DataFrame, order: Sequence[Column], tiles: int, out_col: str,
          partitions: int | None = None, by: str | None = None) -> DataFrame:
    """Adds ``out_col`` = NTILE(tiles) OVER (PARTITION BY by ORDER BY order), computed in parallel.

    ``by`` is for a column of few values, such as the month of a snapshot:
    the whole table is sorted once by it and ``order``, and each group's
    positions count from the rows of the groups before it.
    """
    if by is None:
        ranked = global_positions(df, order, "_pos", "_n", partitions)
        return ranked.withColumn(out_col, tile_of(F.col("_pos"), F.col("_n"), tiles)).drop("_pos", "_n")
    ranked = global_positions(df, [F.col(by).asc(), *order], "_pos", "_all", partitions)
    sizes = ranked.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1))
    groups = sizes.select(by, "_n", F.coalesce(before, F.lit(0)).alias("_before"))
    tile = tile_of(F.col("_pos") - F.col("_before"), F.col("_n"), tiles)
    # One row per value of ``by``.
    return ranked.join(F.broadcast(groups), by).withColumn(out_col, tile).drop("_pos", "_all", "_n", "_before")


def percent_rank_small_domain(df: DataFrame, value: str, out_col: str, by: str | None = None) -> DataFrame:
    """Adds ``out_col`` = PERCENT_RANK() OVER (ORDER BY value DESC).

    Intended for a value with few distinct levels (such as a weighted score
    built from a handful of tiles): it counts rows per level, derives the
    number of rows with a strictly higher value from that small histogram and
    broadcasts it back. Ties share a rank; one row gives 0. With ``by`` the
    rank is taken within each group of that column (a histogram per group).
    """
    keys = [by] if by else []
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    higher = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *keys,
        value,
        F.coalesce(F.sum("_cnt").over(higher), F.lit(0)).alias("_higher"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    ).select(
        *keys,
        value,
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(F.col("_higher").cast("double") / (F.col("_n") - 1).cast("double"))
        .alias(out_col),
    )
    return df.join(F.broadcast(ranks), [*keys, value])
