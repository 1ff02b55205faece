"""Shards of near-equal size from a k-d tree over document metadata.

The tree starts with all documents in one leaf, which has to give a stated
number of shards. Each round splits every leaf that still has to give several
at the weighted median of its widest metadata dimension (the one whose values
span the largest part of their overall range), until all leaves are down to the
size of a shard. So a shard holds documents that are alike in language, source
or length. Where an odd number of shards is left, the cut lies in proportion. A
cut is found by distributed histograms over ever narrower value ranges; only
one row per leaf reaches the driver. Equal values are ordered by a hash of the
document id, so one value that holds a third of all documents is split as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_BITS = 31
BUCKET_BITS = 16
# A median is found once the values it may still lie among weigh no more than this share of the leaf.
MEDIAN_PRECISION = 0.001
ROWS_PER_SLOT_BIN = 50_000


def _position(value: str, id_col: str) -> Column:
    """A document's place along a dimension as one integer: its value first, then a hash of its id."""
    top = F.lit((1 << VALUE_BITS) - 1)
    return F.shiftleft(F.least(F.greatest(F.coalesce(F.col(value).cast("long"), F.lit(0)), F.lit(0)), top), VALUE_BITS
                       ).bitwiseOR(F.xxhash64(id_col).bitwiseAND(top))


def _per_leaf(values: dict[int, object], otherwise: object = None) -> Column:
    """The value for the row's leaf, as a CASE over the few leaves."""
    out = F.when(F.lit(False), F.lit(otherwise))
    for leaf, value in values.items():
        out = out.when(F.col("leaf") == leaf, value if isinstance(value, Column) else F.lit(value))
    return out.otherwise(F.lit(otherwise))


def _cuts(placed: DataFrame, totals: dict[int, int], goals: dict[int, float], weight: str) -> dict[int, int]:
    """A position per leaf at or below which its goal of weight lies, up to MEDIAN_PRECISION of its total."""
    low, below, cuts = dict.fromkeys(totals, 0), dict.fromkeys(totals, 0), {}
    shift = 2 * VALUE_BITS
    while len(cuts) < len(totals):
        shift = max(0, shift - BUCKET_BITS)
        open_leaves = [leaf for leaf in totals if leaf not in cuts]
        bucket = F.shiftright(F.col("position") - _per_leaf(low, 0), shift)
        sums = placed.where(F.col("leaf").isin(open_leaves)).select("leaf", bucket.alias("bucket"), weight).where(
            F.col("bucket").between(0, (1 << BUCKET_BITS) - 1)).groupBy("leaf", "bucket").agg(F.sum(weight).alias("w"))
        running = sums.withColumn("upto", F.sum("w").over(Window.partitionBy("leaf").orderBy("bucket")))
        reached = running.where(F.col("upto") + _per_leaf(below, 0) >= _per_leaf(goals, 0.0))
        for row in reached.groupBy("leaf").agg(F.min(F.struct("bucket", "upto", "w")).alias("cut")).collect():
            low[row.leaf] += row.cut.bucket << shift
            below[row.leaf] += row.cut.upto - row.cut.w
            if not shift or row.cut.w <= MEDIAN_PRECISION * totals[row.leaf]:
                cuts[row.leaf] = low[row.leaf] + (1 << shift) - 1
    return cuts


def kd_tree_leaves(meta: DataFrame, dimensions: Sequence[str], weight: str, n_leaves: int,
                   id_col: str = "doc_id") -> DataFrame:
    """Adds ``leaf`` (0 to ``n_leaves`` - 1) to each row of ``meta``: leaves of near-equal weight.

    ``dimensions`` are whole-number columns (null counts as 0, values beyond
    31 bits as the limit); weights are positive. A document heavier than an
    even share gets a leaf of its own, and the tree deals the others into the
    rest. After each cut, a side has to give leaves in proportion to its weight.
    Rows that all share one position are not split; where they should have
    been, or where there are fewer documents than leaves, some stay empty.
    ``meta`` is read several times and checkpointed each round, so pass a
    narrow, checkpointed table. An empty table stays empty. Rows that repeat an
    id and its values stay together.
    """
    spans = meta.agg(*[(F.max(d) - F.min(d)).alias(f"span{k}") for k, d in enumerate(dimensions)]).first()
    width = [max(1, spans[k] or 0) for k in range(len(dimensions))]
    alone = _heavier_than_a_share(meta, weight, n_leaves, id_col)
    tree = meta.where(~F.coalesce(F.col(id_col).isin(alone), F.lit(False))).withColumn("leaf", F.lit(0)) if alone else (
        meta.withColumn("leaf", F.lit(0)))
    # How many leaves each present one still has to give; it keeps its own number and the ones that follow.
    due = {0: n_leaves - len(alone)}
    while max(due.values()) > 1:
        leaves = {row.leaf: row for row in tree.where(F.col("leaf").isin([n for n in due if due[n] > 1])).groupBy("leaf").agg(
            F.sum(weight).alias("total"), *[((F.max(d) - F.min(d)) / width[k]).alias(f"span{k}")
                                            for k, d in enumerate(dimensions)]).collect()}
        if not leaves:
            break
        widest = {leaf: max(dimensions, key=lambda d, row=row: row[f"span{dimensions.index(d)}"] or 0)
                  for leaf, row in leaves.items()}
        placed = tree.withColumn(
            "position", _per_leaf({n: _position(d, id_col) for n, d in widest.items()})).checkpoint()
        totals = {leaf: row.total for leaf, row in leaves.items()}
        cuts = _cuts(placed, totals, {n: float(total * (due[n] // 2) / due[n]) for n, total in totals.items()}, weight)
        above = {row.leaf: row.w for row in placed.where(F.col("position") > _per_leaf(cuts)).groupBy("leaf").agg(
            F.sum(weight).alias("w")).collect()}
        upper = {}
        for leaf, total in totals.items():
            given = due[leaf]
            if leaf not in above:
                due[leaf] = 1
                continue
            due[leaf] = min(given - 1, max(1, round(given * (1 - above[leaf] / total))))
            upper[leaf] = leaf + due[leaf]
            due[upper[leaf]] = given - due[leaf]
        tree = placed.withColumn("leaf", F.when(F.col("position") > _per_leaf(cuts), _per_leaf(upper)).otherwise(
            F.col("leaf"))).drop("position")
    for k, document in enumerate(alone, n_leaves - len(alone)):
        tree = tree.unionByName(meta.where(F.col(id_col) == document).withColumn("leaf", F.lit(k)))
    return tree


def _heavier_than_a_share(meta: DataFrame, weight: str, n_leaves: int, id_col: str) -> list:
    """Ids of the documents that weigh more than an even share of what is left; fewer than ``n_leaves``."""
    left = meta.agg(F.sum(weight)).first()[0] or 0
    alone = []
    for row in meta.where(F.col(id_col).isNotNull()).orderBy(F.col(weight).desc(), id_col).limit(n_leaves - 1).collect():
        if row[id_col] in alone or row[weight] * (n_leaves - len(alone)) <= left:
            break
        alone.append(row[id_col])
        left -= row[weight]
    return alone


def number_slots(shards: DataFrame, shard: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``slot``: a gapless number from 0 within each shard.

    Documents are dealt into hashed bins of bounded size and numbered inside
    their bin; a running sum of the bins' counts gives where each begins. So
    no task sorts a whole shard.
    """
    bins = 1 + shards.count() // ROWS_PER_SLOT_BIN
    binned = shards.withColumn("_bin", F.pmod(F.xxhash64(id_col), F.lit(bins)))
    counts = binned.groupBy(shard, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(shard).orderBy("_bin")) - F.col("_n")
    begins = counts.select(shard, "_bin", before.alias("_begin"))
    inside = F.row_number().over(Window.partitionBy(shard, "_bin").orderBy(id_col))
    return binned.join(begins, [shard, "_bin"]).withColumn("slot", F.col("_begin") + inside - 1).drop(
        "_bin", "_begin")
