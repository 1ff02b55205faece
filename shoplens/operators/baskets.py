"""Market-basket mining over clean purchase rows.

A basket is the set of distinct products among one session's clean purchase
rows. Frequent sets are mined with Spark ML's parallel FP-growth, which
splits the conditional trees by item across tasks. Pairs with their support,
confidence and lift are counted directly, without mining larger sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import PURCHASE, is_type

MIN_BASKETS = 10
"""A set counts as frequent when at least this many baskets hold it."""


def basket_items(clean: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) pairs of clean purchase rows."""
    return (
        clean.filter(is_type(PURCHASE) & F.col("product_id").isNotNull())
        .select("user_session", "product_id")
        .distinct()
    )


def baskets(clean: DataFrame) -> DataFrame:
    """One row per basket: ``user_session`` and ``items``, its distinct products.

    A basket never holds more products than the catalogue has, whatever the
    number of purchase rows behind it, because repeated units are removed
    before the set is built.
    """
    return basket_items(clean).groupBy("user_session").agg(F.collect_list("product_id").alias("items"))


def frequent_itemsets(basket_table: DataFrame, min_baskets: int = MIN_BASKETS,
                      partitions: int | None = None) -> DataFrame:
    """Every product set held by at least ``min_baskets`` baskets, with its basket count.

    FP-growth takes a support fraction and keeps sets with
    ``count >= ceil(fraction * baskets)``; the fraction is set half a basket
    under the threshold so rounding cannot lose a set at exactly the
    threshold, and the counts are filtered exactly afterwards.
    """
    total = basket_table.count()
    if total == 0:
        spark = basket_table.sparkSession
        return spark.createDataFrame([], "itemset array<bigint>, itemset_size int, support_count bigint")
    fraction = min(1.0, (min_baskets - 0.5) / total)
    miner = FPGrowth(itemsCol="items", minSupport=fraction, minConfidence=1.0)
    if partitions:
        miner = miner.setNumPartitions(partitions)
    found = miner.fit(basket_table.select("items")).freqItemsets
    return found.filter(F.col("freq") >= min_baskets).select(
        F.array_sort("items").cast("array<bigint>").alias("itemset"),
        F.size("items").cast("int").alias("itemset_size"),
        F.col("freq").cast("bigint").alias("support_count"),
    )


BLOCK_ITEMS = 256
"""Baskets with more products than this are dealt into blocks, and pairs are formed block by block."""


def item_pairs(items: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Every pair of products of every basket: structs ``a`` and ``b`` with product_id and ``columns``, a's id smaller.

    ``items`` has one row per user_session and product_id. The pairs of a
    basket grow with the square of its size, so a large one is dealt into
    blocks by a hash of the product. Each two blocks meet in a group of their
    own, and so do the products of one block: no group is large, and the
    groups of one basket spread over all tasks.
    """
    sizes = items.groupBy("user_session").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).alias("blocks"))
    item = F.struct("product_id", *columns, F.pmod(F.xxhash64("product_id"), "blocks").alias("block")).alias("item")
    dealt = items.join(sizes, "user_session").select("user_session", "blocks", item)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    copies = dealt.select("user_session", "item", other).groupBy(
        "user_session", F.least("item.block", "other").alias("low"), F.greatest("item.block", "other").alias("high")
    ).agg(F.array_sort(F.collect_list("item")).alias("s"))
    firsts = copies.select("low", "high", "s", F.posexplode("s").alias("at", "a"))
    pairs = firsts.select("low", "high", "a", F.explode(F.slice("s", F.col("at") + 2, F.size("s"))).alias("b"))
    # Products of one block also sit together in that block's groups with others.
    return pairs.filter((F.col("low") == F.col("high")) | (F.col("a.block") != F.col("b.block"))).select("a", "b")


def frequent_pairs(items: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Product pairs held by at least ``min_baskets`` baskets, with support, both confidences and lift.

    ``items`` holds distinct (user_session, product_id) rows. Products in
    fewer baskets than the threshold cannot be part of a frequent pair and
    are dropped first; the pairs of each basket are then counted, with
    partial counts before the shuffle. Larger sets are never built.
    """
    n_baskets = items.select("user_session").distinct().count()
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    pairs = item_pairs(items.join(singles, "product_id"), ["n"])
    counts = pairs.groupBy(*_pair_of("product_id", "n")).agg(F.count(F.lit(1)).alias("pair_baskets")).filter(
        F.col("pair_baskets") >= min_baskets)
    total = F.lit(float(n_baskets))
    support = F.col("pair_baskets") / total
    return counts.select(
        "product_a",
        "product_b",
        F.col("pair_baskets").cast("bigint"),
        support.cast("double").alias("support"),
        (F.col("pair_baskets") / F.col("n_a")).cast("double").alias("confidence_a_b"),
        (F.col("pair_baskets") / F.col("n_b")).cast("double").alias("confidence_b_a"),
        (support / ((F.col("n_a") / total) * (F.col("n_b") / total))).cast("double").alias("lift"),
    )


def promo_pair_lift(baskets: DataFrame, leaders: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Lift of frequent product pairs within promo baskets, beside their lift over all baskets.

    ``baskets`` has user_session, week_start_date and product_list. A promo
    basket holds at least one product that ``leaders`` lists for its week.
    One pass over the pairs counts all baskets, promo baskets and those in
    which either product is the promoted one.
    """
    items = baskets.select("user_session", "week_start_date", F.explode("product_list").alias("product_id"))
    deals = leaders.select("product_id", "week_start_date", F.lit(True).alias("promoted"))
    marked = items.join(deals, ["product_id", "week_start_date"], "left").select(
        "user_session", "product_id", F.coalesce("promoted", F.lit(False)).alias("promoted")).checkpoint()
    promo = marked.filter("promoted").select("user_session").distinct().withColumn("promo", F.lit(True))
    flagged = marked.join(promo, "user_session", "left").withColumn("promo", F.coalesce("promo", F.lit(False))).checkpoint()
    singles = flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("promo").alias("n_promo")).filter(F.col("n") >= min_baskets)
    n_baskets, n_promo_baskets = baskets.count(), promo.count()

    pairs = item_pairs(flagged.join(singles, "product_id"), ["n", "n_promo", "promoted", "promo"])
    counts = pairs.groupBy(*_pair_of("product_id", "n", "n_promo")).agg(
        F.count(F.lit(1)).alias("pair_baskets"), F.count_if("a.promo").alias("promo_pair_baskets"),
        F.count_if("a.promoted").alias("a_promoted_baskets"), F.count_if("b.promoted").alias("b_promoted_baskets"),
    ).filter(F.col("pair_baskets") >= min_baskets)

    def lift(together: str, a: str, b: str, total: int) -> F.Column:
        return F.try_divide(F.col(together).cast("double") * float(total), F.col(a).cast("double") * F.col(b))

    both = counts.withColumn("lift", lift("pair_baskets", "n_a", "n_b", n_baskets)).withColumn(
        "promo_lift", lift("promo_pair_baskets", "n_promo_a", "n_promo_b", n_promo_baskets))
    return both.select(
        "product_a", "product_b", "pair_baskets", "promo_pair_baskets", "a_promoted_baskets", "b_promoted_baskets",
        "lift", "promo_lift", (F.col("promo_lift") / F.col("lift")).alias("lift_ratio"))


def _pair_of(key: str, *counts: str) -> list[F.Column]:
    """A pair's products and their own counts, as plain columns to group by."""
    return [F.col(f"{side}.{key}").alias(f"product_{side}") for side in "ab"] + [
        F.col(f"{side}.{count}").alias(f"{count}_{side}") for count in counts for side in "ab"]
