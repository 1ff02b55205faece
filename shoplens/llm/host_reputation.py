"""URL filtering by explicit rules and by the reputation of hosts.

Reputation is estimated from labelled page outcomes (good or bad). Most hosts
have few labelled pages, so each estimate is shrunk towards its parent: a
host's share of good pages gets a beta prior centred on its registered domain,
the domain's one centred on its suffix, the suffix's one on all pages. How
strongly each level is pulled is itself learned from the outcomes, by matching
the spread between the groups of a level to a beta-binomial distribution. A
host is blocked only when even the upper bound of its posterior share of good
pages is below the threshold, so a host without labels is never blocked for
being unknown. Everything is built-in column expressions and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.plans.storage import ensure_checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Common public suffixes of two labels; below any other last label, domains are registered directly.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "gov.uk", "ne.jp", "or.jp", "org.uk")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) after the first ``://`` and the path up to ``?`` or ``#``; else empty strings."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the ``(verdict, host/path prefix)`` rules that fits, and its verdict; null where none fits.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's.
    """
    name, verdict = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(""))
    for decision, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit(f".{of_host}"))) & F.startswith(path, F.lit(slash + of_path))
        name, verdict = name.when(fits, F.lit(rule)), verdict.when(fits, F.lit(decision))
    return name, verdict


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    two = F.substring_index(host, ".", -2)
    suffix = F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))
    labels = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)
    return labels, suffix


def _strength(groups: DataFrame, parent_share: str) -> float:
    """How many pages the prior of a level weighs, from the spread of its groups around their parents' shares.

    With a correlation rho between pages of one group, the expected squared
    deviation of a group of n pages from its parent's share m is
    m(1-m)(1/n + rho(1 - 1/n)). Solving the sum over groups for rho gives the
    weight 1/rho - 1. One row reaches the driver.
    """
    m = F.col(parent_share)
    spread = F.greatest(m * (1 - m), F.lit(1e-9))
    excess = F.col("n") * (F.col("good") / F.col("n") - m) ** 2 / spread - 1
    row = groups.where("n > 1").agg(F.sum(excess).alias("excess"), F.sum(F.col("n") - 1).alias("pairs")).first()
    rho = (row.excess or 0.0) / row.pairs if row.pairs else 0.5
    rho = min(0.99, max(0.001, rho))
    return 1 / rho - 1


def host_reputations(outcomes: DataFrame, z: float = 2.0) -> DataFrame:
    """Per host of ``outcomes`` (host, good): pages ``n``, ``good`` ones, posterior ``share`` and its ``upper`` bound.

    ``good`` is a boolean; rows where it is null, or the host is null or
    empty, are not labelled and count for nothing. The bound lies ``z`` standard deviations
    of the posterior above its mean. Without any labelled row the result is
    empty. The per-host counts are aggregated before anything is joined, so
    a host with a third of all pages costs one row.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    labelled = outcomes.where("host <> '' AND good IS NOT NULL")
    hosts = labelled.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("int")).alias("good"))
    domain, suffix = _levels(F.col("host"))
    hosts = hosts.select("*", domain.alias("domain"), suffix.alias("suffix")).checkpoint()
    totals = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (totals.good or 0) / totals.n if totals.n else 0.5

    def shrunk(groups: DataFrame, parent: str) -> DataFrame:
        weight = _strength(groups, parent)
        return groups.withColumn("weight", F.lit(weight)).withColumn(
            "share", (F.col("good") + weight * F.col(parent)) / (F.col("n") + weight))

    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    suffixes = shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("parent", F.lit(overall)), "parent")
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(
        suffixes.select("suffix", F.col("share").alias("parent")), "suffix")
    domains = shrunk(domains, "parent").select("domain", F.col("share").alias("parent"))
    posterior = shrunk(hosts.join(domains, "domain"), "parent")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return posterior.select("host", "n", "good", "share", (F.col("share") + z * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], min_good_share: float = 0.5,
               url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``good_share`` to every page.

    A fitting rule decides; otherwise the page is blocked when the upper
    bound of its host's share of good pages is below ``min_good_share``.
    Null URLs and URLs without ``://`` have empty host and path and are
    allowed. Columns of ``pages`` with the added names are replaced.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    placed = pages.withColumns({"host": host, "path": path})
    name, decision = matching_rule(F.col("host"), F.col("path"), rules)
    reputations = host_reputations(outcomes).select(
        "host", F.col("share").alias("good_share"), F.col("upper").alias("_upper")).checkpoint()
    learned = F.when(F.col("_upper") < min_good_share, "block").otherwise("allow")
    return placed.drop("rule", "verdict", "good_share").join(reputations, "host", "left").withColumns(
        {"rule": name, "verdict": F.coalesce(decision, learned)}).drop("_upper")
