"""The tiering chain: raw log -> clean -> members -> tiers -> tiered events.

``tier_events`` builds the chain lazily for reports. ``build_tables`` runs it
as a data team would in production: each table is written partitioned by
event date and the next step reads the written table back, which reuses the
work and cuts the lineage at every stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.quality import clean_events, repeat_buyer_events
from shoplens.operators.segmentation import (
    TIER_COLUMNS,
    rfm_metrics,
    rfm_scores,
    rfm_tiers,
    segmented_events,
)
from shoplens.plans.storage import write_partitioned


@dataclass(frozen=True)
class TieringSettings:
    """Parameters of the member filter and the RFM tiers."""

    min_purchases: int = 2
    tiles: int = 5
    weights: tuple[int, int, int] = (2, 4, 4)
    cutoffs: tuple[float, float] = (0.10, 0.40)
    as_of: dt.date | None = None
    partitions: int | None = None


@dataclass
class Tiering:
    """The tables of one tiering run."""

    clean: DataFrame
    members: DataFrame
    tiers: DataFrame
    seg: DataFrame
    settings: TieringSettings = field(default_factory=TieringSettings)


def tiers_from_clean(clean: DataFrame, settings: TieringSettings = TieringSettings()) -> DataFrame:
    """Member tiers straight from the clean table.

    A user's aggregates over the member table equal those over the clean
    table, so the per-user metrics are taken from clean events in one
    aggregation and non-members are filtered out afterwards. This saves the
    member semi join when only the tiers or tiered events are needed.
    """
    metrics = rfm_metrics(clean, settings.as_of, min_purchases=settings.min_purchases)
    scores = rfm_scores(metrics, settings.tiles, settings.weights, settings.partitions)
    tiers = rfm_tiers(scores, settings.cutoffs)
    return tiers.select(*TIER_COLUMNS, "last_event_time")


def tier_events(raw: DataFrame, settings: TieringSettings = TieringSettings()) -> Tiering:
    """The whole chain as lazy DataFrames (the scoring step checkpoints the small per-user table)."""
    clean = clean_events(raw)
    tiers = tiers_from_clean(clean, settings)
    # Tiers hold members only, so joining clean events to them yields member events.
    seg = segmented_events(clean, tiers)
    return Tiering(clean, seg.select(*clean.columns), tiers, seg, settings)


def build_tables(spark: SparkSession, raw: DataFrame, folder: str,
                 settings: TieringSettings = TieringSettings()) -> Tiering:
    """Writes clean, member and tiered tables under ``folder`` and returns them read back.

    All three are replaced whole on each run, so a rerun into the same folder
    ends with the same tables, and are partitioned by ``event_date``. The
    clean events are dealt by user once, for the member filter and the tiers
    together, and the filter takes the purchase counts found for the tiers. The
    member table is then copied from the tiered one, whose files hold the rows
    by date already.
    """
    clean_path, members_path, seg_path = (f"{folder}/{n}" for n in ("clean_events", "member_events", "segmented_events"))
    clean = save_and_reload(spark, clean_events(raw), clean_path, "overwrite")
    tiers = tiers_from_clean(clean, settings)
    members = repeat_buyer_events(clean, settings.min_purchases, counted=tiers)
    seg = save_and_reload(spark, segmented_events(members, tiers), seg_path, "overwrite")
    members = save_and_reload(spark, seg.select(*clean.columns), members_path, "overwrite", by_date=True)
    return Tiering(clean, members, tiers, seg, settings)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str, mode: str, by_date: bool = False) -> DataFrame:
    """Writes ``df`` partitioned by event date and reads it back with its own schema and column order.

    With ``by_date`` the rows of ``df`` lie together by date already.
    """
    write_partitioned(df, path, mode, gathered=by_date)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
