"""Batch jobs over the loot-drop history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varforge import preset
from varforge.plans import drop_reports as D
from varforge.plans import drop_rates
from varforge.sources import tables as T


def dedup_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, as its first arrival."""
    return D.dedup_drops(T.drops(spark, data_dir))


def approx_distinct_characters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct characters per item."""
    return D.approx_distinct_characters_per_item(T.drops(spark, data_dir))


def approx_daily_active_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct looting characters per day."""
    return D.approx_daily_active_characters(T.drops(spark, data_dir))


def drop_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per day."""
    return D.drop_lag_quantiles(T.drops(spark, data_dir))


def approx_top_dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter items over the whole drop history."""
    return D.approx_top_dropped_items(T.drops(spark, data_dir))


def character_variant_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants and originals each character looted."""
    return D.character_variant_collection(T.drops(spark, data_dir), T.lineage(spark, data_dir))


def first_drop_per_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and to whom each published variant first dropped."""
    return D.first_drop_per_variant(T.drops(spark, data_dir), T.lineage(spark, data_dir))


def unknown_drop_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped items that no catalog row describes."""
    return D.unknown_drop_items(T.drops(spark, data_dir), T.catalog(spark, data_dir))


def drops_per_map_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drop volume and distinct characters per map."""
    return D.drops_per_map_day(T.drops(spark, data_dir))


def item_drop_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drops per item with a trailing seven-day mean."""
    return D.item_drop_trend(T.drops(spark, data_dir))


def drop_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drops by normalised source kind."""
    return D.drop_source_breakdown(T.drops(spark, data_dir))


def late_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per day."""
    return D.late_drop_report(T.drops(spark, data_dir))


def drops_per_base_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drops per original item, variants folded onto their original."""
    return D.drops_per_base_item(T.drops(spark, data_dir), T.lineage(spark, data_dir))


def top_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most dropped items of each day."""
    return D.top_items_per_day(T.drops(spark, data_dir))


def loot_drop_rate_by_variant(spark: SparkSession, data_dir: str, seed=preset.DEFAULT_SEED) -> DataFrame:
    """Each variant's drops per day against the loot rows that pointed at it."""
    return drop_rates.loot_drop_rate_by_variant(T.drops(spark, data_dir), T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed)
