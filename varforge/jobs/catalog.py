"""Jobs over the catalog, the lineage and the effect pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varforge.plans import catalog_reports as R
from varforge.session import new_run_dir
from varforge.sources import tables as T
from varforge.sources.store import materialize


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that break an input rule; the failing rows are written to a quarantine table."""
    bad = R.validate_catalog(T.catalog(spark, data_dir))
    return materialize(bad, f"{new_run_dir(spark, 'validate_catalog')}/quarantine")


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the catalog items a run turns into variants."""
    return R.eligible_preview(T.catalog(spark, data_dir), T.lineage(spark, data_dir))


def eligibility_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the four scope conditions every candidate meets."""
    return R.eligibility_reasons(T.catalog(spark, data_dir), T.lineage(spark, data_dir))


def name_excluded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates the name rule alone keeps out of scope, with the pattern that hit."""
    return R.name_excluded_items(T.catalog(spark, data_dir), T.lineage(spark, data_dir))


def variant_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants a run would add, per class and subclass."""
    return R.variant_volume_forecast(T.catalog(spark, data_dir), T.lineage(spark, data_dir))


def duplicate_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several entries once case and spacing are ignored."""
    return R.duplicate_item_names(T.catalog(spark, data_dir))


def weapon_dps_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage per second of candidate weapons per subclass."""
    return R.weapon_dps_by_subclass(T.catalog(spark, data_dir), T.lineage(spark, data_dir))


def unknown_effect_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied effect slots whose spell is not in the effect pool."""
    return R.unknown_effect_spells(T.catalog(spark, data_dir), T.effect_pool(spark, data_dir))


def marker_rate_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied slots whose rate already equals the marker 99."""
    return R.marker_rate_slots(T.catalog(spark, data_dir), T.effect_pool(spark, data_dir))


def validate_effect_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool rows that fail a check; an empty result means the pool is usable."""
    return R.validate_effect_pool(T.effect_pool(spark, data_dir))


def variant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored variant with its original's name, class and variant number."""
    return R.variant_directory(T.lineage(spark, data_dir), T.catalog(spark, data_dir))


def lineage_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every original in the lineage has exactly one variant per number 0..49."""
    return R.lineage_completeness(T.lineage(spark, data_dir))


def orphan_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage rows that no longer match the catalog."""
    return R.orphan_lineage(T.lineage(spark, data_dir), T.catalog(spark, data_dir))
