"""Jobs that generate, enrich, publish and reset variants."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.effects import indexed_pool
from varforge.plans import catalog_reports as CR
from varforge.plans import reroll as RR
from varforge.plans import variant_checks as VC
from varforge.plans import variants as V
from varforge.session import new_run_dir
from varforge.sources import tables as T
from varforge.sources.store import VersionedTable, materialize

SEED = preset.DEFAULT_SEED
EPOCH = preset.DEFAULT_EPOCH


def _run_version(seed, epoch=None) -> str:
    return f"seed{seed}" if epoch is None else f"seed{seed}-epoch{epoch}"


def _work(run: str, name: str) -> str:
    """A new work-table path inside ``run``; every attempt gets its own."""
    return f"{run}/work/{name}-{uuid.uuid4().hex[:8]}"


def generate_variants(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Fifty perturbed copies of every eligible item with dense keys and lineage.

    Stores the generated rows once, then the lineage, then the variants in
    catalog shape; the lineage is written before anything in catalog shape.
    """
    run = new_run_dir(spark, "generate_variants")
    catalog = T.catalog(spark, data_dir)
    wide = materialize(V.generate_variants(catalog, T.lineage(spark, data_dir), seed), _work(run, "variants"))
    VersionedTable(f"{run}/variable_loot_ref").write(V.variant_lineage(wide), _run_version(seed))
    VersionedTable(f"{run}/variants").write(V.variants_as_catalog(wide, catalog.columns), _run_version(seed))
    return wide.select(*V.GENERATED_COLUMNS)


def plan_variant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys of a run's variants, stored as the lineage table alone."""
    run = new_run_dir(spark, "plan_variant_keys")
    keyed = V.plan_variant_keys(T.catalog(spark, data_dir), T.lineage(spark, data_dir))
    table = VersionedTable(f"{run}/variable_loot_ref")
    table.write(V.variant_lineage(keyed), "planned")
    return table.read(spark)


def _enriched(spark: SparkSession, data_dir: str, seed, run: str, keep_slots: bool = False) -> DataFrame:
    variants = materialize(V.generate_variants(T.catalog(spark, data_dir), T.lineage(spark, data_dir), seed),
                           _work(run, "variants"))
    pool = T.effect_pool(spark, data_dir)
    if keep_slots:
        return VC.enriched_with_original_slots(variants, pool, seed)
    return V.assign_effects(variants, pool, seed)


def assign_effects(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Random effects of the weapon variants; fails on a repeated spell id in the pool."""
    run = new_run_dir(spark, "assign_effects")
    return V.effects_table(_enriched(spark, data_dir, seed, run))


def effect_flag_rates(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Effect flags per subclass against the chance the weapons' damage implies."""
    run = new_run_dir(spark, "effect_flag_rates")
    return VC.effect_flag_rates(_enriched(spark, data_dir, seed, run))


def effect_chance_calibration(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Effect flags per subclass and chance bin against the chance the thresholds imply."""
    run = new_run_dir(spark, "effect_chance_calibration")
    return VC.effect_chance_calibration(_enriched(spark, data_dir, seed, run))


def effect_pick_uniformity(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """How evenly newly assigned effects spread over the pool."""
    run = new_run_dir(spark, "effect_pick_uniformity")
    return VC.effect_pick_uniformity(_enriched(spark, data_dir, seed, run, keep_slots=True),
                                     T.effect_pool(spark, data_dir))


def weapon_effect_summary(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Effects carried by a run's weapon variants, per subclass and spell, with mean rates."""
    run = new_run_dir(spark, "weapon_effect_summary")
    return VC.weapon_effect_summary(_enriched(spark, data_dir, seed, run))


def variant_factor_summary(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Perturbation factors of generated variants per column."""
    return VC.variant_factor_summary(T.catalog(spark, data_dir), T.lineage(spark, data_dir), seed)


def variant_stat_drift(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Per original and jittered column, how far its variants' mean ratio drifts from 1.05."""
    return VC.variant_stat_drift(T.catalog(spark, data_dir), T.lineage(spark, data_dir), seed)


def socket_fill_rates(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Fill rates of empty sockets per slot."""
    return VC.socket_fill_rates(T.catalog(spark, data_dir), T.lineage(spark, data_dir), seed)


def inverted_damage_variants(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Weapon variants whose jittered minimum damage exceeds the maximum."""
    return VC.inverted_damage_variants(T.catalog(spark, data_dir), T.lineage(spark, data_dir), seed)


def publish(spark: SparkSession, data_dir: str, seed, run: str) -> tuple[DataFrame, DataFrame]:
    """Generate, enrich and publish; returns (new catalog, new lineage), both stored under ``run``.

    The given catalog and lineage are never modified, so a failed run can be
    repeated: it resets from the same inputs and publishes new versions.
    The lineage is stored before the catalog, under the same version, so a catalog
    version always has its lineage.
    """
    catalog = T.catalog(spark, data_dir)
    old_lineage = T.lineage(spark, data_dir)
    pool = T.effect_pool(spark, data_dir)
    checked = indexed_pool(pool)
    version = f"{_run_version(seed)}-{uuid.uuid4().hex[:8]}"
    variants = materialize(V.generate_variants(catalog, old_lineage, seed), _work(run, "variants"))
    lineage_table = VersionedTable(f"{run}/variable_loot_ref")
    lineage_table.write(V.variant_lineage(variants), version)
    enriched = V.assign_effects(variants, pool, seed, indexed=checked)
    catalog_table = VersionedTable(f"{run}/item_template")
    catalog_table.write(V.publish_variants(catalog, old_lineage, variants, enriched), version)
    return catalog_table.read(spark), lineage_table.read(spark)


def publish_variants(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """The new catalog version: last run's variants removed, this run's variants added."""
    new_catalog, _ = publish(spark, data_dir, seed, new_run_dir(spark, "publish_variants"))
    return new_catalog


def reset_variants(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The catalog without the variants its lineage lists, stored as a new version with an empty lineage.

    With ``data_dir`` as ``run_dir``, later jobs start from the reset catalog.
    """
    run = run_dir or new_run_dir(spark, "reset_variants")
    version = f"reset-{uuid.uuid4().hex[:8]}"
    catalog, lineage = T.catalog(spark, data_dir), T.lineage(spark, data_dir)
    VersionedTable(f"{run}/variable_loot_ref").write(lineage.limit(0), version)
    table = VersionedTable(f"{run}/item_template")
    table.write(V.reset_variants(catalog, lineage), version)
    return table.read(spark)


def catalog_version_diff(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Per class: entries removed, added and changed by publishing a run."""
    run = new_run_dir(spark, "catalog_version_diff")
    new_catalog, _ = publish(spark, data_dir, seed, run)
    return CR.catalog_version_diff(T.catalog(spark, data_dir), new_catalog)


def reset_roundtrip_check(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Entries that differ between the reset catalog and a published-then-reset catalog; empty when sound."""
    run = new_run_dir(spark, "reset_roundtrip_check")
    catalog = T.catalog(spark, data_dir)
    a = V.reset_variants(catalog, T.lineage(spark, data_dir))
    new_catalog, new_lineage = publish(spark, data_dir, seed, run)
    b = V.reset_variants(new_catalog, new_lineage)
    return CR.row_differences(a, b.select(*a.columns))


def full_refresh_run(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH,
                     run_dir: str | None = None) -> DataFrame:
    """Reset, generate, assign effects, publish and re-roll; rows written per table.

    The loot tables are re-rolled against the new lineage, each from its
    snapshot (the given loot tables), and stored as the epoch's version. The
    inputs are never modified, so after a failure the job can be run again,
    also into the same ``run_dir``: it resets from the same inputs and
    publishes new versions with identical content. With ``data_dir`` as
    ``run_dir``, each run takes the catalog and lineage of the one before it;
    the loot tables are always re-rolled from their snapshot.
    """
    run = run_dir or new_run_dir(spark, "full_refresh_run")
    new_catalog, new_lineage = publish(spark, data_dir, seed, run)
    snapshot = T.loot_tables(spark, data_dir)
    counts = [("item_template", new_catalog.count()), ("variable_loot_ref", new_lineage.count())]
    for label, name in preset.LOOT_TABLES.items():
        own = snapshot.filter(F.col("loot_table") == label)
        table = VersionedTable(f"{run}/{name}")
        table.write(RR.daily_reroll(own, new_lineage, seed, epoch).drop("loot_table"), _run_version(seed, epoch))
        counts.append((name, table.read(spark).count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
