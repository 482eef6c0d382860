"""Every query with a SQL statement of its result matches DuckDB row for row."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from varforge.jobs import catalog, drops, live, loot, streams, upkeep, variants
from varforge.plans import catalog_reports as CR
from varforge.plans import drop_directory as DD
from varforge.plans import drop_rates
from varforge.plans import drop_reports as DR
from varforge.plans import loot_reports as LR
from varforge.plans import reroll as RR
from varforge.plans import upkeep as U
from varforge.plans import variant_checks as VC
from varforge.plans import variants as V
from varforge.streaming import drops as SD
from varforge.streaming import upgrades

CASES = {
    "validate_catalog": (catalog.validate_catalog, CR.VALIDATE_CATALOG_SQL),
    "eligible_items": (catalog.eligible_items, CR.ELIGIBLE_ITEMS_SQL),
    "eligibility_reasons": (catalog.eligibility_reasons, CR.ELIGIBILITY_REASONS_SQL),
    "name_excluded_items": (catalog.name_excluded_items, CR.NAME_EXCLUDED_ITEMS_SQL),
    "variant_volume_forecast": (catalog.variant_volume_forecast, CR.VARIANT_VOLUME_FORECAST_SQL),
    "duplicate_item_names": (catalog.duplicate_item_names, CR.DUPLICATE_ITEM_NAMES_SQL),
    "weapon_dps_by_subclass": (catalog.weapon_dps_by_subclass, CR.WEAPON_DPS_BY_SUBCLASS_SQL),
    "unknown_effect_spells": (catalog.unknown_effect_spells, CR.UNKNOWN_EFFECT_SPELLS_SQL),
    "marker_rate_slots": (catalog.marker_rate_slots, CR.MARKER_RATE_SLOTS_SQL),
    "validate_effect_pool": (catalog.validate_effect_pool, CR.VALIDATE_EFFECT_POOL_SQL),
    "variant_directory": (catalog.variant_directory, CR.VARIANT_DIRECTORY_SQL),
    "lineage_completeness": (catalog.lineage_completeness, CR.LINEAGE_COMPLETENESS_SQL),
    "orphan_lineage": (catalog.orphan_lineage, CR.ORPHAN_LINEAGE_SQL),
    "plan_variant_keys": (variants.plan_variant_keys, V.PLAN_VARIANT_KEYS_SQL),
    "generate_variants": (variants.generate_variants, V.GENERATE_VARIANTS_SQL),
    "reset_variants": (variants.reset_variants, V.RESET_VARIANTS_SQL),
    "assign_effects": (variants.assign_effects, V.ASSIGN_EFFECTS_SQL),
    "effect_flag_rates": (variants.effect_flag_rates, VC.EFFECT_FLAG_RATES_SQL),
    "effect_pick_uniformity": (variants.effect_pick_uniformity, VC.EFFECT_PICK_UNIFORMITY_SQL),
    "effect_chance_calibration": (variants.effect_chance_calibration, VC.EFFECT_CHANCE_CALIBRATION_SQL),
    "publish_variants": (variants.publish_variants, V.PUBLISH_VARIANTS_SQL),
    "catalog_version_diff": (variants.catalog_version_diff, V.CATALOG_VERSION_DIFF_SQL),
    "weapon_effect_summary": (variants.weapon_effect_summary, VC.WEAPON_EFFECT_SUMMARY_SQL),
    "variant_stat_drift": (variants.variant_stat_drift, VC.VARIANT_STAT_DRIFT_SQL),
    "full_refresh_run": (variants.full_refresh_run, V.FULL_REFRESH_RUN_SQL),
    "reset_roundtrip_check": (variants.reset_roundtrip_check, V.RESET_ROUNDTRIP_CHECK_SQL),
    "reroll_catalog_consistency": (loot.reroll_catalog_consistency, RR.REROLL_CATALOG_CONSISTENCY_SQL),
    "inverted_damage_variants": (variants.inverted_damage_variants, VC.INVERTED_DAMAGE_VARIANTS_SQL),
    "variant_factor_summary": (variants.variant_factor_summary, VC.VARIANT_FACTOR_SUMMARY_SQL),
    "socket_fill_rates": (variants.socket_fill_rates, VC.SOCKET_FILL_RATES_SQL),
    "refresh_live_tables": (live.refresh_live_tables, live.REFRESH_LIVE_TABLES_SQL),
    "successive_runs": (live.successive_runs, live.SUCCESSIVE_RUNS_SQL),
    "add_missing_variants": (upkeep.add_missing_variants, U.ADD_MISSING_VARIANTS_SQL),
    "carry_over_owned_variants": (upkeep.carry_over_owned_variants, U.CARRY_OVER_OWNED_VARIANTS_SQL),
    "variant_roll_ranking": (upkeep.variant_roll_ranking, U.VARIANT_ROLL_RANKING_SQL),
    "apply_catalog_patch": (upkeep.apply_catalog_patch, U.APPLY_CATALOG_PATCH_SQL),
    "recover_lost_lineage": (upkeep.recover_lost_lineage, U.RECOVER_LOST_LINEAGE_SQL),
    "season_rollover": (upkeep.season_rollover, upkeep.SEASON_ROLLOVER_SQL),
    "daily_drop_directory": (loot.daily_drop_directory, DD.DAILY_DROP_DIRECTORY_SQL),
    "loot_drop_rate_by_variant": (drops.loot_drop_rate_by_variant, drop_rates.LOOT_DROP_RATE_BY_VARIANT_SQL),
    "snapshot_loot_tables": (loot.snapshot_loot_tables, LR.SNAPSHOT_LOOT_TABLES_SQL),
    "restore_loot_tables": (loot.restore_loot_tables, LR.RESTORE_LOOT_TABLES_SQL),
    "daily_reroll": (loot.daily_reroll, RR.DAILY_REROLL_SQL),
    "single_remap_pass": (loot.single_remap_pass, RR.SINGLE_REMAP_PASS_SQL),
    "iterative_remap_passes": (loot.iterative_remap_passes, RR.ITERATIVE_REMAP_PASSES_SQL),
    "remap_until_settled": (loot.remap_until_settled, RR.REMAP_UNTIL_SETTLED_SQL),
    "reroll_epochs": (loot.reroll_epochs, RR.REROLL_EPOCHS_SQL),
    "remap_hit_rate": (loot.remap_hit_rate, RR.REMAP_HIT_RATE_SQL),
    "variant_choice_uniformity": (loot.variant_choice_uniformity, RR.VARIANT_CHOICE_UNIFORMITY_SQL),
    "reroll_epoch_diff": (loot.reroll_epoch_diff, RR.REROLL_EPOCH_DIFF_SQL),
    "merge_reroll_into_live": (loot.merge_reroll_into_live, RR.MERGE_REROLL_INTO_LIVE_SQL),
    "loot_items_with_variants": (loot.loot_items_with_variants, LR.LOOT_ITEMS_WITH_VARIANTS_SQL),
    "validate_loot_tables": (loot.validate_loot_tables, LR.VALIDATE_LOOT_TABLES_SQL),
    "duplicate_loot_rows": (loot.duplicate_loot_rows, LR.DUPLICATE_LOOT_ROWS_SQL),
    "loot_item_skew": (loot.loot_item_skew, LR.LOOT_ITEM_SKEW_SQL),
    "creature_loot_summary": (loot.creature_loot_summary, LR.CREATURE_LOOT_SUMMARY_SQL),
    "dedup_drops": (drops.dedup_drops, DR.DEDUP_DROPS_SQL),
    "character_variant_collection": (drops.character_variant_collection, DR.CHARACTER_VARIANT_COLLECTION_SQL),
    "first_drop_per_variant": (drops.first_drop_per_variant, DR.FIRST_DROP_PER_VARIANT_SQL),
    "unknown_drop_items": (drops.unknown_drop_items, DR.UNKNOWN_DROP_ITEMS_SQL),
    "drops_per_map_day": (drops.drops_per_map_day, DR.DROPS_PER_MAP_DAY_SQL),
    "item_drop_trend": (drops.item_drop_trend, DR.ITEM_DROP_TREND_SQL),
    "drop_source_breakdown": (drops.drop_source_breakdown, DR.DROP_SOURCE_BREAKDOWN_SQL),
    "late_drop_report": (drops.late_drop_report, DR.LATE_DROP_REPORT_SQL),
    "drops_per_base_item": (drops.drops_per_base_item, DR.DROPS_PER_BASE_ITEM_SQL),
    "top_items_per_day": (drops.top_items_per_day, DR.TOP_ITEMS_PER_DAY_SQL),
    "stream_dedup_drops": (streams.stream_dedup_drops, SD.STREAM_DEDUP_DROPS_SQL),
    "stream_drop_archive": (streams.stream_drop_archive, SD.STREAM_DROP_ARCHIVE_SQL),
    "stream_drop_validation": (streams.stream_drop_validation, SD.STREAM_DROP_VALIDATION_SQL),
    "stream_late_drop_quarantine": (streams.stream_late_drop_quarantine, SD.STREAM_LATE_DROP_QUARANTINE_SQL),
    "stream_daily_drop_counts": (streams.stream_daily_drop_counts, SD.STREAM_DAILY_DROP_COUNTS_SQL),
    "stream_upgrade_alerts": (streams.stream_upgrade_alerts, upgrades.STREAM_UPGRADE_ALERTS_SQL),
    "remap_drop_stream": (streams.remap_drop_stream, SD.REMAP_DROP_STREAM_SQL),
    "stream_variant_drop_counts": (streams.stream_variant_drop_counts, SD.STREAM_VARIANT_DROP_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    con = duck(data_dir)
    expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert_same_rows(df.collect(), expected, f"{name} on {folder}")
