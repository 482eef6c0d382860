"""Invariants of the end-to-end jobs and distribution checks at fixed seeds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from varforge import preset
from varforge.jobs import loot, variants
from varforge.plans import variants as V
from varforge.sources import tables as T


def test_generated_keys_are_dense_and_unique(spark, sf001):
    out = variants.plan_variant_keys(spark, sf001)
    stats = out.agg(F.min("new_entry"), F.max("new_entry"), F.countDistinct("new_entry"), F.count("*")).first()
    cands = spark.read.parquet(T.table_path(sf001, "item_template")).join(
        T.lineage(spark, sf001).select(F.col("new_entry").alias("entry")), "entry", "left_anti")
    m = cands.agg(F.max("entry")).first()[0]
    n = stats[3] // preset.VARIANTS
    assert stats[3] == stats[2] and stats[0] == m + 2 and stats[1] == m + 1 + 50 * n


def test_variants_keep_unlisted_columns(spark, sf001):
    catalog = T.catalog(spark, sf001)
    wide = V.generate_variants(catalog, T.lineage(spark, sf001), 3)
    shaped = V.variants_as_catalog(wide, catalog.columns)
    assert shaped.columns == catalog.columns
    joined = wide.select("new_entry", "entry").join(shaped.withColumnRenamed("entry", "new_entry"), "new_entry")
    orig = catalog.select("entry", *[F.col(c).alias(f"o_{c}") for c in ("name", "displayid", "description", "spellid_1")])
    rows = joined.join(orig, "entry").collect()
    assert rows and all(r.name == r.o_name and r.displayid == r.o_displayid and r.description == r.o_description
                        and r.spellid_1 == r.o_spellid_1 for r in rows)


def test_full_refresh_counts_and_rerun_identical(spark, sf001):
    first = {r.table_name: r.row_count for r in variants.full_refresh_run(spark, sf001).collect()}
    second = {r.table_name: r.row_count for r in variants.full_refresh_run(spark, sf001).collect()}
    assert first == second
    catalog = T.catalog(spark, sf001)
    old = T.lineage(spark, sf001)
    eligible = V.eligible_items(catalog, old).count()
    kept = catalog.join(old.select(F.col("new_entry").alias("entry")), "entry", "left_anti").count()
    assert first["item_template"] == kept + 50 * eligible
    assert first["variable_loot_ref"] == 50 * eligible
    assert first["creature_loot_template"] == T.loot_table(spark, sf001, "creature").count()
    assert first["reference_loot_template"] == T.loot_table(spark, sf001, "reference").count()


def test_reset_undoes_publish(spark, sf001):
    assert variants.reset_roundtrip_check(spark, sf001).count() == 0


def test_catalog_diff_expectation(spark, sf001):
    diff = {r["class"]: r for r in variants.catalog_version_diff(spark, sf001).collect()}
    catalog = T.catalog(spark, sf001)
    old = T.lineage(spark, sf001)
    removed = {r["class"]: r["count"] for r in catalog.join(
        old.select(F.col("new_entry").alias("entry")), "entry", "left_semi").groupBy("class").count().collect()}
    added = {r["class"]: r["count"] * 50 for r in V.eligible_items(catalog, old).groupBy("class").count().collect()}
    for cls, row in diff.items():
        assert row.removed == removed.get(cls, 0) and row.added == added.get(cls, 0) and row.changed == 0


def test_effect_flags_within_five_sigma(spark, sf001):
    rows = variants.effect_flag_rates(spark, sf001).collect()
    enriched = variants.assign_effects(spark, sf001)
    var = enriched.select(sum(((1 - F.col("threshold").cast("double")) * F.col("threshold").cast("double"))
                              for _ in range(5)).alias("v")).agg(F.sum("v")).first()[0] or 0.0
    flags = sum(r.flags for r in rows)
    expected = sum(r.expected for r in rows)
    assert abs(flags - expected) <= 5 * var ** 0.5 + 1e-9


def test_effect_picks_uniform(spark, sf001):
    rows = variants.effect_pick_uniformity(spark, sf001).collect()
    total = sum(r.picks for r in rows)
    assert len(rows) == 86 and total > 0
    for r in rows:
        assert abs(r.picks - total / 86) <= 5 * (total / 86) ** 0.5
        if r.picks:
            assert 1 / r.power <= r.min_rate and r.max_rate < 4 / r.power


def test_remap_rates(spark, sf001):
    p = 1 - (48 / 49) ** 490
    for r in loot.remap_hit_rate(spark, sf001).collect():
        assert r.value_zero == 0
        if r.eligible:
            assert abs(r.remapped / r.eligible - p) <= 5 * (p * (1 - p) / r.eligible) ** 0.5 + 1 / r.eligible


def test_remap_until_settled_settles_all(spark, sf001):
    rows = loot.remap_until_settled(spark, sf001).collect()
    lineage = {(r.entry, r.new_entry): r.value for r in T.lineage(spark, sf001).collect()}
    originals = {e for e, _ in lineage}
    for r in rows:
        if r.original_item in originals:
            assert r.pass_no is not None and lineage[(r.original_item, r.item)] in range(1, 50)
        else:
            assert r.pass_no is None and r.item == r.original_item


def test_merge_is_idempotent(spark, sf001):
    snapshot = T.loot_tables(spark, sf001)
    lineage = T.lineage(spark, sf001)
    from varforge.plans import reroll as RR
    live = RR.daily_reroll(snapshot, lineage, 42, 29)
    target = RR.daily_reroll(snapshot, lineage, 42, 30)
    changes = loot.merge_reroll_into_live(spark, sf001)
    once = loot.apply_changes(live, changes)
    twice = loot.apply_changes(once, changes)
    assert once.exceptAll(target).count() == 0 and target.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_reroll_epochs_rerun_fills_missing_days(spark, sf001, tmp_path):
    out = str(tmp_path / "by_epoch")
    a = loot.reroll_epochs(spark, sf001, 10, 11, out_dir=out)
    b = loot.reroll_epochs(spark, sf001, 10, 13, out_dir=out)
    assert a.exceptAll(b.filter(F.col("epoch") <= 11)).count() == 0
    assert sorted(r.epoch for r in b.select("epoch").distinct().collect()) == [10, 11, 12, 13]


def test_reroll_epochs_keep_seeds_and_stopped_days_apart(spark, sf0001, tmp_path):
    out = str(tmp_path / "by_epoch")
    first = loot.reroll_epochs(spark, sf0001, 10, 11, seed=1, out_dir=out)
    other = loot.reroll_epochs(spark, sf0001, 10, 11, seed=2, out_dir=out)
    assert first.exceptAll(other).count() > 0
    # A stopped write leaves a folder that no version names.
    (tmp_path / "by_epoch" / "seed=1" / "v=epoch12-half").mkdir()
    more = loot.reroll_epochs(spark, sf0001, 10, 12, seed=1, out_dir=out)
    assert more.filter("epoch = 12").count() == more.filter("epoch = 11").count() > 0
    again = loot.reroll_epochs(spark, sf0001, 11, 11, seed=1, out_dir=out, rewrite=True)
    assert again.exceptAll(first).count() == 0 and again.count() == first.filter("epoch = 11").count()


def test_second_backup_to_the_same_place_fails(spark, sf0001, tmp_path):
    loot.snapshot_loot_tables(spark, sf0001, str(tmp_path / "backup"))
    with pytest.raises(Exception, match="exists"):
        loot.snapshot_loot_tables(spark, sf0001, str(tmp_path / "backup"))


def test_items_that_never_settle_are_an_error(spark, sf0001, tmp_path):
    rows = loot.T.loot_table(spark, sf0001, "creature")
    item = rows.filter("reference = 0").first()["item"]
    for label in ("creature", "reference"):
        loot.T.loot_table(spark, sf0001, label).write.parquet(loot.T.table_path(str(tmp_path), f"{label}_loot_template"))
    spark.createDataFrame([(0, 1, item)], "value INT, new_entry BIGINT, entry BIGINT").write.parquet(
        loot.T.table_path(str(tmp_path), "variable_loot_ref"))
    with pytest.raises(ValueError, match="never settles"):
        loot.remap_until_settled(spark, str(tmp_path))


def test_first_run_needs_no_lineage(spark, sf0001, tmp_path):
    for name in ("item_template", "proc_spell"):
        T.read_table(spark, sf0001, name).write.parquet(T.table_path(str(tmp_path), name))
    assert T.lineage(spark, str(tmp_path)).count() == 0
    from varforge.jobs import variants
    assert variants.generate_variants(spark, str(tmp_path)).count() > 0


def test_large_pool_gives_the_same_effects(spark, sf0001, monkeypatch):
    from varforge import preset
    from varforge.jobs import variants
    small = variants.assign_effects(spark, sf0001).collect()
    monkeypatch.setattr(preset, "BROADCAST_POOL_ROWS", 10)
    assert sorted(map(str, small)) == sorted(map(str, variants.assign_effects(spark, sf0001).collect()))


def test_reroll_consistency_finds_unpublished_variant(spark):
    from varforge.plans.loot_reports import reroll_catalog_consistency
    from varforge.plans.reroll import daily_reroll
    loot_rows = spark.createDataFrame(
        [("creature", e, 5, 0, 10.0, 0, 1, 0, 1, 1, None) for e in range(200)],
        "loot_table STRING, entry BIGINT, item BIGINT, reference BIGINT, chance DOUBLE, questrequired INT, "
        "lootmode INT, groupid INT, mincount INT, maxcount INT, comment STRING")
    lineage = spark.createDataFrame([(v, 500 + v, 5) for v in range(50)], "value INT, new_entry BIGINT, entry BIGINT")
    catalog = spark.createDataFrame([(5,)] + [(500 + v,) for v in range(50) if v != 7], "entry BIGINT")
    out = reroll_catalog_consistency(daily_reroll(loot_rows, lineage, 42, 30), catalog).collect()
    assert out and all(r.item == 507 and r.original_item == 5 for r in out)
    full = spark.createDataFrame([(5,)] + [(500 + v,) for v in range(50)], "entry BIGINT")
    assert reroll_catalog_consistency(daily_reroll(loot_rows, lineage, 42, 30), full).count() == 0


def test_weapon_effect_summary_matches_rows(spark, sf001):
    from varforge.plans.variant_checks import weapon_effect_summary
    enriched = V.assign_effects(V.generate_variants(T.catalog(spark, sf001), T.lineage(spark, sf001), 42),
                                T.effect_pool(spark, sf001), 42)
    rows = enriched.collect()
    slots = {}
    for r in rows:
        for i in range(1, 6):
            sid = getattr(r, f"spellid_{i}")
            if sid:
                slots.setdefault((r.subclass, sid), []).append((r.new_entry, getattr(r, f"spellppmrate_{i}")))
    got = {(r.subclass, r.spell_id): r for r in weapon_effect_summary(enriched).collect()}
    assert set(got) == set(slots)
    for k, items in slots.items():
        rates = [x for _, x in items if x is not None]
        assert got[k].slots == len(items) and got[k].weapons == len({e for e, _ in items})
        if rates:
            assert abs(got[k].mean_rate - sum(rates) / len(rates)) < 1e-9


def test_variant_stat_drift_matches_rows(spark, sf001):
    from varforge.plans.variant_checks import variant_stat_drift, variants_with_originals
    rows = variants_with_originals(T.catalog(spark, sf001), T.lineage(spark, sf001), 42, preset.JITTER_COLUMNS).collect()
    expect = {}
    for r in rows:
        for c in preset.JITTER_COLUMNS:
            o = getattr(r, f"orig_{c}")
            if o is not None and o > 0:
                expect.setdefault((r.entry, c), []).append(getattr(r, c) / o)
    got = {(r.entry, r.column_name): r for r in variant_stat_drift(T.catalog(spark, sf001), T.lineage(spark, sf001), 42).collect()}
    assert set(got) == set(expect)
    for k, ratios in expect.items():
        assert got[k].variants == len(ratios) == 50
        assert abs(got[k].mean_ratio - sum(ratios) / len(ratios)) < 1e-9
        assert abs(got[k].drift - (got[k].mean_ratio - 1.05)) < 1e-12


def test_full_refresh_rerun_into_same_folder(spark, sf0001, tmp_path):
    from varforge.sources.store import VersionedTable
    run = str(tmp_path / "refresh")
    first = sorted(tuple(r) for r in variants.full_refresh_run(spark, sf0001, run_dir=run).collect())
    catalog_a = VersionedTable(f"{run}/item_template").read(spark)
    again = sorted(tuple(r) for r in variants.full_refresh_run(spark, sf0001, run_dir=run).collect())
    catalog_b = VersionedTable(f"{run}/item_template").read(spark)
    assert first == again
    assert catalog_a.exceptAll(catalog_b).count() == 0 and catalog_b.exceptAll(catalog_a).count() == 0


def test_top_items_with_few_shards_equals_sql(spark, sf001):
    from tests.compare import assert_same_rows
    from tests.conftest import duck
    from varforge.plans.drop_reports import TOP_ITEMS_PER_DAY_SQL, top_items_per_day
    got = top_items_per_day(T.drops(spark, sf001), top=10, shards=2)
    expected = duck(sf001).execute(f"SELECT {', '.join(got.columns)} FROM ({TOP_ITEMS_PER_DAY_SQL})").fetchall()
    assert_same_rows(got.collect(), expected, "top items with 2 shards")


def test_runs_follow_each_other_and_reset_restores_the_catalog(spark, sf0001):
    from varforge.jobs import variants
    from varforge.sources import tables as T
    folder = tempfile.mkdtemp(prefix="runs-")
    original = T.catalog(spark, sf0001).join(
        T.lineage(spark, sf0001).select(F.col("new_entry").alias("entry")), "entry", "left_anti").select(
        *T.catalog(spark, sf0001).columns)
    original.write.parquet(f"{folder}/item_template.parquet")
    for name in ("proc_spell", "creature_loot_template", "reference_loot_template"):
        T.read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    assert T.lineage(spark, folder).count() == 0
    sizes = []
    for seed in (1, 2):
        variants.full_refresh_run(spark, folder, seed=seed, run_dir=folder)
        sizes.append((T.catalog(spark, folder).count(), T.lineage(spark, folder).count()))
    assert sizes[0] == sizes[1] and sizes[0][0] == original.count() + sizes[0][1]
    variants.reset_variants(spark, folder, run_dir=folder)
    assert T.lineage(spark, folder).count() == 0
    restored = T.catalog(spark, folder)
    assert restored.count() == original.count() and restored.exceptAll(original).count() == 0
