"""Scope, keys, perturbation, effects and remapping on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.effects import update_from
from varforge.operators.keys import assign_variant_keys, global_rank
from varforge.operators.perturb import fill_with_probability, jitter_columns
from varforge.operators.remap import literal_passes, reroll
from varforge.operators.scope import PRESET_RULE, with_reasons
from varforge.plans import variants as V

ITEM = ("entry BIGINT, class INT, subclass INT, name STRING, quality INT, itemlevel INT, bonding INT, "
        "requiredlevel INT, requiredreputationfaction INT, dmg_min1 DOUBLE")


def _item(entry, cls=4, name="Plain Helm", quality=4, itemlevel=200, dmg=0.0, faction=0):
    return (entry, cls, 1, name, quality, itemlevel, 1, 70, faction, dmg)


def _eligible(spark, rows):
    df = with_reasons(spark.createDataFrame(rows, ITEM), PRESET_RULE)
    return {r.entry: r.eligible for r in df.collect()}


def test_kind_rule(spark):
    got = _eligible(spark, [_item(1, 2, dmg=5.0), _item(2, 2, dmg=5.1), _item(3, 4, dmg=0.0)])
    assert got == {1: False, 2: True, 3: True}


def test_level_rule(spark):
    rows = [_item(1, quality=2, itemlevel=199), _item(2, quality=2, itemlevel=200),
            _item(3, quality=3, itemlevel=115), _item(4, quality=3, itemlevel=116)]
    assert _eligible(spark, rows) == {1: False, 2: True, 3: True, 4: False}


def test_name_rule(spark):
    # Names made up for the test; the curly apostrophe and leading space must not match.
    names = ["GLADIATOR ring", "Chancellor's rod", "Old Chancellor's rod", None, "Chancellor’s rod",
             " Chancellor's rod", "Glâdiator band", "grand MARSHAL's plate"]
    got = _eligible(spark, [_item(i + 1, name=n) for i, n in enumerate(names)])
    assert [got[i + 1] for i in range(len(names))] == [False, False, True, False, True, True, True, False]


def test_null_values_fail_tests(spark):
    rows = [(1, None, 1, "x", 4, 200, 1, 70, 0, 10.0), (2, 4, 1, "x", 2, None, 1, 70, 0, 0.0),
            (3, 4, 1, "x", 4, 200, 1, 70, None, 0.0)]
    assert _eligible(spark, rows) == {1: False, 2: False, 3: False}


def test_dense_keys_example(spark):
    catalog = spark.createDataFrame([(7,), (9,), (100,)], "entry BIGINT")
    base = catalog.filter(F.col("entry") < 50)
    got = assign_variant_keys(base, catalog, n=2).select("value", "entry", "new_entry").collect()
    assert sorted(tuple(r) for r in got) == [(0, 7, 102), (0, 9, 103), (1, 7, 104), (1, 9, 105)]


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_any_bucketing(spark, buckets):
    keys = [k * 7 + (k % 5) * 1000 for k in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "entry BIGINT").repartition(5)
    got = {r.entry: r.rank for r in global_rank(df, "entry", buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_jitter_range_and_nulls(spark):
    rows = [(1, v, 100.0, 100.0, 40, None) for v in range(400)]
    df = spark.createDataFrame(rows, "entry BIGINT, value INT, dmg_min1 DOUBLE, dmg_max1 DOUBLE, armor INT, block INT")
    out = jitter_columns(df, ["dmg_min1", "dmg_max1", "armor", "block"], 1, ("entry", "value")).collect()
    assert all(90.0 <= r.dmg_min1 < 120.0 and 90.0 <= r.dmg_max1 < 120.0 for r in out)
    assert all(36 <= r.armor <= 48 and r.block is None for r in out)
    assert any(r.dmg_min1 > r.dmg_max1 for r in out)


def test_socket_fill(spark):
    rows = [(1, v, 2, 0, 0) for v in range(2000)] + [(2, v, None, 0, 0) for v in range(10)]
    df = spark.createDataFrame(rows, "entry BIGINT, value INT, socketcolor_1 INT, socketcolor_2 INT, socketcolor_3 INT")
    out = fill_with_probability(df, preset.SOCKET_FILLS, 5, ("entry", "value")).collect()
    ones = [r for r in out if r.entry == 1]
    assert all(r.socketcolor_1 == 2 for r in ones)
    assert {r.socketcolor_2 for r in ones} == {0, 4} and {r.socketcolor_3 for r in ones} == {0, 2}
    rate = sum(r.socketcolor_2 == 4 for r in ones) / len(ones)
    assert abs(rate - 0.2) < 5 * (0.16 / len(ones)) ** 0.5
    assert {r.socketcolor_1 for r in out if r.entry == 2} <= {None, 8}


def _weapons(spark, rows):
    schema = ("entry BIGINT, value INT, new_entry BIGINT, class INT, subclass INT, dmg_min1 DOUBLE, dmg_max1 DOUBLE, "
              "delay INT, " + ", ".join(f"spellid_{i} INT, spelltrigger_{i} INT, spellppmrate_{i} DOUBLE, "
                                       f"spellcooldown_{i} INT" for i in range(1, 6)))
    return spark.createDataFrame(rows, schema)


def _weapon_row(entry, value, dmg, delay, slot1=(0, 0, 0.0, -1)):
    return (entry, value, 1000 + entry * 100 + value, 2, 1, dmg, dmg, delay, *slot1, *([0, 0, 0.0, -1] * 4))


def test_effects_zero_delay_and_occupied_slots(spark):
    pool = spark.createDataFrame([("a", 11, 1), ("b", 12, 2), ("c", 13, 5)], "name STRING, spell_id INT, power INT")
    rows = [_weapon_row(1, v, 100.0, 2000, slot1=(555, 1, 1.5, 30000)) for v in range(300)]
    rows += [_weapon_row(2, v, 100.0, 0) for v in range(20)]
    rows += [_weapon_row(3, v, 100.0, 2000, slot1=(12, 1, 99.0, 10)) for v in range(5)]
    rows += [_weapon_row(4, v, 100.0, 2000, slot1=(777, 1, 99.0, 10)) for v in range(5)]
    out = V.assign_effects(_weapons(spark, rows), pool, 9).collect()
    for r in out:
        if r.entry == 1:
            assert (r.spellid_1, r.spelltrigger_1, r.spellppmrate_1, r.spellcooldown_1) == (555, 1, 1.5, 30000)
        if r.entry == 2:
            assert r.threshold is None and all(getattr(r, f"flag_{i}") == 0 for i in range(1, 6))
        if r.entry == 3:
            assert 1 / 2 <= r.spellppmrate_1 < 4 / 2 and r.spellcooldown_1 == 10
        if r.entry == 4:
            assert r.spellppmrate_1 is None
    new = [(getattr(r, f"spellid_{i}"), getattr(r, f"spellppmrate_{i}"), getattr(r, f"spelltrigger_{i}"),
            getattr(r, f"spellcooldown_{i}")) for r in out for i in range(2, 6) if getattr(r, f"flag_{i}") == 1]
    assert new, "some flags should be set"
    power = {11: 1, 12: 2, 13: 5}
    assert all(s in power and 1 / power[s] <= rate < 4 / power[s] and t == 2 and c == 100 for s, rate, t, c in new)


LOOT = "loot_table STRING, entry BIGINT, item BIGINT"


def _lineage(spark, originals):
    rows = [(v, o * 100 + v, o) for o in originals for v in range(50)]
    return spark.createDataFrame(rows, "value INT, new_entry BIGINT, entry BIGINT")


def test_reroll_keeps_rows_and_never_picks_zero(spark):
    loot = spark.createDataFrame([("creature", e, 5) for e in range(3000)] + [("reference", 1, 6), ("creature", 1, 6)]
                                 + [("creature", 7, 5)] * 3, LOOT)
    out = reroll(loot, _lineage(spark, [5]), 11, 3, with_detail=True).collect()
    assert len(out) == 3005
    assert all(r.item == r.original_item for r in out if r.original_item == 6)
    remapped = [r for r in out if r.item != r.original_item]
    assert all(r.item - 500 in range(1, 50) for r in remapped)
    assert len({r.item for r in out if r.entry == 7}) == 1
    assert len(remapped) >= 2990


def test_literal_pass_hit_share(spark):
    loot = spark.createDataFrame([("creature", e, 5) for e in range(6000)], LOOT)
    out = literal_passes(loot, _lineage(spark, [5]), 4, 2, passes=3).collect()
    n = len(out)
    p = 1 - (48 / 49) ** 49
    for j in (1, 2, 3):
        share = sum(r.pass_no == j for r in out) / n
        expect = p * (1 - p) ** (j - 1)
        assert abs(share - expect) < 5 * (expect * (1 - expect) / n) ** 0.5
    assert all(r.item - 500 in range(1, 50) for r in out if r.pass_no is not None)


def test_update_from_matched_null_overwrites(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k INT, v INT")
    changes = spark.createDataFrame([(1, None), (2, 21)], "k INT, v INT")
    got = sorted(tuple(r) for r in update_from(target, changes, "k", ["v"]).collect())
    assert got == [(1, None), (2, 21), (3, 30)]


def test_salted_join_equals_plain_join(spark):
    from varforge.operators.joins import salted_join
    big = spark.createDataFrame([(i, 5 if i % 3 else i % 7) for i in range(3000)], "id INT, k INT")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(6)], "k INT, v STRING")
    for how in ("left", "inner"):
        a = sorted(tuple(r) for r in salted_join(big, small, "k", how).select("id", "k", "v").collect())
        b = sorted(tuple(r) for r in big.join(small, "k", how).select("id", "k", "v").collect())
        assert a == b


def test_global_rank_when_range_bounds_are_sampled(spark):
    keys = spark.range(0, 400_000).select(((F.col("id") * 7919) % 1_000_003).alias("entry")).repartition(7)
    ranked = global_rank(keys, "entry", buckets=16)
    check = ranked.withColumn("ok", F.col("rank") == F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("entry")))
    assert check.filter(~F.col("ok")).count() == 0
    assert ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (400_000, 1, 400_000)


def test_variant_partition_sizing():
    from varforge.operators.keys import variant_partitions
    assert variant_partitions(20, 50, 200) == 20
    assert variant_partitions(0, 50, 200) == 1
    assert variant_partitions(10_000_000, 50, 2000) == 2000
    assert variant_partitions(100_000_000, 50, 2000) == 5000
