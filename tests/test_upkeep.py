"""Jobs that keep what players own, on hand-made rows, and what they leave untouched."""

from __future__ import annotations

import uuid
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from varforge import preset
from varforge.jobs import live, loot, upkeep
from varforge.operators.arrivals import first_arrivals
from varforge.operators.perturb import scale_columns
from varforge.plans import upkeep as U
from varforge.plans.drop_directory import drop_directory
from varforge.plans.drop_rates import loot_drop_rate_by_variant
from varforge.sources import tables as T
from varforge.sources.database import content_sum
from varforge.sources.game import CATALOG, LINEAGE, GameDatabase
from varforge.sources.store import list_names
from varforge.streaming.drops import remap_drops


def eligible(spark, sf, *entries):
    """Catalog rows in scope under the given keys."""
    row = T.read_table(spark, sf, "item_template").filter("class = 4").limit(1)
    row = row.withColumns({"itemlevel": F.lit(250), "name": F.lit("Plain Helm"), "requiredreputationfaction": F.lit(0)})
    return row.drop("entry").crossJoin(spark.createDataFrame([(e,) for e in entries], "entry BIGINT")).select(*row.columns)


def test_gaps_get_keys_by_value_then_entry(spark, sf0001):
    lineage = spark.createDataFrame([(v, 100 + v, 1) for v in range(50) if v not in (3, 7)] + [(0, 500, 2), (7, 501, 99)],
                                    "value INT, new_entry BIGINT, entry BIGINT")
    got = sorted(tuple(r) for r in U.missing_variants(eligible(spark, sf0001, 1, 2, 3), lineage).select("new_entry", "value", "entry").collect())
    gaps = sorted((v, e) for e in (1, 2, 3) for v in range(50) if not (e == 1 and v not in (3, 7)) and (e, v) != (2, 0))
    assert got == [(501 + 2 + i, v, e) for i, (v, e) in enumerate(gaps)]


def test_adding_variants_twice_adds_nothing(spark, sf0001):
    name = f"twice_{uuid.uuid4().hex[:8]}"
    first = upkeep.add_missing_variants(spark, sf0001, database=name)
    given = T.read_table(spark, sf0001, "item_template")
    game = GameDatabase(name, f"{spark.conf.get('spark.checkpoint.dir')}/again-{uuid.uuid4().hex[:8]}")
    catalog = game.read(spark, CATALOG)
    added = first.filter("added").count()
    assert added and catalog.count() == given.count() + added
    assert content_sum(catalog.filter("run = 'given'").select(*given.columns)) == content_sum(given)
    assert catalog.filter("run <> 'given' AND class = 2 AND (spellid_1 > 0 OR spellid_2 > 0 OR spellid_3 > 0)").count() > 0
    lineage = game.read(spark, LINEAGE).count()
    upkeep.complete_variants(spark, game)
    assert (game.read(spark, CATALOG).count(), game.read(spark, LINEAGE).count()) == (given.count() + added, lineage)


def test_replaced_items_overlap(spark):
    # Item 10 becomes 20 while 20 becomes 30; a made-up inventory holds both.
    inventory = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (1, 5), (1, 6)], "character_guid INT, item BIGINT")
    changes = spark.createDataFrame([(1, 10, 20), (1, 20, 30), (1, 6, None)], "character_guid INT, old_item BIGINT, new_item BIGINT")
    got = sorted((r.character_guid, r.item or 0) for r in U.replace_items(inventory, changes).collect())
    assert got == [(1, 0), (1, 5), (1, 20), (1, 30), (1, 30), (2, 10)]


def test_carry_over_outcomes(spark, sf0001):
    catalog = eligible(spark, sf0001, 1, 2).unionByName(eligible(spark, sf0001, 3).withColumn("itemlevel", F.lit(1)))
    lineage = spark.createDataFrame([(4, 11, 1), (0, 12, 2), (1, 13, 3), (1, 14, 9)], "value INT, new_entry BIGINT, entry BIGINT")
    owned = spark.createDataFrame([(7, i, e, v, 1) for v, i, e in map(tuple, lineage.collect())], "character_guid INT, old_item BIGINT, entry BIGINT, value INT, drops BIGINT")
    got = {r.old_item: (r.new_item, r.outcome) for r in U.carry_over(owned, catalog, lineage).collect()}
    assert got == {11: (3 + 1 + 4 * 2 + 1, "variant"), 12: (3 + 1 + 2, "variant"), 13: (3, "original"), 14: (None, "lost")}


def test_rolls_with_ties_nulls_and_zeros(spark, sf0001):
    zero = {c: F.lit(0).cast(t) for c, t in T.read_table(spark, sf0001, "item_template").dtypes if c in preset.JITTER_COLUMNS}
    rows = eligible(spark, sf0001, 1, 2, 11, 12, 13, 14, 21).withColumns(zero)
    rows = rows.withColumn("armor", F.element_at(F.create_map(*map(F.lit, (1, 100, 2, 0, 11, 110, 12, 110, 13, 90, 21, 5))), F.col("entry").cast("int")))
    rows = rows.withColumn("dmg_max1", F.when(F.col("entry") == 1, 2.0).when(F.col("entry") == 13, 3.0))
    lineage = spark.createDataFrame([(0, 11, 1), (1, 12, 1), (2, 13, 1), (3, 14, 1), (4, 15, 1), (0, 21, 2)], "value INT, new_entry BIGINT, entry BIGINT")
    got = {r.new_entry: tuple(r)[3:] for r in U.rank_rolls(U.variant_rolls(rows, lineage)).collect()}
    assert got == {11: (1, 0, 1.1, 2), 12: (1, 0, 1.1, 2), 13: (1, 1, 1.2, 1), 14: (0, 0, None, None), 21: (0, 0, None, None)}


def test_directory_with_circle_missing_list_and_chain(spark):
    rows = [("creature", 1, 0, 10), ("creature", 1, 100, 100), ("creature", 2, 105, 105), ("creature", 3, 999, 999),
            *[("reference", n, n + 1, n + 1) for n in range(100, 105)], ("reference", 105, 100, 100), ("reference", 105, 0, 50),
            ("reference", 103, 0, 10), ("reference", 101, 104, 104), ("reference", 105, 0, 50)]
    loot_rows = spark.createDataFrame(rows, "loot_table STRING, entry INT, reference INT, original_item INT").withColumn("item", F.col("original_item") + 1)
    got = sorted(tuple(r) for r in drop_directory(loot_rows, lambda df: df.checkpoint()).collect())
    assert got == [(1, 10, 11, 0), (1, 50, 51, 4), (2, 10, 11, 5), (2, 50, 51, 1)]


def test_whole_numbers_scale_exactly(spark):
    cases = [(5, 1, 2), (7, 1, 2), (-5, 1, 2), (-7, 1, 2), (5, -1, 2), (2 ** 31 - 1, 2 ** 31 - 1, 2 ** 31 - 3), (2 ** 31 - 1, 2 ** 31 - 2, 2), (1, 1, 3), (0, 5, 7)]
    df = spark.createDataFrame([(*c, 1.5) for c in cases], "v INT, n INT, o INT, d DOUBLE")
    got = scale_columns(df, {"v": (F.col("n"), F.col("o")), "d": (F.lit(3), F.lit(2))}).collect()
    assert [r.v for r in got] == [round(Fraction(v * n, o)) for v, n, o in cases] and {r.d for r in got} == {2.25}
    assert scale_columns(df.limit(1), {"v": (F.lit(1), F.lit(0))}).first().v is None


def test_patch_leaves_other_classes_and_percent_100_changes_nothing(spark, sf0001):
    name = f"patch_{uuid.uuid4().hex[:8]}"
    given = T.read_table(spark, sf0001, "item_template")
    changed = upkeep.apply_catalog_patch(spark, sf0001, percent=150, database=name)
    table = GameDatabase(name, "").read(spark, CATALOG).select(*given.columns)
    keys = changed.select("entry")
    assert content_sum(table.join(keys, "entry", "left_anti")) == content_sum(given.join(keys, "entry", "left_anti"))
    columns = ["entry", *preset.JITTER_COLUMNS]
    assert content_sum(table.join(keys, "entry", "left_semi").select(*columns)) == content_sum(changed.select(*columns))
    folders = {f.split("/class=")[0] for f in table.filter("class <> 4").inputFiles()}
    assert len(folders) == 1 and not any(f.startswith(tuple(folders)) for f in table.filter("class = 4").inputFiles())
    same = upkeep.apply_catalog_patch(spark, sf0001, percent=100)
    assert content_sum(same.select(*columns)) == content_sum(given.join(same.select("entry"), "entry", "left_semi").select(*columns))


def test_season_before_the_schedule(spark, sf0001):
    with pytest.raises(ValueError):
        upkeep.season_rollover(spark, sf0001, start="01-11-2023 000000")


def test_lineage_follows_the_catalog_after_a_stop(spark, sf0001, monkeypatch):
    game = GameDatabase.attach(spark, sf0001, "stopped")
    live.publish_run(spark, game, 1)
    lineage = game.table(LINEAGE)
    first, where = content_sum(game.lineage(spark)), lineage.location(spark)
    switch = type(lineage).switch
    monkeypatch.setattr(type(lineage), "switch", lambda self, s, v: 1 / 0 if self.name == lineage.name else switch(self, s, v))
    with pytest.raises(ZeroDivisionError):
        live.publish_run(spark, game, 2)
    assert lineage.location(spark) == where and content_sum(game.lineage(spark)) == first
    assert live.describe_stage(spark, game, game.read(spark, CATALOG).limit(0))[1:3] == (first[0], first[0])


def test_days_belong_to_their_lineage(spark, sf0001, tmp_path):
    loot.reroll_epochs(spark, sf0001, 3, 4, out_dir=str(tmp_path))
    days = loot.reroll_epochs(spark, sf0001, 4, 5, out_dir=str(tmp_path), rewrite=True)
    (version,) = list_names(spark, f"{tmp_path}/seed=42")
    stored = spark.read.parquet(f"{tmp_path}/seed=42/{version}")
    rows = T.loot_tables(spark, sf0001).count()
    assert {r.epoch: r["count"] for r in stored.groupBy("epoch").count().collect()} == {3: rows, 4: rows, 5: rows}
    assert days.count() == 2 * rows


def test_lineage_comes_back_from_the_catalog(spark, sf0001):
    originals = eligible(spark, sf0001, 1, 2, 3).withColumn("name", F.when(F.col("entry") == 3, None).otherwise(F.concat_ws(" ", F.lit("Helm"), "entry")))
    lineage = spark.createDataFrame([(v, 100 + 3 * v + e, e) for v in range(50) for e in (1, 2, 3)], "value INT, new_entry BIGINT, entry BIGINT")
    copies = originals.join(lineage, "entry").drop("entry", "value").withColumnRenamed("new_entry", "entry").withColumn("armor", F.col("entry").cast("int"))
    catalog = originals.unionByName(copies).filter("entry <> 105")  # one variant of the second original is missing
    got = {(r.new_entry, r.entry): r.value for r in U.recover_lineage(catalog).collect()}
    assert got == {(r.new_entry, r.entry): None if r.entry == 2 else r.value for r in lineage.collect() if r.new_entry != 105}


def test_every_remapped_drop_is_counted_once(spark, sf0001):
    drops, loot_rows, lineage = T.drops(spark, sf0001), T.loot_tables(spark, sf0001), T.lineage(spark, sf0001)
    moved = remap_drops(first_arrivals(drops), loot_rows, lineage, 42).filter("item <> original_item").count()
    rates = loot_drop_rate_by_variant(drops, loot_rows, lineage, 42).agg(F.sum("drops"), F.min("value"), F.max("value"), F.min("loot_rows")).first()
    assert rates[0] == moved > 0 and 1 <= rates[1] <= rates[2] <= 49 and rates[3] > 0
