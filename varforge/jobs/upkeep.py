"""Jobs that change a published catalog and keep what players own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.epochs import epoch_of, parse_start
from varforge.operators.effects import indexed_pool, update_from
from varforge.operators.keys import assign_variant_keys
from varforge.operators.scope import candidates
from varforge.plans import reroll as RR
from varforge.plans import upkeep as U
from varforge.plans import variants as V
from varforge.session import new_run_dir
from varforge.sources import tables as T
from varforge.sources.database import append_rows, create_typed_table
from varforge.sources.game import CATALOG, LINEAGE, POOL, GameDatabase
from varforge.sources.store import insert_lenient, materialize

SEED = preset.DEFAULT_SEED
# The part of a stored catalog or lineage that holds what was there before.
GIVEN = "given"


def in_catalog_shape(variants: DataFrame, pool: DataFrame, seed, columns, published: DataFrame | None = None) -> DataFrame:
    """Perturbed variants as catalog rows, weapons with their effects."""
    weapon = F.coalesce(F.col("class") == preset.CLASS_WEAPON, F.lit(False))
    enriched = V.assign_effects(variants, pool, seed, indexed=indexed_pool(pool), published=published)
    return V.variants_as_catalog(variants.filter(~weapon), columns).unionByName(V.variants_as_catalog(enriched, columns))


def store_by_run(spark: SparkSession, data_dir: str, job: str, database: str | None = None, old_run: str = GIVEN) -> GameDatabase:
    """A database whose catalog and lineage are kept in one part per run, so that a run can be added or changed alone."""
    game = GameDatabase.attach(spark, data_dir, job, database, [POOL, *preset.LOOT_TABLES.values()])
    catalog, lineage = T.catalog(spark, data_dir), T.lineage(spark, data_dir)
    old = lineage.select(F.col("new_entry").alias("entry"), F.lit(old_run).alias("_run"))
    marked = catalog.join(old, "entry", "left").withColumn("run", F.coalesce("_run", F.lit(GIVEN))).select(*catalog.columns, "run")
    game.table(CATALOG).store(marked, ["run"])
    game.table(LINEAGE).store(lineage.withColumn("run", F.lit(old_run)), ["run"])
    return game


def complete_variants(spark: SparkSession, game: GameDatabase, seed=SEED) -> str:
    """Add the variants that eligible originals lack to a catalog stored by run; gives the new run's name.

    The lineage is extended first. Variants that a run before this one had listed, but not yet
    written when it stopped, are written now.
    """
    catalog, lineage, run = game.read(spark, CATALOG), game.read(spark, LINEAGE), f"added-{uuid.uuid4().hex[:8]}"
    columns = [c for c in catalog.columns if c != "run"]
    published = catalog.join(lineage.select(F.col("new_entry").alias("entry")), "entry", "left_semi")
    append_rows(U.missing_variants(catalog, lineage).withColumn("run", F.lit(run)), game.table(LINEAGE).name)
    listed = game.read(spark, LINEAGE).filter(F.col("run") != GIVEN).join(
        catalog.select(F.col("entry").alias("new_entry")), "new_entry", "left_anti").select("value", "new_entry", "entry")
    copies = catalog.select(*columns).join(listed, "entry")
    variants = materialize(V.perturb(copies, seed), game.table("variants").version_folder())
    added = in_catalog_shape(variants, game.read(spark, POOL), seed, columns, published)
    append_rows(added.withColumn("run", F.lit(run)), game.table(CATALOG).name)
    return run


def add_missing_variants(spark: SparkSession, data_dir: str, seed=SEED, database: str | None = None) -> DataFrame:
    """The lineage after every eligible original has got the variants it lacked; ``added`` marks the new ones.

    Catalog and lineage are stored as tables of a database; what was published is not written again
    when variants are added. See :func:`complete_variants` for later runs.
    """
    game = store_by_run(spark, data_dir, "add_missing_variants", database)
    complete_variants(spark, game, seed)
    return game.read(spark, LINEAGE).select("value", "new_entry", "entry", (F.col("run") != GIVEN).alias("added"))


def carry_over_owned_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each character's looted variants become in the next run, stored before that run deletes them.

    :func:`varforge.plans.upkeep.replace_items` applies the list to an inventory.
    """
    catalog, lineage = T.catalog(spark, data_dir), T.lineage(spark, data_dir)
    replaced = U.carry_over(U.owned_variants(T.drops(spark, data_dir), lineage), catalog, lineage)
    return materialize(replaced, f"{out_dir or new_run_dir(spark, 'carry_over_owned_variants')}/replacements")


def variant_roll_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published variant ranked by its roll among the variants of its original."""
    return U.rank_rolls(U.variant_rolls(T.catalog(spark, data_dir), T.lineage(spark, data_dir)))


def recover_lost_lineage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the lineage from the catalog alone, after it was lost.

    Variants with a number are stored as the new lineage, all others in a table for a person to decide on.
    """
    folder = out_dir or new_run_dir(spark, "recover_lost_lineage")
    found = materialize(U.recover_lineage(T.catalog(spark, data_dir)), f"{folder}/found")
    sure = materialize(found.filter("value IS NOT NULL"), T.table_path(folder, LINEAGE))
    return sure.unionByName(materialize(found.filter("value IS NULL"), f"{folder}/review"))


def apply_catalog_patch(spark: SparkSession, data_dir: str, item_class: int = preset.CLASS_ARMOR, percent: int = 110,
                        database: str | None = None) -> DataFrame:
    """Scale the originals of one item class; their variants follow and keep their rolls.

    The patch is stored in a table with the catalog's column types, which refuses others; values beyond a
    column's range take the nearest bound. The catalog is stored by class, and classes without a
    patched row are not touched.
    """
    lineage = T.lineage(spark, data_dir)
    game = GameDatabase.create(spark, "apply_catalog_patch", database)
    table, patch_table = game.table(CATALOG), game.table("balance_patch")
    catalog = table.store(T.catalog(spark, data_dir), ["class"])
    raw = U.balance_patch(candidates(catalog, lineage), item_class, percent)
    create_typed_table(spark, patch_table.name, catalog.select("entry", *preset.JITTER_COLUMNS).schema, patch_table.version_folder())
    append_rows(insert_lenient(raw, patch_table.read(spark).schema), patch_table.name)
    changed = materialize(U.patched_rows(catalog, lineage, patch_table.read(spark)), f"{game.folder}/changed")
    table.update_where(update_from(catalog, changed, "entry", preset.JITTER_COLUMNS), changed)
    return changed.select("entry", "original", *preset.JITTER_COLUMNS)


def season_rollover(spark: SparkSession, data_dir: str, seed=SEED, start: str = "13-11-2023 034500",
                    database: str | None = None) -> DataFrame:
    """Publish a new run and delete last run's variants, except those that a player has looted or a loot row names.

    ``start`` is the season's first moment in UTC, as day-month-year and hour-minute-second. One row per
    old and new variant with its fate and the loot rows that name it that day. The new run is
    appended to the stored catalog; of the rest, only the part with last run's variants is written again.
    """
    begin = F.to_utc_timestamp(parse_start(F.lit(start)), "UTC")
    epoch = spark.range(1).select(epoch_of(begin)).first()[0]
    if epoch is None:
        raise ValueError(f"the season starts before the schedule: {start}")
    run, old_run = f"season-{epoch}", "last-season"
    game = store_by_run(spark, data_dir, "season_rollover", database, old_run)
    catalog, lineage, loot = game.read(spark, CATALOG), game.read(spark, LINEAGE), T.loot_tables(spark, data_dir)
    columns = [c for c in catalog.columns if c != "run"]
    fates = materialize(U.season_fates(catalog, lineage, T.drops(spark, data_dir), loot, begin), f"{game.folder}/fates")

    taken = catalog.select("entry").unionByName(lineage.select(F.col("new_entry").alias("entry")))
    keyed = assign_variant_keys(V.eligible_items(catalog, lineage).select(*columns), taken)
    variants = materialize(V.perturb(keyed, seed), game.table("variants").version_folder())
    new = V.variant_lineage(variants)

    append_rows(new.withColumn("run", F.lit(run)), game.table(LINEAGE).name)
    deleted = fates.filter(~F.col("kept")).select("new_entry", F.lit(old_run).alias("run"))
    stored = game.read(spark, LINEAGE)
    game.table(LINEAGE).update_where(stored.join(deleted.drop("run"), "new_entry", "left_anti"), deleted)
    append_rows(in_catalog_shape(variants, game.read(spark, POOL), seed, columns).withColumn("run", F.lit(run)), game.table(CATALOG).name)
    gone = deleted.withColumnRenamed("new_entry", "entry")
    game.table(CATALOG).update_where(game.read(spark, CATALOG).join(gone.drop("run"), "entry", "left_anti"), gone)

    counts = None
    for label, name in preset.LOOT_TABLES.items():
        rolled = RR.daily_reroll(loot.filter(F.col("loot_table") == label), new, seed, epoch)
        own = game.table(name).replace(rolled.select(*T.LOOT_COLUMNS)).groupBy("item").count()
        counts = own if counts is None else counts.unionByName(own)
    named = counts.groupBy(F.col("item").alias("new_entry")).agg(F.sum("count").alias("_n"))
    every = fates.select("new_entry", "entry", "value", F.when(F.col("kept"), "kept").otherwise("deleted").alias("fate")).unionByName(
        new.select("new_entry", "entry", "value", F.lit("new").alias("fate")))
    return every.join(named, "new_entry", "left").select("new_entry", "entry", "value", "fate", F.coalesce("_n", F.lit(0)).alias("loot_rows"))


SEASON_ROLLOVER_SQL = U.season_rollover_sql("2023-11-13 03:45:00+00", RR.reroll_sql(
    SEED, "4", lookup="SELECT entry AS item, value, new_entry FROM fresh"))
