"""Jobs that keep a game's database current under fixed table names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.effects import indexed_pool
from varforge.operators.scope import CANDIDATES_SQL, ELIGIBLE_SQL
from varforge.plans import reroll as RR
from varforge.plans import variants as V
from varforge.session import new_run_dir
from varforge.sources import tables as T
from varforge.sources.database import content_sum, different_rows
from varforge.sources.dump import read_records, write_dump
from varforge.sources.game import CATALOG, LINEAGE, POOL, TABLES, GameDatabase
from varforge.sources.store import materialize
from varforge.sources.tables import LOOT_COLUMNS
from varforge.plans.variants import FULL_REFRESH_RUN_SQL

SEED = preset.DEFAULT_SEED


def export_database_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write catalog, lineage and loot tables as text files for the game database; gives the records as they stand there.

    ``out_dir`` must not exist yet. It appears once all tables are written.
    """
    folder = out_dir or f"{new_run_dir(spark, 'export_database_dump')}/dump"
    tables = {CATALOG: T.catalog(spark, data_dir), LINEAGE: T.lineage(spark, data_dir),
              **{name: T.read_table(spark, data_dir, name) for name in preset.LOOT_TABLES.values()}}
    write_dump(tables, folder)
    parts = [read_records(spark, folder, name).select(F.lit(name).alias("table_name"), "record") for name in tables]
    return reduce(DataFrame.unionByName, parts)


def reroll_loot(spark: SparkSession, game: GameDatabase, seed, epoch: int) -> dict[str, DataFrame]:
    """Replace both loot tables by the day's re-roll of their backups; gives what they must hold now."""
    lineage, results = game.lineage(spark), {}
    for label, name in preset.LOOT_TABLES.items():
        backup = game.read(spark, f"{name}_backup").select(F.lit(label).alias("loot_table"), *LOOT_COLUMNS)
        results[name] = RR.daily_reroll(backup, lineage, seed, epoch).select(*LOOT_COLUMNS)
        game.table(name).replace(results[name])
    return results


def publish_run(spark: SparkSession, game: GameDatabase, seed) -> dict[str, DataFrame]:
    """Replace last run's variants by a new run's; gives what catalog and lineage must hold now."""
    catalog, lineage, pool = game.read(spark, CATALOG), game.lineage(spark), game.read(spark, POOL)
    checked = indexed_pool(pool)
    variants = materialize(V.generate_variants(catalog, lineage, seed), game.table("variants").version_folder())
    results = {LINEAGE: V.variant_lineage(variants),
               CATALOG: V.publish_variants(catalog, lineage, variants, V.assign_effects(variants, pool, seed, indexed=checked))}
    game.publish(spark, results[CATALOG], results[LINEAGE])
    return results


def refresh_live_tables(spark: SparkSession, data_dir: str, seed=SEED, first_epoch: int = 0, last_epoch: int = 2,
                        database: str | None = None) -> DataFrame:
    """Publish variants on the first day, then re-roll the loot tables every day, all under fixed table names.

    The tables of ``data_dir`` become a database, by default one with a new name. After each day
    every table is read by name and compared with the day's result: ``stale_rows`` counts the rows
    that are in one of the two alone. Readers may use the tables all the while (see
    :class:`varforge.sources.database.LiveTable`).
    """
    game = GameDatabase.attach(spark, data_dir, "refresh_live_tables", database)
    game.back_up_loot(spark)
    rows, results, sums = [], {}, {}
    for epoch in range(int(first_epoch), int(last_epoch) + 1):
        new = publish_run(spark, game, seed) if epoch == first_epoch else {}
        new |= reroll_loot(spark, game, seed, epoch)
        results |= new
        sums |= {name: content_sum(df) for name, df in new.items()}
        for name, result in results.items():
            found = content_sum(table := game.read(spark, name))
            rows.append((epoch, name, found[0], 0 if found == sums[name] else different_rows(table, result)))
    return spark.createDataFrame(rows, "epoch INT, table_name STRING, row_count BIGINT, stale_rows BIGINT")


def reset_run(spark: SparkSession, game: GameDatabase) -> None:
    """Remove the variants from the catalog, and their lineage."""
    lineage = game.lineage(spark)
    game.publish(spark, V.reset_variants(game.read(spark, CATALOG), lineage), lineage.limit(0))


def describe_stage(spark: SparkSession, game: GameDatabase, start: DataFrame) -> tuple[int, int, int, int]:
    """Rows of the catalog, variants among them, rows of the lineage, and rows of ``start`` that are gone or differ."""
    catalog, lineage = game.read(spark, CATALOG), game.lineage(spark)
    variants = catalog.join(lineage.select(F.col("new_entry").alias("entry")), "entry", "left_semi").count()
    columns = [c for c in start.columns if c != "entry"]
    now = catalog.select("entry", F.struct(*columns).alias("_now"))
    changed = start.select("entry", F.struct(*columns).alias("_start")).join(now, "entry", "left").filter(~F.col("_start").eqNullSafe(F.col("_now")))
    return catalog.count(), variants, lineage.count(), changed.count()


def successive_runs(spark: SparkSession, data_dir: str, seed=SEED, database: str | None = None) -> DataFrame:
    """A new user's first two runs and a reset, with the state of the catalog after each.

    The start is the catalog without the variants of earlier runs, and no lineage. The second run works on
    what the first one stored, with ``seed + 1`` and the next day; both re-roll the same backups.
    """
    given = GameDatabase.attach(spark, data_dir, "successive_runs_input")
    game = GameDatabase.attach(spark, data_dir, "successive_runs", database, [t for t in TABLES if t not in (CATALOG, LINEAGE)])
    start = game.table(CATALOG).store(V.reset_variants(given.read(spark, CATALOG), given.lineage(spark)))
    game.back_up_loot(spark)
    rows = [("start", *describe_stage(spark, game, start))]
    for run in (0, 1):
        publish_run(spark, game, seed + run)
        reroll_loot(spark, game, seed + run, run)
        rows.append((f"run_{run + 1}", *describe_stage(spark, game, start)))
    reset_run(spark, game)
    rows.append(("reset", *describe_stage(spark, game, start)))
    return spark.createDataFrame(rows, "stage STRING, catalog_rows BIGINT, variant_rows BIGINT, lineage_rows BIGINT, changed_originals BIGINT")


# SQL over the given tables (DuckDB), for the default parameters.
REFRESH_LIVE_TABLES_SQL = f"""
SELECT CAST(e.epoch AS INTEGER) AS epoch, table_name, row_count, 0 AS stale_rows
FROM ({FULL_REFRESH_RUN_SQL}) CROSS JOIN range(3) AS e(epoch)
"""

SUCCESSIVE_RUNS_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM ({CANDIDATES_SQL})),
     v AS (SELECT {preset.VARIANTS} * count(*) AS n FROM ({CANDIDATES_SQL}) WHERE {ELIGIBLE_SQL})
SELECT stage, c.n + s.runs * v.n AS catalog_rows, s.runs * v.n AS variant_rows, s.runs * v.n AS lineage_rows, 0 AS changed_originals
FROM c, v, (VALUES ('start', 0), ('run_1', 1), ('run_2', 1), ('reset', 0)) AS s(stage, runs)
"""
