"""Jobs over the loot tables: snapshots, daily re-rolls, literal passes and checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.effects import update_from
from varforge.operators.remap import literal_passes
from varforge.plans import loot_reports as LR
from varforge.plans import reroll as RR
from varforge.plans.drop_directory import drop_directory
from varforge.session import ensure_checkpoint_dir, new_run_dir
from varforge.sources import tables as T
from varforge.sources.database import content_sum
from varforge.sources.store import VersionedTable, list_names, materialize, rename, restore, snapshot

SEED = preset.DEFAULT_SEED
EPOCH = preset.DEFAULT_EPOCH


def _per_table(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.col("loot_table") == label)


def _write_tables(spark: SparkSession, run: str, rows: DataFrame, version: str) -> DataFrame:
    """Store each loot table's rows as a new version of its own table; return both, read back."""
    parts = []
    for label, name in preset.LOOT_TABLES.items():
        table = VersionedTable(f"{run}/{name}")
        table.write(_per_table(rows, label).drop("loot_table"), version)
        parts.append(table.read(spark).select(F.lit(label).alias("loot_table"), "*"))
    return parts[0].unionByName(parts[1])


def snapshot_loot_tables(spark: SparkSession, data_dir: str, backup_dir: str | None = None) -> DataFrame:
    """One-time backups of both loot tables in ``backup_dir``; taking a backup that exists fails."""
    run = backup_dir or new_run_dir(spark, "snapshot_loot_tables")
    parts = []
    for label, name in preset.LOOT_TABLES.items():
        backup = snapshot(T.loot_table(spark, data_dir, label), f"{run}/{name}_backup")
        parts.append(backup.select(F.lit(label).alias("loot_table"), *T.LOOT_COLUMNS))
    return parts[0].unionByName(parts[1])


def restore_loot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loot tables restored from their backups (the given tables) as new versions."""
    run = new_run_dir(spark, "restore_loot_tables")
    parts = []
    for label, name in preset.LOOT_TABLES.items():
        restored = restore(T.loot_table(spark, data_dir, label), VersionedTable(f"{run}/{name}"), "restored")
        parts.append(restored.select(F.lit(label).alias("loot_table"), *T.LOOT_COLUMNS))
    return parts[0].unionByName(parts[1])


def daily_reroll(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Both loot tables for one day: restored from their snapshots, then remapped.

    Each table's day version is computed from its snapshot and stored in a new
    folder behind an atomic pointer, so readers never see an empty or
    half-written table.
    """
    run = new_run_dir(spark, "daily_reroll")
    lineage = T.lineage(spark, data_dir)
    parts = []
    for label, name in preset.LOOT_TABLES.items():
        own = T.loot_tables(spark, data_dir).filter(F.col("loot_table") == label)
        table = VersionedTable(f"{run}/{name}")
        table.write(RR.daily_reroll(own, lineage, seed, epoch).drop("loot_table"), f"epoch{epoch}")
        parts.append(table.read(spark).select(F.lit(label).alias("loot_table"), "*"))
    return parts[0].unionByName(parts[1]).select(*RR.REROLL_COLUMNS)


def reroll_epochs(spark: SparkSession, data_dir: str, first_epoch=EPOCH, last_epoch=EPOCH + 6, seed=SEED,
                  out_dir: str | None = None, rewrite: bool = False) -> DataFrame:
    """Re-rolled loot tables for a range of days, each from the snapshot, stored in one folder ``epoch=<day>`` per day.

    All missing days come from one job and share one lineage join. They are written beside the table
    and then moved into it, one rename per day, so a day is there as a whole or not at all. A rerun after a stop
    completes the missing days, with the results they would have had, because every draw is keyed by
    its day. ``rewrite`` computes the given days anew and leaves all others as they are. A day that has
    changed is moved aside, so queries that are still reading it must start again; one that has not stays in place. Days are kept apart by seed and by the content of the lineage, so a new
    run of variants never meets days of the one before.
    """
    snapshot_rows, lineage = T.loot_tables(spark, data_dir), T.lineage(spark, data_dir)
    version = "-".join(str(n) for n in content_sum(lineage))
    base = f"{out_dir or new_run_dir(spark, 'reroll_epochs')}/seed={seed}/lineage={version}"
    wanted = range(int(first_epoch), int(last_epoch) + 1)
    stored = set(list_names(spark, base))
    missing = [e for e in wanted if rewrite or f"epoch={e}" not in stored]
    if missing:
        aside = f"{base}/_work/{uuid.uuid4().hex[:12]}"  # readers skip names with an underscore
        RR.reroll_epochs(snapshot_rows, lineage, seed, missing).hint("rebalance", "epoch").write.partitionBy("epoch").parquet(f"{aside}/new")
        for name in list_names(spark, f"{aside}/new"):
            if name.startswith("epoch="):
                if name in stored:
                    old, new = (content_sum(spark.read.parquet(f"{folder}/{name}")) for folder in (base, f"{aside}/new"))
                    if old == new:
                        continue
                    rename(spark, f"{base}/{name}", f"{aside}/old/{name}")
                rename(spark, f"{aside}/new/{name}", f"{base}/{name}")
    schema = RR.reroll_epochs(snapshot_rows, lineage, seed, [0]).schema
    return spark.read.schema(schema).parquet(base).filter(F.col("epoch").isin(list(wanted))).select("epoch", *RR.REROLL_COLUMNS)


def single_remap_pass(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """One literal remap pass over both loot tables."""
    return RR.single_remap_pass(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch)


def iterative_remap_passes(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH,
                           passes=preset.REROLL_PASSES) -> DataFrame:
    """Repeated literal passes; each table's final state is written once, after the last pass."""
    run = new_run_dir(spark, "iterative_remap_passes")
    rows = RR.iterative_remap_passes(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch, passes)
    return materialize(rows, f"{run}/remapped", partition_by=["loot_table"]).select(
        "loot_table", "entry", "original_item", "item", "pass_no")


def remap_until_settled(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH, chunk: int = 32) -> DataFrame:
    """Literal passes until every eligible row points at a variant; ``pass_no`` settles each row.

    Passes run in chunks inside each row. Rows still unsettled after a chunk
    (rare: each pass leaves a row unmatched with chance 0.364) go through the
    next chunk, stored between chunks to cut the plan, until none is left.
    """
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "remap_until_settled")
    lineage = T.lineage(spark, data_dir)
    rows = literal_passes(T.loot_tables(spark, data_dir), lineage, seed, epoch, passes=chunk)
    rows = materialize(rows, f"{run}/chunk-1")
    done = rows.filter(~F.col("eligible") | F.col("pass_no").isNotNull())
    pending = rows.filter(F.col("eligible") & F.col("pass_no").isNull())
    usable = lineage.filter(F.col("value").between(preset.REROLL_VALUE_LO, preset.REROLL_VALUE_HI)).select(
        F.col("entry").alias("original_item")).distinct()
    stuck = pending.join(usable, "original_item", "left_anti").limit(1).collect()
    if stuck:
        raise ValueError(f"item {stuck[0]['original_item']} has no variant that a pass can draw, so it never settles")
    first = chunk + 1
    step = 2
    while pending.limit(1).count() > 0:
        more = literal_passes(pending.drop("eligible"), lineage, seed, epoch, passes=chunk, first_pass=first)
        more = materialize(more, f"{run}/chunk-{step}")
        done = done.unionByName(more.filter(F.col("pass_no").isNotNull()))
        pending = more.filter(F.col("pass_no").isNull())
        first += chunk
        step += 1
    return done.select("loot_table", "entry", "original_item", "item", "pass_no")


def remap_hit_rate(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Share of eligible loot rows a day's re-roll remaps, per table."""
    detail = RR.reroll_detail(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch)
    return LR.remap_hit_rate(detail)


def variant_choice_uniformity(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Remapped rows per variant number 1..49 and table."""
    detail = RR.reroll_detail(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch)
    return LR.variant_choice_uniformity(detail)


def reroll_epoch_diff(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Loot rows whose item changes from one day's re-roll to the next."""
    two = RR.two_day_items(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch, epoch + 1)
    return LR.reroll_epoch_diff(two)


MERGE_KEY = ["loot_table", "entry", "original_item"]


def apply_changes(live: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into live loot rows by (loot_table, entry, original_item).

    Copies of a loot row share a key and a result, so the change set is made
    unique per key first. Applying the same change set twice changes nothing.
    """
    unique = changes.select(*MERGE_KEY, F.col("new_item").alias("item")).dropDuplicates(MERGE_KEY)
    return update_from(live, unique, MERGE_KEY, ["item"])


def merge_reroll_into_live(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Bring the live loot tables from the previous day's re-roll to this day's by merging changed rows."""
    run = new_run_dir(spark, "merge_reroll_into_live")
    snapshot_rows = T.loot_tables(spark, data_dir)
    lineage = T.lineage(spark, data_dir)
    live = _write_tables(spark, run, RR.daily_reroll(snapshot_rows, lineage, seed, epoch - 1), f"epoch{epoch - 1}")
    two = RR.two_day_items(snapshot_rows, lineage, seed, epoch - 1, epoch)
    changes = materialize(
        two.filter(~F.col("item_a").eqNullSafe(F.col("item_b")))
        .select("loot_table", "entry", "original_item", F.col("item_a").alias("old_item"),
                F.col("item_b").alias("new_item")),
        f"{run}/changes/epoch{epoch}")
    merged = apply_changes(live, changes)
    _write_tables(spark, run, merged, f"epoch{epoch}")
    return changes


def loot_items_with_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loot rows a re-roll may change, with their item's number of variants."""
    return LR.loot_items_with_variants(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir))


def validate_loot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failing loot rows with their reason; written to a quarantine table."""
    bad = LR.validate_loot_tables(T.loot_tables(spark, data_dir), T.catalog(spark, data_dir),
                                  T.loot_table(spark, data_dir, "reference"))
    return materialize(bad, f"{new_run_dir(spark, 'validate_loot_tables')}/quarantine")


def duplicate_loot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loot rows that occur more than once in the same table."""
    return LR.duplicate_loot_rows(T.loot_tables(spark, data_dir))


def loot_item_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items in the most loot lists."""
    return LR.loot_item_skew(T.loot_tables(spark, data_dir))


def creature_loot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, quest drops, references and chance total of each creature's loot list."""
    return LR.creature_loot_summary(T.loot_table(spark, data_dir, "creature"))


def reroll_catalog_consistency(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Loot rows a day's re-roll points at items missing from the catalog; empty when consistent."""
    rerolled = RR.daily_reroll(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch)
    return LR.reroll_catalog_consistency(rerolled, T.catalog(spark, data_dir))


def daily_drop_directory(spark: SparkSession, data_dir: str, seed=SEED, epoch=EPOCH) -> DataFrame:
    """Every item that each creature can drop on one day, directly or through shared loot lists, with the references to follow."""
    run = new_run_dir(spark, "daily_drop_directory")
    rerolled = RR.daily_reroll(T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed, epoch)
    loot = materialize(rerolled.select("loot_table", "entry", "reference", "original_item", "item"), f"{run}/loot")
    return drop_directory(loot, lambda df: materialize(df, f"{run}/search/{uuid.uuid4().hex[:12]}"))
