"""Streaming jobs over the loot-drop files.

Each job runs its stream until everything available is processed, then returns
its sink table read back. Calling a job with the same ``run_dir`` resumes from
the checkpoint, processes only new files and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.session import new_run_dir
from varforge.sources import tables as T
from varforge.sources.store import materialize
from varforge.streaming import drops as S
from varforge.streaming import upgrades

SEED = preset.DEFAULT_SEED


def _source(data_dir: str) -> str:
    return T.table_path(data_dir, "loot_drops")


def _run(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


def stream_drop_archive(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw drops in a table partitioned by drop date, exactly once."""
    run = _run(spark, "stream_drop_archive", run_dir)
    stream = S.with_drop_date(S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger))
    S.run_available(stream, f"{run}/archive", f"{run}/_checkpoints/archive", partition_by=["drop_date"])
    return spark.read.parquet(f"{run}/archive").select(*T.DROP_COLUMNS, "drop_date")


def stream_drop_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean drops with a normalised source type, and invalid drops with a reason, in two tables.

    The stream is read once; each micro-batch is split into both tables.
    """
    run = _run(spark, "stream_drop_validation", run_dir)
    checked = S.validate_drops(S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger))
    S.run_split(checked, {f"{run}/clean": F.col("valid"), f"{run}/quarantine": ~F.col("valid")},
                f"{run}/_checkpoints/validation")
    clean = spark.read.schema(checked.schema).parquet(S.batch_files(f"{run}/clean"))
    bad = spark.read.schema(checked.schema).parquet(S.batch_files(f"{run}/quarantine"))
    return clean.unionByName(bad)


def stream_late_drop_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drops before the schedule start or after their day closed, in a quarantine table."""
    run = _run(spark, "stream_late_drop_quarantine", run_dir)
    rows = S.late_quarantine(S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger))
    S.run_available(rows, f"{run}/quarantine", f"{run}/_checkpoints/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{run}/quarantine")


def stream_dedup_drops(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each event once, on its first arrival, across restarts."""
    run = _run(spark, "stream_dedup_drops", run_dir)
    stream = S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger)
    S.run_dedup(stream, f"{run}/deduplicated", f"{run}/_checkpoints/dedup")
    return spark.read.schema(T.DROPS_SCHEMA).parquet(S.first_arrivals_path(f"{run}/deduplicated"))


def stream_daily_drop_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per closed day and item: deduplicated drops, units and distinct characters.

    Days still open at the last arrival appear in a later run.
    """
    run = _run(spark, "stream_daily_drop_counts", run_dir)
    rows = S.daily_item_counts(S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger))
    S.run_available(rows, f"{run}/daily_counts", f"{run}/_checkpoints/daily_counts")
    return spark.read.schema(rows.schema).parquet(f"{run}/daily_counts")


def remap_drop_stream(spark: SparkSession, data_dir: str, seed=SEED, run_dir: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arriving drop with its item rewritten to the day's re-rolled variant."""
    run = _run(spark, "remap_drop_stream", run_dir)
    stream = S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger)
    rows = S.remap_drops(stream, T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed,
                         store=new_run_dir(spark, "static_inputs"))
    S.run_available(rows, f"{run}/remapped", f"{run}/_checkpoints/remapped")
    return spark.read.schema(rows.schema).parquet(f"{run}/remapped")


def stream_variant_drop_counts(spark: SparkSession, data_dir: str, seed=SEED, run_dir: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per closed day, item and original item: remapped drops and units.

    Days still open at the last arrival appear in a later run.
    """
    run = _run(spark, "stream_variant_drop_counts", run_dir)
    stream = S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger)
    remapped = S.remap_drops(stream, T.loot_tables(spark, data_dir), T.lineage(spark, data_dir), seed,
                             store=new_run_dir(spark, "static_inputs"))
    rows = S.daily_variant_counts(remapped, arrivals=stream)
    S.run_available(rows, f"{run}/variant_counts", f"{run}/_checkpoints/variant_counts")
    return spark.read.schema(rows.schema).parquet(f"{run}/variant_counts")


def stream_upgrade_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whether each looted item is the best-rolled copy of its original that the character has had so far."""
    run = _run(spark, "stream_upgrade_alerts", run_dir)
    stream = S.read_drop_stream(spark, source or _source(data_dir), max_files_per_trigger)
    rolls = materialize(upgrades.item_rolls(T.catalog(spark, data_dir), T.lineage(spark, data_dir)),
                        f"{new_run_dir(spark, 'static_inputs')}/rolls")
    upgrades.run_upgrade_alerts(stream, rolls, f"{run}/alerts", f"{run}/_checkpoints/alerts")
    return upgrades.read_alerts(spark, f"{run}/alerts")
