"""Declared schemas and readers of the game-server tables.

Tables are stored as Parquet, one table per path, under a data folder. Readers
apply no filter themselves, so Catalyst pushes each query's filters and column
selection into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from varforge import preset
from varforge.sources.store import VersionedTable, exists

LOOT_COLUMNS = ("entry", "item", "reference", "chance", "questrequired", "lootmode",
                "groupid", "mincount", "maxcount", "comment")

LOOT_SCHEMA = StructType([
    StructField("entry", LongType()), StructField("item", LongType()),
    StructField("reference", LongType()), StructField("chance", DoubleType()),
    StructField("questrequired", IntegerType()), StructField("lootmode", IntegerType()),
    StructField("groupid", IntegerType()), StructField("mincount", IntegerType()),
    StructField("maxcount", IntegerType()), StructField("comment", StringType()),
])

LINEAGE_SCHEMA = StructType([
    StructField("value", IntegerType()), StructField("new_entry", LongType()),
    StructField("entry", LongType()),
])

POOL_SCHEMA = StructType([
    StructField("name", StringType()), StructField("spell_id", IntegerType()),
    StructField("power", IntegerType()),
])

DROP_COLUMNS = ("event_id", "ts", "ingest_ts", "character_guid", "map_id", "source_type",
                "source_entry", "item", "item_count")

DROPS_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("ts", TimestampType()),
    StructField("ingest_ts", TimestampType()), StructField("character_guid", LongType()),
    StructField("map_id", IntegerType()), StructField("source_type", StringType()),
    StructField("source_entry", LongType()), StructField("item", LongType()),
    StructField("item_count", IntegerType()),
])



def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item catalog ``item_template``: the version that runs into ``data_dir`` published last, or else its Parquet table."""
    published = VersionedTable(f"{data_dir.rstrip('/')}/item_template")
    if published.current_version(spark):
        return published.read(spark)
    return read_table(spark, data_dir, "item_template")


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage ``variable_loot_ref`` (value, new_entry, entry) of the variants in :func:`catalog`; empty before the first run.

    A run publishes its lineage before its catalog, under the same version. The lineage of a
    run that stopped in between is passed over.
    """
    folder = data_dir.rstrip("/")
    version = VersionedTable(f"{folder}/item_template").current_version(spark)
    if version:
        return VersionedTable(f"{folder}/variable_loot_ref").read_version(spark, version).select("value", "new_entry", "entry")
    if not exists(spark, table_path(data_dir, "variable_loot_ref")):
        return spark.createDataFrame([], "value INT, new_entry BIGINT, entry BIGINT")
    return read_table(spark, data_dir, "variable_loot_ref").select("value", "new_entry", "entry")


def effect_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect pool ``proc_spell`` (name, spell_id, power)."""
    return read_table(spark, data_dir, "proc_spell").select("name", "spell_id", "power")


def loot_table(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """One loot table by its label, 'creature' or 'reference'."""
    return read_table(spark, data_dir, preset.LOOT_TABLES[label]).select(*LOOT_COLUMNS)


def loot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loot tables in one DataFrame, tagged by ``loot_table``.

    Repeated rows are kept. A bag union needs no shuffle.
    """
    from pyspark.sql import functions as F
    parts = [loot_table(spark, data_dir, label).select(F.lit(label).alias("loot_table"), *LOOT_COLUMNS)
             for label in preset.LOOT_TABLES]
    return parts[0].unionByName(parts[1])


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loot-drop history ``loot_drops`` as a batch table."""
    return read_table(spark, data_dir, "loot_drops").select(*DROP_COLUMNS)
