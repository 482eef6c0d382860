"""A game's database: catalog, lineage, effect pool and loot tables under fixed names."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varforge import preset
from varforge.session import new_run_dir
from varforge.sources.database import LiveTable, create_database
from varforge.sources.store import exists
from varforge.sources.tables import LINEAGE_SCHEMA, LOOT_COLUMNS, table_path

CATALOG, LINEAGE, POOL = "item_template", "variable_loot_ref", "proc_spell"
TABLES = (CATALOG, LINEAGE, POOL, *preset.LOOT_TABLES.values())


@dataclass(frozen=True)
class GameDatabase:
    """The tables of database ``name``; what the library writes goes below ``folder``."""

    name: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, job: str, name: str | None = None) -> GameDatabase:
        """A database in a folder of its own; without a name it gets a new one."""
        folder = new_run_dir(spark, job)
        game = cls(name or f"{job}_{uuid.uuid4().hex[:12]}", folder)
        create_database(spark, game.name, f"{folder}/database")
        return game

    @classmethod
    def attach(cls, spark: SparkSession, data_dir: str, job: str, name: str | None = None, tables=TABLES) -> GameDatabase:
        """Name the Parquet tables in ``data_dir`` that exist, without copying them."""
        game = cls.create(spark, job, name)
        for table in tables:
            if exists(spark, table_path(data_dir, table)):
                game.table(table).attach(spark, table_path(data_dir, table))
        return game

    def table(self, name: str) -> LiveTable:
        return LiveTable(f"{self.name}.{name}", self.folder)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.table(name).read(spark)

    def lineage(self, spark: SparkSession) -> DataFrame:
        """The lineage of the variants in the catalog, empty before the first run.

        A run writes its lineage first, under the catalog's version, and names it last. If it stops in
        between, the lineage that belongs to the catalog is found by that version.
        """
        table = self.table(LINEAGE)
        _, written, version = self.table(CATALOG).location(spark).rstrip("/").rpartition("/v-")
        if written and exists(spark, table.version_folder(version)):
            return spark.read.schema(LINEAGE_SCHEMA).parquet(table.version_folder(version))
        if table.exists(spark):
            return table.read(spark).select(*LINEAGE_SCHEMA.names)
        return spark.createDataFrame([], LINEAGE_SCHEMA)

    def publish(self, spark: SparkSession, catalog: DataFrame, lineage: DataFrame) -> None:
        """Replace catalog and lineage. Both are complete before the first changes, the lineage's rows before the catalog's."""
        names, version = self.table(LINEAGE), uuid.uuid4().hex[:12]
        if not names.exists(spark):
            names.store(lineage.limit(0))
        names.prepare(lineage, version)
        self.table(CATALOG).prepare(catalog, version)
        self.table(CATALOG).switch(spark, version)
        names.switch(spark, version)

    def back_up_loot(self, spark: SparkSession) -> None:
        """Copy both loot tables once, as ``<name>_backup``; backups that exist are kept."""
        for name in preset.LOOT_TABLES.values():
            backup = self.table(f"{name}_backup")
            if not backup.exists(spark):
                backup.store(self.read(spark, name).select(*LOOT_COLUMNS))
