"""Tables of a database whose content changes while others read them by name.

A catalog table names the folder that holds its rows. New content is written to a folder of its own
first, and the table, or one partition of it, is then pointed there. That is a single change in the
catalog: a reader gets the old rows or the new ones, never a part, and a query that has begun keeps the
files it began with, because nothing is deleted. Spark checks every write against the declared schema.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """``database.table`` as SQL names."""
    return ".".join(f"`{part}`" for part in name.split("."))


def text_literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_literal(value) -> str:
    return "NULL" if value is None else text_literal(value)


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database whose tables lie in ``folder``; one that exists is left as it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {text_literal(folder)}")


def create_typed_table(spark: SparkSession, name: str, schema: StructType, folder: str, partition_by=()) -> DataFrame:
    """Create an empty table with declared column types at a new ``folder``. Partition columns come last, as Spark keeps them."""
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quoted(name)} ({columns}) USING parquet {parts} LOCATION {text_literal(folder)}")
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append a result to the table ``name``, column by column name.

    Only new files are written. A missing column, or one whose type does not fit the table's, is refused
    before anything is written. Rows of a new partition appear all at once.
    """
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


@dataclass(frozen=True)
class LiveTable:
    """The table ``name`` (``database.table``), whose new content goes to new folders below ``folder``."""

    name: str
    folder: str

    def version_folder(self, version: str | None = None) -> str:
        """Where the content of ``version`` lies; a new folder without one."""
        return f"{self.folder}/{self.name.rpartition('.')[2]}/v-{version or uuid.uuid4().hex[:12]}"

    def attach(self, spark: SparkSession, path: str) -> DataFrame:
        """Name the Parquet files at ``path``, without a copy. They stay as they are when the table changes."""
        spark.sql(f"CREATE TABLE {quoted(self.name)} USING parquet LOCATION {text_literal(path)}")
        return spark.table(self.name)

    def store(self, df: DataFrame, partition_by=()) -> DataFrame:
        """Create the table with the schema and the rows of ``df``."""
        create_typed_table(df.sparkSession, self.name, df.schema, self.version_folder(), partition_by)
        append_rows(df, self.name)
        return self.read(df.sparkSession)

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole content that the table has now."""
        return spark.table(self.name)

    def location(self, spark: SparkSession) -> str:
        """The folder that holds the rows now."""
        rows = spark.sql(f"DESCRIBE EXTENDED {quoted(self.name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def _write_aside(self, df: DataFrame, version: str | None = None) -> tuple[str, set[str]]:
        """Write rows in the table's own layout to a new folder; give it and the partitions in it.

        A table of its own, gone afterwards, has Spark check the types.
        """
        spark, folder, helper = df.sparkSession, self.version_folder(version), f"{self.name}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {quoted(helper)} LIKE {quoted(self.name)} LOCATION {text_literal(folder)}")
        try:
            append_rows(df, helper)
            parts = spark.sql(f"SHOW PARTITIONS {quoted(helper)}").collect() if self.partition_columns(spark) else []
        finally:
            spark.sql(f"DROP TABLE {quoted(helper)}")  # its files stay
        return folder, {r["partition"] for r in parts}

    def prepare(self, df: DataFrame, version: str) -> None:
        """Write the whole content of ``version``, unseen until :meth:`switch`. ``df`` may read the table itself."""
        self._write_aside(df, version)

    def switch(self, spark: SparkSession, version: str) -> DataFrame:
        """Point a table without partitions at the content of ``version``."""
        spark.sql(f"ALTER TABLE {quoted(self.name)} SET LOCATION {text_literal(self.version_folder(version))}")
        return self.read(spark)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace all rows of a table without partitions."""
        version = uuid.uuid4().hex[:12]
        self.prepare(df, version)
        return self.switch(df.sparkSession, version)

    def partition_columns(self, spark: SparkSession) -> list[str]:
        return [c.name for c in spark.catalog.listColumns(self.name) if c.isPartition]

    def update_where(self, rows: DataFrame, changed: DataFrame) -> int:
        """Replace the partitions in which ``changed`` has rows by their rows in ``rows``; gives their number.

        ``rows`` is the table after the change and ``changed`` any rows that tell where it differs. Other
        partitions are neither read nor written. A partition without rows is dropped.
        Partitions change one after another.
        """
        spark, columns = rows.sparkSession, self.partition_columns(rows.sparkSession)
        touched = changed.select(*columns).distinct().collect()  # at most one row per partition
        if not touched:
            return 0
        hit = F.lit(False)
        for row in touched:
            same = F.lit(True)
            for column in columns:
                same = same & (F.col(column).isNull() if row[column] is None else F.col(column) == F.lit(row[column]))
            hit = hit | same
        folder, written = self._write_aside(rows.filter(hit))
        path_of = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        for row in touched:
            spec = ", ".join(f"{quoted(c)}={partition_literal(row[c])}" for c in columns)
            path = "/".join(path_of(c, None if row[c] is None else str(row[c])) for c in columns)
            if path in written:
                spark.sql(f"ALTER TABLE {quoted(self.name)} ADD IF NOT EXISTS PARTITION ({spec})")
                spark.sql(f"ALTER TABLE {quoted(self.name)} PARTITION ({spec}) SET LOCATION {text_literal(f'{folder}/{path}')}")
            else:
                spark.sql(f"ALTER TABLE {quoted(self.name)} DROP IF EXISTS PARTITION ({spec})")
        return len(touched)


def content_sum(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for the same rows in any order."""
    columns = [F.col(quoted(c)) for c in sorted(df.columns)]
    return tuple(df.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(i), *columns).cast("decimal(38,0)")) for i in (1, 2)]).first())


def different_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows of one result that the other lacks, in both directions, repeats counted."""
    hashes = [a.select(F.lit(sign).alias("n"), *[F.xxhash64(F.lit(i), *[F.col(quoted(c)) for c in sorted(a.columns)]).alias(f"h{i}") for i in (1, 2)])
              for a, sign in ((a, 1), (b, -1))]
    counts = hashes[0].unionAll(hashes[1]).groupBy("h1", "h2").agg(F.sum("n").alias("n"))
    return counts.agg(F.coalesce(F.sum(F.abs("n")), F.lit(0))).first()[0]
