r"""Tables as tab-separated text files that a game database can load.

A record is a line with all columns in the table's order. Null is ``\N``. In text, a backslash goes before each
backslash, tab and newline, so a record may run over several lines; nothing is quoted. Files have no header.

A dump is written beside its folder and moved there in one step. Whoever finds the folder finds all tables whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType, StructField, StructType

from varforge.functions.text import plain_number
from varforge.sources.store import exists, rename

NULL = r"\N"
# Records in a file at most. A reader takes a file as a whole, since a record may hold newlines.
FILE_RECORDS = 100_000
# Text up to a tab or newline that no backslash precedes; possessive, so that long texts need no stack.
RECORD = r"([^\\\n]*+(?:\\[\s\S][^\\\n]*+)*+)\n"
FIELD = r"\t([^\\\t]*+(?:\\[\s\S][^\\\t]*+)*+)"


def field_text(field: StructField) -> Column:
    """A column's values as they stand in a record, null for null and for numbers that no database holds."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (DoubleType, FloatType)):
        return plain_number(value, kind)
    if isinstance(kind, BooleanType):
        return value.cast("int").cast("string")
    text = value.cast("string")
    return F.regexp_replace(text, "([\\\\\t\n])", r"\\$1") if isinstance(kind, StringType) else text


def records(table: DataFrame) -> DataFrame:
    """``(record)``, one for each row of ``table``."""
    fields = [F.coalesce(field_text(f), F.lit(NULL)) for f in table.schema]
    return table.select(F.concat_ws("\t", *fields).alias("record"))


def write_dump(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table's records to text files in ``folder/<table>``. ``folder`` must not exist yet."""
    spark = next(iter(tables.values())).sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    staging = f"{folder.rstrip('/')}-unfinished-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        records(table).write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_RECORDS).text(f"{staging}/{name}")
    rename(spark, staging, folder)


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``(record)`` of one dumped table, read back from its files."""
    files = spark.read.text(f"{folder}/{name}", wholetext=True)
    return files.select(F.explode(F.regexp_extract_all("value", F.lit(RECORD), F.lit(1))).alias("record"))


def read_dump(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """One dumped table with the columns of ``schema``."""
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), "record"), F.lit(FIELD), F.lit(1))
    rows = read_records(spark, folder, name).select(fields.alias("fields"))

    def value(i: int, field: StructField) -> Column:
        raw = F.get("fields", F.lit(i))
        text = F.regexp_replace(raw, r"\\([\s\S])", "$1") if isinstance(field.dataType, StringType) else raw
        if isinstance(field.dataType, BooleanType):
            text = text.cast("int")
        return F.when(raw != NULL, text).cast(field.dataType).alias(field.name)

    return rows.select(*[value(i, f) for i, f in enumerate(schema)])
