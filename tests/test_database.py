"""Catalog tables that change under their readers, typed tables, and lenient storage."""

from __future__ import annotations

import os
import threading
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from varforge.sources.database import LiveTable, append_rows, content_sum, create_database, create_typed_table, different_rows
from varforge.sources.store import insert_lenient


@pytest.fixture
def table(spark, tmp_path):
    database = f"db_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, f"{tmp_path}/database")
    return LiveTable(f"{database}.items", str(tmp_path))


def files(folder) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_readers_see_whole_versions(spark, table):
    table.store(spark.range(1000).withColumn("version", F.lit(0)))
    before = table.read(spark)
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(tuple(table.read(spark).agg(F.count("*"), F.min("version"), F.max("version")).first()))

    reader = threading.Thread(target=read)
    reader.start()
    for version in range(1, 6):
        table.replace(table.read(spark).withColumn("version", F.lit(version)))
    done.set()
    reader.join()
    assert seen and all(rows == 1000 and low == high for rows, low, high in seen)
    assert before.agg(F.max("version")).first()[0] == 0 and table.read(spark).agg(F.min("version")).first()[0] == 5


def test_attached_files_stay(spark, table, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/given")
    given = files(f"{tmp_path}/given")
    assert table.attach(spark, f"{tmp_path}/given").count() == 5
    assert table.replace(spark.range(7)).count() == 7
    assert files(f"{tmp_path}/given") == given and spark.read.parquet(f"{tmp_path}/given").count() == 5


def test_only_changed_partitions_are_written(spark, table):
    rows = [(i, kind) for i in range(30) for kind in ("a b/c", "d", None)]
    table.store(spark.createDataFrame(rows, "id INT, kind STRING").repartition(2), ["kind"])
    kept = files(table.folder)
    changed = table.read(spark).filter("kind = 'a b/c' AND id < 3 OR kind IS NULL")
    after = table.read(spark).withColumn("id", F.when(F.col("kind") == "a b/c", -F.col("id")).otherwise(F.col("id"))).filter("kind IS NOT NULL")
    assert table.update_where(after, changed) == 2
    assert sorted(map(tuple, table.read(spark).collect())) == sorted([(-i, "a b/c") for i in range(30)] + [(i, "d") for i in range(30)])
    assert kept <= files(table.folder) and all("kind=a" in f for f in files(table.folder) - kept)
    assert table.update_where(after, changed.limit(0)) == 0

    old = set(table.read(spark).filter("kind = 'd'").inputFiles())
    append_rows(spark.createDataFrame([("e", 1)], "kind STRING, id INT"), table.name)
    assert table.read(spark).filter("kind = 'e'").count() == 1
    assert set(table.read(spark).filter("kind = 'd'").inputFiles()) == old


def test_typed_table_refuses_other_types(spark, table):
    schema = StructType([StructField("entry", IntegerType()), StructField("rate", DecimalType(4, 2))])
    assert create_typed_table(spark, table.name, schema, table.version_folder()).schema == schema
    for wrong in ("'x' AS entry, 1.5BD AS rate", "1 AS entry, 'y' AS rate", "1 AS entry"):
        with pytest.raises(Exception):
            append_rows(spark.sql(f"SELECT {wrong}"), table.name)
    append_rows(spark.sql("SELECT 1.5BD AS rate, 1 AS entry, 'more' AS other"), table.name)
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, Decimal("1.50"))]


def test_comparing_contents(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a INT, b STRING")
    assert content_sum(a) == content_sum(a.repartition(3).select("b", "a")) and content_sum(a) != content_sum(a.distinct())
    assert different_rows(a, a.select("b", "a")) == 0 and different_rows(a, a.distinct()) == 1 and different_rows(a.limit(0), a) == 3


BIG, TOP = 2 ** 63 - 1, Decimal("9" * 28 + "." + "9" * 10)
LOW = TOP.copy_negate()  # the minus sign would round it


@pytest.mark.parametrize("source, target, cases", [
    (LongType(), ByteType(), {127: 127, 128: 127, -129: -128, None: None}),
    (LongType(), LongType(), {BIG: BIG, -BIG - 1: -BIG - 1}),
    (DoubleType(), LongType(), {1e300: BIG, float("-inf"): -BIG - 1, 2.5: 2, 3.5: 4, float("nan"): None}),
    (DecimalType(38, 0), LongType(), {Decimal(BIG): BIG, Decimal(BIG + 1): BIG, Decimal(-BIG - 2): -BIG - 1, Decimal(BIG - 1): BIG - 1}),
    (DecimalType(38, 10), IntegerType(), {Decimal("2.5"): 2, Decimal("-3.5"): -4, TOP: 2 ** 31 - 1, LOW: -2 ** 31}),
    (DecimalType(38, 0), DecimalType(38, 10), {Decimal(10 ** 37): TOP, Decimal(-10 ** 28): LOW, Decimal(10 ** 28 - 1): Decimal(10 ** 28 - 1)}),
    (DecimalType(38, 10), DecimalType(38, 10), {TOP: TOP, LOW: LOW, Decimal("1234567890123456789.0123456789"): Decimal("1234567890123456789.0123456789")}),
    (DoubleType(), DecimalType(4, 4), {1.7: Decimal("0.9999"), -3.0: Decimal("-0.9999"), 0.86065: Decimal("0.8607"), None: None}),
    (StringType(), StringType(), {"x": "x"}),
])
def test_lenient_storage(spark, source, target, cases):
    rows = spark.createDataFrame(list(enumerate(cases)), StructType([StructField("i", IntegerType()), StructField("v", source)]))
    schema = StructType([StructField("v", target), StructField("i", IntegerType())])
    assert [r.v for r in sorted(insert_lenient(rows, schema).collect(), key=lambda r: r.i)] == list(cases.values())
