"""Keyed draws, epochs and numeric rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_with_draws
from varforge.functions.draws import keyed_uniform, keyed_uniform_sql, uniform_int
from varforge.functions.epochs import epoch_of, parse_start
from varforge.functions.numeric import cap_value, chance_threshold, clamp_decimal, store_as


def test_draw_vectors(spark):
    df = spark.createDataFrame([(0, 7), (1, 7), (2, 7)], "a INT, b BIGINT")
    got = [r.u for r in df.orderBy("a").select(keyed_uniform(42, "tag", "a", "b").alias("u")).collect()]
    assert got == [0.6562326801970254, 0.9152078546686511, 0.1086708555334035]


def test_draw_matches_duckdb(spark):
    rows = [(i, 1000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, "a INT, b BIGINT")
    got = {(r.a, r.u) for r in df.select("a", keyed_uniform(7, "x", "a", "b").alias("u")).collect()}
    con = duck_with_draws()
    con.execute("CREATE TABLE t (a INTEGER, b BIGINT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    exp = set(con.execute(f"SELECT a, {keyed_uniform_sql(7, 'x', 'a', 'b')} FROM t").fetchall())
    assert got == exp


def test_draw_independent_of_partitioning(spark):
    base = spark.range(5000).withColumn("u", keyed_uniform(3, "p", "id"))
    a = {(r.id, r.u) for r in base.collect()}
    b = {(r.id, r.u) for r in base.repartition(13).collect()}
    assert a == b
    mean = sum(u for _, u in a) / len(a)
    assert abs(mean - 0.5) < 5 * (1 / 12 / len(a)) ** 0.5


def test_uniform_int_covers_range(spark):
    df = spark.range(20000).select(uniform_int(keyed_uniform(1, "v", "id"), 1, 49).alias("v"))
    values = {r.v for r in df.distinct().collect()}
    assert values == set(range(1, 50))


def test_epoch_boundaries(spark):
    rows = [(dt.datetime(2023, 11, 10, 3, 44, 59),), (dt.datetime(2023, 11, 10, 3, 45, 0),),
            (dt.datetime(2023, 11, 9, 3, 44, 59),), (None,)]
    df = spark.createDataFrame(rows, "ts TIMESTAMP")
    got = [r.e for r in df.select(epoch_of(F.col("ts")).alias("e")).collect()]
    assert got == [0, 1, None, None]


def test_parse_schedule_start(spark):
    row = spark.range(1).select(parse_start(F.lit("09-11-2023 034500")).alias("t")).first()
    assert row.t == dt.datetime(2023, 11, 9, 3, 45, 0)


@pytest.mark.parametrize("ratio,expected", [(1.0, "0.8607"), (0.7, "0.9250"), (0.4, "0.9750"), (0.1, "0.9750")])
def test_threshold_values(spark, ratio, expected):
    df = spark.createDataFrame([(ratio * 100.0, 100.0)], "dps DOUBLE, g DOUBLE")
    t = clamp_decimal(chance_threshold(F.col("dps"), F.col("g")))
    capped = cap_value(t, F.lit(0.975).cast("decimal(4,4)"))
    row = df.select(t.alias("raw"), capped.alias("t")).first()
    assert str(row.t) == expected
    if ratio == 0.1:
        assert str(row.raw) == "0.9999"


def test_threshold_null_for_zero_delay(spark):
    from varforge.functions.numeric import rate_metric
    df = spark.createDataFrame([(10.0, 20.0, 0)], "a DOUBLE, b DOUBLE, d INT")
    assert df.select(rate_metric(F.col("a"), F.col("b"), F.col("d")).alias("x")).first().x is None


def test_store_as_rounds_half_even_and_clamps(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (1e12,), (None,)], "x DOUBLE")
    got = [r.y for r in df.select(store_as(F.col("x"), "int").alias("y")).collect()]
    assert got == [2, 4, -2, 2 ** 31 - 1, None]


def test_configure_applies_recommended_settings():
    from pyspark.sql import SparkSession

    from varforge.session import RECOMMENDED_CONF, configure

    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    rec = configure(Recorder(), {"spark.sql.shuffle.partitions": "64"})
    assert rec.seen["spark.sql.shuffle.partitions"] == "64"
    assert all(rec.seen[k] == v for k, v in RECOMMENDED_CONF.items())
    assert SparkSession.Builder is not None
