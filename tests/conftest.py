"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="varforge-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("varforge-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ("item_template", "variable_loot_ref", "proc_spell", "creature_loot_template",
          "reference_loot_template", "loot_drops")


def duck_with_draws():
    """A DuckDB connection that can repeat the library's keyed draws."""
    import duckdb
    import pyarrow as pa
    import xxhash
    con = duckdb.connect()
    con.create_function("xxh64", lambda texts: pa.array([xxhash.xxh64_intdigest(t, 42) for t in texts.to_pylist()], pa.uint64()),
                        ["VARCHAR"], "UBIGINT", type="arrow")
    return con


def duck(folder: str):
    con = duck_with_draws()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
