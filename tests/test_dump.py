"""Database dumps: the text of each record, and every value read back. Texts and numbers are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from varforge.jobs.live import export_database_dump
from varforge.sources.dump import read_dump, records, write_dump

TABLES = ("item_template", "variable_loot_ref", "creature_loot_template", "reference_loot_template")
NUMBERS = [310.0, 0.013, -4.5, 0.0, 1e300, -1.5e-7, 2e-3, 1e23, 2.0 ** -44, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 123456789012345680.0, 1e7, 1e-3]


def as_field(value) -> str:
    if value is None or isinstance(value, float) and not np.isfinite(value):
        return r"\N"
    if isinstance(value, float):
        return np.format_float_positional(value, trim="-")
    if isinstance(value, str):
        return "".join("\\" + c if c in "\\\t\n" else c for c in value)
    return str(value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dump_holds_every_row_of_the_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = Counter((name, "\t".join(map(as_field, row))) for name in TABLES
                   for row in duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'").fetchall())
    assert Counter(map(tuple, export_database_dump(spark, data_dir).collect())) == want


def test_values_are_read_back_from_the_files(spark):
    random = np.random.default_rng(1).integers(0, 2 ** 63, 2_000).view(np.float64)
    numbers = [*NUMBERS, *random[np.isfinite(random)].tolist(), *np.random.default_rng(2).random(2_000).tolist()]
    texts = ["", None, "\\N", "\\", "a\tb\nc\\", "\n", "\r\n", "\t", "'quoted\" ", "é日本😀", "\\\n" * 20_000]
    rows = [(i, x, texts[i % len(texts)], i % 3 == 0) for i, x in enumerate(numbers)]
    table = spark.createDataFrame([*rows, (None, None, None, None)], "id long, x double, text string, flag boolean").repartition(3)
    assert {r[0].split("\t")[1] for r in records(table.filter("text = ''")).collect()} <= {as_field(x) for x in numbers}
    folder = f"{tempfile.mkdtemp(prefix='dump-')}/dump"
    write_dump({"a": table, "empty": table.limit(0)}, folder)
    assert Counter(read_dump(spark, folder, "a", table.schema).collect()) == Counter(table.collect())
    assert read_dump(spark, folder, "empty", table.schema).count() == 0
    with pytest.raises(FileExistsError):
        write_dump({"a": table}, folder)


def test_a_failed_dump_leaves_no_folder(spark):
    folder = f"{tempfile.mkdtemp(prefix='dump-')}/dump"
    good = spark.range(3)
    with pytest.raises(Exception):
        write_dump({"a": good, "b": good.select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x"))}, folder)
    assert not os.path.exists(folder)
