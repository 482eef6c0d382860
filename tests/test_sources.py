"""Pool file, versioned tables and one-time snapshots."""

from __future__ import annotations

import os
import tempfile

import pytest
from varforge.sources.store import VersionedTable, snapshot

HEADER = "﻿name,spell_id,power\r\n"


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="pool-")
    path = os.path.join(folder, "pool.csv")
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    return path


def test_versioned_table_pointer(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="vt-"), "t")
    t = VersionedTable(base)
    t.write(spark.range(3), "a")
    t.write(spark.range(5), "b")
    assert t.current_version(spark) == "b" and t.read(spark).count() == 5
    assert t.read_version(spark, "a").count() == 3


def test_snapshot_only_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "backup")
    assert snapshot(spark.range(4), path).count() == 4
    with pytest.raises(Exception):
        snapshot(spark.range(4), path)
