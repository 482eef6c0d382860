"""Keyed uniform draws.

``F.rand(seed)`` depends on how rows are split into partitions, changes when a
lost task is recomputed on a different split, and cannot appear in a join
condition. Every random value in this library is instead a pure function of
the row: the seed, a tag naming the purpose of the draw, and the row's key
columns are joined with ``|`` and hashed with XXH64, and the upper 53 bits are
divided by 2**53. The result is uniform on [0, 1), evaluated inside generated
code, and stable under retries, repartitioning and growth of unrelated rows.

Key columns must be non-null and should not be floating point, because
``concat_ws`` skips NULLs and floating-point text differs between engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def _as_col(k) -> Column:
    if isinstance(k, Column):
        return k
    return F.col(k)


def keyed_uniform(seed, tag: str, *keys) -> Column:
    """Uniform draw on [0, 1) keyed by ``seed``, ``tag`` and the key columns.

    ``keys`` are column names or Columns; each is cast to string. Use a distinct
    tag for every column, slot and purpose so that draws are independent.
    """
    parts = [F.lit(str(seed)), F.lit(tag)] + [_as_col(k).cast("string") for k in keys]
    return F.shiftrightunsigned(F.xxhash64(F.concat_ws("|", *parts)), 11) / F.lit(_SCALE)


def uniform_between(u: Column, lo: float, width: float) -> Column:
    """Scale a unit draw to [lo, lo + width)."""
    return F.lit(lo) + u * F.lit(width)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Scale a unit draw to an integer uniform on lo..hi, both ends included."""
    return (F.floor(u * F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def keyed_uniform_sql(seed, tag: str, *key_sql: str) -> str:
    """The same draw in SQL, for an engine with a function ``xxh64(text)``: XXH64 with seed 42, unsigned."""
    parts = [f"'{seed}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql]
    return f"(CAST(xxh64(concat_ws('|', {', '.join(parts)})) >> 11 AS DOUBLE) / CAST({2 ** 53} AS DOUBLE))"
