"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on, how: str = "left", buckets: int = 16,
                salt_from=None) -> DataFrame:
    """Equi-join where ``small`` has one row per key and ``big`` may have hot keys.

    Each ``big`` row gets a salt in 0..buckets-1 from a hash of ``salt_from``
    (default: all its columns); ``small`` is repeated once per salt. A key that
    holds a third of ``big`` is then spread over ``buckets`` tasks, while
    ``small`` grows only ``buckets`` times. The salt is a hash, not a random
    number, so a retried task sees the same rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    source = salt_from or big.columns
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in source]), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    salted_small = salted_small.select(*keys, "_salt", *[c for c in small.columns if c not in keys])
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts no further than ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def broadcast_or_salted_join(big: DataFrame, small: DataFrame, on, how: str = "left", limit: int = 2_000_000,
                             buckets: int = 16, salt_from=None) -> DataFrame:
    """Broadcast ``small`` when a bounded count shows at most ``limit`` rows, else use :func:`salted_join`.

    For joins that adaptive execution cannot re-plan, such as stream-static
    joins inside a micro-batch.
    """
    if bounded_rows(small, limit):
        return big.join(F.broadcast(small), on, how)
    return salted_join(big, small, on, how, buckets, salt_from)


def delete_matching(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys`` (a left anti join); NULL keys never match."""
    return df.join(keys, on, "left_anti")
