"""A key holding a third of the rows does not land in one task."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from varforge.operators.joins import salted_join
from varforge.operators.remap import literal_passes, reroll


@contextlib.contextmanager
def shuffled_joins(spark):
    """Disable broadcasts and adaptive re-planning, so joins shuffle by their keys."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _loot(spark, n=30000):
    rows = spark.range(n).select(
        F.lit("creature").alias("loot_table"), F.col("id").alias("entry"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 1000 + 10).cast("long").alias("item"))
    lineage = spark.range(150).select((F.col("id") % 50).cast("int").alias("value"),
                                      (F.col("id") + 500).alias("new_entry"),
                                      (F.lit(5) + F.floor(F.col("id") / 50) * 100).cast("long").alias("entry"))
    return rows, lineage


def _largest_share(df) -> float:
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    return max(r["count"] for r in sizes) / sum(r["count"] for r in sizes)


def test_reroll_spreads_hot_item(spark):
    loot, lineage = _loot(spark)
    with shuffled_joins(spark):
        out = reroll(loot, lineage, 1, 3, with_detail=True)
        share = _largest_share(out)
        assert out.count() == 30000
    assert share < 0.15


def test_literal_passes_spread_hot_item(spark):
    loot, lineage = _loot(spark)
    with shuffled_joins(spark):
        share = _largest_share(literal_passes(loot, lineage, 1, 3, passes=2))
    assert share < 0.15


def test_salted_join_spreads_hot_key(spark):
    loot, _ = _loot(spark)
    facts = spark.range(10, 1010).select(F.col("id").alias("item"), F.lit(True).alias("known")).unionByName(
        spark.range(1).select(F.lit(5).cast("long").alias("item"), F.lit(True).alias("known")))
    with shuffled_joins(spark):
        plain = _largest_share(loot.join(facts, "item", "left"))
        salted = _largest_share(salted_join(loot, facts, "item", "left", salt_from=["entry"]))
    assert plain > 0.3 and salted < 0.15


def test_group_maximum_does_not_shuffle_wide_rows(spark):
    from varforge.operators.effects import ratio_to_group_max
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("kind"), F.col("id").cast("double").alias("power"))
    with shuffled_joins(spark):
        out = ratio_to_group_max(rows, "kind", "power")
        assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        assert {r.group_max for r in out.collect()} == {997.0, 998.0, 999.0}
