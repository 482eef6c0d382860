"""How often each day's variants dropped, against the loot rows that pointed at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.epochs import epoch_of
from varforge.operators.arrivals import first_arrivals
from varforge.operators.remap import draw_value, lineage_entries, lineage_lookup
from varforge.plans.drop_reports import EPOCH_SQL
from varforge.plans.reroll import LOOT_SQL, reroll_sql
from varforge.sources.tables import DROP_COLUMNS
from varforge.streaming.drops import remap_drops, remap_drops_sql


def variant_loot_rows(loot: DataFrame, lineage: DataFrame, epochs: DataFrame, seed) -> DataFrame:
    """``(epoch, original_item, value, loot_rows)``: loot lists that each day's re-roll points at a variant.

    Only rows of items with variants are repeated for each day. They are counted by drawn number before
    the lineage is asked whether that variant exists, so no loot row is shuffled for it.
    """
    keys = (loot.select("loot_table", "entry", "item").join(lineage_entries(lineage), "item", "left_semi").distinct())
    drawn = keys.crossJoin(F.broadcast(epochs)).withColumn("_value", draw_value(seed, F.col("epoch")))  # one row per day
    counted = drawn.filter("_value IS NOT NULL").groupBy("epoch", "item", "_value").agg(F.count(F.lit(1)).alias("loot_rows"))
    return counted.join(lineage_lookup(lineage), ["item", "_value"]).select(
        "epoch", F.col("item").alias("original_item"), F.col("_value").alias("value"), "loot_rows")


def variant_drops(drops: DataFrame, loot: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """``(epoch, original_item, value, drops)``: events of each day whose item the re-roll turned into a variant."""
    first = first_arrivals(drops, columns=list(DROP_COLUMNS)).select(*DROP_COLUMNS)
    moved = remap_drops(first, loot, lineage, seed).filter(F.col("item") != F.col("original_item"))
    counted = moved.groupBy("epoch", "original_item", F.col("item").alias("_new")).agg(F.count(F.lit(1)).alias("drops"))
    numbers = lineage_lookup(lineage).select(F.col("item").alias("original_item"), "_new", F.col("_value").alias("value"))
    return counted.join(numbers, ["original_item", "_new"]).select("epoch", "original_item", "value", "drops")


def loot_drop_rate_by_variant(drops: DataFrame, loot: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """Drops per loot row of each variant on every day that has a drop.

    The days come from the drops themselves. Both sides make the same keyed draws, so every drop of a variant finds its loot rows.
    """
    epochs = drops.select(epoch_of(F.col("ts")).alias("epoch")).filter("epoch IS NOT NULL").distinct()
    key = ["epoch", "original_item", "value"]
    both = variant_loot_rows(loot, lineage, epochs, seed).join(variant_drops(drops, loot, lineage, seed), key, "left")
    return both.select(*key, "loot_rows", F.coalesce("drops", F.lit(0)).alias("drops")).withColumn("rate", F.col("drops") / F.col("loot_rows"))


_DAYS_SQL = f"SELECT DISTINCT {EPOCH_SQL} AS epoch FROM loot_drops"
_KEYS_SQL = f"SELECT DISTINCT loot_table, entry, item FROM ({LOOT_SQL}) WHERE item IN (SELECT entry FROM variable_loot_ref)"
_source = f"SELECT l.*, e.epoch FROM ({_KEYS_SQL}) l CROSS JOIN ({_DAYS_SQL}) e WHERE e.epoch IS NOT NULL"
LOOT_DROP_RATE_BY_VARIANT_SQL = f"""
WITH l AS (SELECT epoch, original_item, value, count(*) AS loot_rows
           FROM ({reroll_sql(preset.DEFAULT_SEED, "epoch", source=_source)}) WHERE item <> original_item GROUP BY ALL),
     d AS (SELECT r.epoch, r.original_item, v.value, count(*) AS drops
           FROM (SELECT * FROM ({remap_drops_sql(preset.DEFAULT_SEED)}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1) r
           JOIN variable_loot_ref v ON v.new_entry = r.item WHERE r.item <> r.original_item GROUP BY ALL)
SELECT l.*, COALESCE(d.drops, 0) AS drops, COALESCE(d.drops, 0) / l.loot_rows AS rate
FROM l LEFT JOIN d USING (epoch, original_item, value)
"""
