"""Alerts for looted items that are the best-rolled copy a character has had of their original.

Each micro-batch publishes its alerts in a folder of its own, in one step. The alerts marked as upgrades also hold
every character's best rolls: a later batch compares its drops with them and needs no state beside the first
arrivals of events. A batch that is repeated after a stop finds the same earlier alerts and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varforge.operators.joins import broadcast_or_salted_join
from varforge.plans.upkeep import FIRST_DROPS_SQL, VARIANT_ROLL_RANKING_SQL, variant_rolls
from varforge.sources.store import list_names
from varforge.streaming.drops import batch_files, first_arrival_state, new_first_arrivals, publish_batch

ALERT_SCHEMA = "event_id BIGINT, character_guid BIGINT, item BIGINT, entry BIGINT, roll DOUBLE, best_before DOUBLE, upgrade BOOLEAN"


def item_rolls(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """``(item, entry, roll)`` of all variants that have a roll, and of their originals with roll 1."""
    variants = variant_rolls(catalog, lineage).filter("roll IS NOT NULL").select(F.col("new_entry").alias("item"), "entry", "roll")
    originals = (lineage.select(F.col("entry").alias("item")).distinct()
                 .join(lineage.select(F.col("new_entry").alias("item")), "item", "left_anti"))
    return variants.unionByName(originals.select("item", F.col("item").alias("entry"), F.lit(1.0).alias("roll")))


def upgrade_alerts(arrived: DataFrame, rolls: DataFrame, earlier: DataFrame) -> DataFrame:
    """An alert for each event in ``arrived`` (one row per event) whose item has a roll.

    ``earlier`` are the alerts of all events that arrived before. Only upgrades among them can be a
    character's best, and an original has few different rolls, so few rows per character are compared.
    """
    counted = (arrived.filter("character_guid IS NOT NULL AND item IS NOT NULL")
               .select("event_id", "ingest_ts", "character_guid", "item"))
    rolled = broadcast_or_salted_join(counted, rolls, "item", "inner", salt_from=["event_id"])
    before = (Window.partitionBy("character_guid", "entry").orderBy("ingest_ts", "event_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    best = earlier.filter("upgrade").groupBy("character_guid", "entry").agg(F.max("roll").alias("_best"))
    rows = (rolled.withColumn("_here", F.max("roll").over(before)).join(best, ["character_guid", "entry"], "left")
            .withColumn("best_before", F.greatest("_here", "_best")))
    return rows.select("event_id", "character_guid", "item", "entry", "roll", "best_before",
                       (F.col("best_before").isNull() | (F.col("roll") > F.col("best_before"))).alias("upgrade"))


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts published so far."""
    if not any(name.startswith("batch_id=") for name in list_names(spark, sink)):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(batch_files(sink))


def run_upgrade_alerts(drops: DataFrame, rolls: DataFrame, sink: str, checkpoint: str) -> None:
    """Process every drop available now; each event is judged once, on its first arrival."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        earlier = read_alerts(updates.sparkSession, sink)
        publish_batch(upgrade_alerts(new_first_arrivals(updates), rolls, earlier), sink, batch_id)

    query = (first_arrival_state(drops).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


STREAM_UPGRADE_ALERTS_SQL = f"""
WITH rolls AS (SELECT new_entry AS item, entry, roll FROM ({VARIANT_ROLL_RANKING_SQL}) WHERE roll IS NOT NULL
               UNION ALL SELECT DISTINCT entry, entry, 1.0 FROM variable_loot_ref WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)),
     best AS (SELECT event_id, character_guid, item, entry, roll,
                     max(roll) OVER (PARTITION BY character_guid, entry ORDER BY ingest_ts, event_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
              FROM ({FIRST_DROPS_SQL}) JOIN rolls USING (item) WHERE character_guid IS NOT NULL)
SELECT *, best_before IS NULL OR roll > best_before AS upgrade FROM best
"""
