"""Reports over the loot-drop history.

Most reports count each event once, by its first arrival. The first arrival is
a grouped ``min_by`` over only the columns a report needs; the report's own
aggregate then runs on the deduplicated rows with partial aggregation, so a
popular item or map is combined on the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varforge.functions.epochs import arrived_before_close, epoch_of, lag_seconds, whole_lag_seconds
from varforge.functions.text import normalise_label
from varforge.operators.arrivals import first_arrivals
from varforge.operators.joins import salted_join
from varforge.sources.tables import DROP_COLUMNS


def dedup_drops(drops: DataFrame) -> DataFrame:
    """One row per event: its first arrival, all columns."""
    return first_arrivals(drops).select(*DROP_COLUMNS)


def _firsts(drops: DataFrame, cols) -> DataFrame:
    return first_arrivals(drops, columns=cols)


def with_epoch(df: DataFrame) -> DataFrame:
    return df.withColumn("epoch", epoch_of(F.col("ts")))


def approx_distinct_characters_per_item(drops: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct characters per item, from one sketch each.

    A sketch grows with the characters it has seen, so rare items cost little, and
    small counts are exact. ``2**14`` registers give an error below 1% for large ones.
    """
    rows = drops.filter(F.col("item").isNotNull() & F.col("character_guid").isNotNull())
    sketch = F.hll_sketch_agg("character_guid", log_registers)
    return rows.groupBy("item").agg(F.hll_sketch_estimate(sketch).cast("long").alias("characters_est"))


def approx_daily_active_characters(drops: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Estimated distinct looting characters per epoch.

    ``rsd`` 0.007 gives 2**15 registers per day: a standard error near 0.6%
    for large counts and less under linear counting for small ones.
    """
    rows = with_epoch(drops).filter(F.col("epoch").isNotNull() & F.col("character_guid").isNotNull())
    return rows.groupBy("epoch").agg(F.approx_count_distinct("character_guid", rsd).cast("long").alias("characters_est"))


def drop_lag_quantiles(drops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per epoch: event count and approximate lag quantiles 0.5, 0.9, 0.99, 0.999."""
    rows = with_epoch(_firsts(drops, ["ts"])).filter(F.col("epoch").isNotNull())
    lag = lag_seconds(F.col("ts"), F.col("ingest_ts"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99, 0.999], accuracy)
    out = rows.groupBy("epoch").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("epoch", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])])


def approx_top_dropped_items(drops: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all counted events, with their counts and share."""
    rows = _firsts(drops, ["item"]).filter(F.col("item").isNotNull())
    per_item = rows.groupBy("item").agg(F.count(F.lit(1)).alias("drops_est"))
    total = rows.agg(F.count(F.lit(1)).alias("_t"))
    return (per_item.crossJoin(F.broadcast(total))
            .filter(F.col("drops_est") >= F.col("_t") * F.lit(min_share))
            .select("item", "drops_est", (F.col("drops_est") / F.col("_t")).alias("share_est")))


def _base_items(rows: DataFrame, lineage: DataFrame) -> DataFrame:
    """Attach ``base_item`` (the original of a variant, else the item) and ``is_variant``.

    Callers aggregate ``rows`` first, so the join sees one row per item (and
    day or character), however many drops a popular item has.
    """
    look = lineage.groupBy(F.col("new_entry").alias("item")).agg(F.min("entry").alias("_base"))
    return (salted_join(rows, look, "item", "left")
            .withColumn("is_variant", F.col("_base").isNotNull())
            .withColumn("base_item", F.coalesce(F.col("_base"), F.col("item"))).drop("_base"))


def character_variant_collection(drops: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per character: events, distinct variant items and distinct base items."""
    rows = _firsts(drops, ["character_guid", "item"]).filter(
        F.col("character_guid").isNotNull() & F.col("item").isNotNull())
    per_item = rows.groupBy("character_guid", "item").agg(F.count(F.lit(1)).alias("_n"))
    per_item = _base_items(per_item, lineage)
    return per_item.groupBy("character_guid").agg(
        F.sum("_n").cast("long").alias("drops"),
        F.count(F.when(F.col("is_variant"), 1)).alias("variant_items"),
        F.countDistinct("base_item").alias("base_items"))


def first_drop_per_variant(drops: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per variant that dropped: its first drop time, event and character, and its event count.

    Drops of variants are selected with a salted semi join and aggregated per
    item before the lineage join, so no item's rows are shuffled to one task.
    """
    look = lineage.groupBy(F.col("new_entry").alias("item")).agg(
        F.min(F.struct("entry", "value")).alias("_l"))
    variant_items = look.select("item")
    rows = salted_join(drops.filter(F.col("item").isNotNull()), variant_items, "item", "left_semi",
                       salt_from=["event_id", "ingest_ts"])
    first = F.min(F.struct("ts", "event_id", "character_guid"))
    per_item = rows.groupBy("item").agg(first.alias("_f"), F.countDistinct("event_id").alias("drops"))
    out = per_item.join(look, "item", "inner")
    return out.select("item", F.col("_l.entry").alias("entry"), F.col("_l.value").alias("value"),
                      F.col("_f.ts").alias("first_ts"), F.col("_f.event_id").alias("first_event"),
                      F.col("_f.character_guid").alias("first_character"), "drops")


def unknown_drop_items(drops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dropped items that no catalog row describes, with counts and first and last times."""
    rows = _firsts(drops, ["ts", "item"]).filter(F.col("item").isNotNull())
    per_item = rows.groupBy("item").agg(F.count(F.lit(1)).alias("drops"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))
    return per_item.join(catalog.select(F.col("entry").alias("item")), "item", "left_anti")


def drops_per_map_day(drops: DataFrame) -> DataFrame:
    """Per epoch and map: events, units and distinct characters."""
    rows = with_epoch(_firsts(drops, ["ts", "map_id", "item_count", "character_guid"])).filter(F.col("epoch").isNotNull())
    return rows.groupBy("epoch", "map_id").agg(
        F.count(F.lit(1)).alias("drops"), F.sum("item_count").cast("long").alias("units"),
        F.countDistinct("character_guid").alias("characters"))


def item_drop_trend(drops: DataFrame, days: int = 7) -> DataFrame:
    """Daily drops per item from its first day to the last day, with a trailing mean.

    Days without drops are filled with 0. Each item's series is a window over
    at most one row per day, so no group grows with the number of drops.
    """
    rows = with_epoch(_firsts(drops, ["ts", "item"])).filter(F.col("epoch").isNotNull() & F.col("item").isNotNull())
    daily = rows.groupBy("item", "epoch").agg(F.count(F.lit(1)).alias("_n"))
    last = daily.agg(F.max("epoch").alias("_last"))
    starts = daily.groupBy("item").agg(F.min("epoch").alias("_first"))
    grid = (starts.crossJoin(F.broadcast(last))
            .select("item", F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("epoch")))
    series = grid.join(daily, ["item", "epoch"], "left").withColumn("drops", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    w = Window.partitionBy("item").orderBy("epoch").rowsBetween(-(days - 1), 0)
    return series.select("item", F.col("epoch").cast("int").alias("epoch"), "drops",
                         (F.sum("drops").over(w) / F.lit(float(days))).alias("mean_7d"))


def drop_source_breakdown(drops: DataFrame) -> DataFrame:
    """Per epoch and normalised source kind: events, units and events without a source entry."""
    rows = with_epoch(_firsts(drops, ["ts", "source_type", "source_entry", "item_count"])).filter(F.col("epoch").isNotNull())
    return rows.groupBy("epoch", normalise_label(F.col("source_type")).alias("source")).agg(
        F.count(F.lit(1)).alias("drops"), F.sum("item_count").cast("long").alias("units"),
        F.count(F.when(F.col("source_entry").isNull(), 1)).alias("null_source_entry"))


def late_drop_report(drops: DataFrame) -> DataFrame:
    """Per epoch: events, late arrivals (over 1 hour, after the 48-hour close), early ones and the largest lag."""
    rows = with_epoch(_firsts(drops, ["ts"])).filter(F.col("epoch").isNotNull())
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    return rows.groupBy("epoch").agg(
        F.count(F.lit(1)).alias("drops"),
        F.count(F.when(lag_us > F.lit(3600 * 1_000_000), 1)).alias("late_1h"),
        F.count(F.when(~arrived_before_close(F.col("ingest_ts"), F.col("epoch")), 1)).alias("late_48h"),
        F.count(F.when(lag_us < 0, 1)).alias("early"),
        F.max(whole_lag_seconds(F.col("ts"), F.col("ingest_ts"))).alias("max_lag_seconds"))


def drops_per_base_item(drops: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per epoch and original item: events, events of its variants and distinct variants seen."""
    rows = with_epoch(_firsts(drops, ["ts", "item"])).filter(F.col("epoch").isNotNull() & F.col("item").isNotNull())
    per_item = _base_items(rows.groupBy("epoch", "item").agg(F.count(F.lit(1)).alias("_n")), lineage)
    return per_item.groupBy("epoch", "base_item").agg(
        F.sum("_n").cast("long").alias("drops"),
        F.coalesce(F.sum(F.when(F.col("is_variant"), F.col("_n"))), F.lit(0)).cast("long").alias("variant_drops"),
        F.count(F.when(F.col("is_variant"), 1)).alias("distinct_variants"))


def top_items_per_day(drops: DataFrame, top: int = 10, shards: int = 64) -> DataFrame:
    """The ``top`` most dropped items of each epoch, with their share of the epoch's events.

    The ranking is an exact two-phase top-k: first within hash shards of each
    epoch's items, then over the at most ``shards * top`` survivors, so no
    task sorts all items of a day.
    """
    rows = with_epoch(_firsts(drops, ["ts", "item"])).filter(F.col("epoch").isNotNull() & F.col("item").isNotNull())
    daily = rows.groupBy("epoch", "item").agg(F.count(F.lit(1)).alias("drops"))
    totals = daily.groupBy("epoch").agg(F.sum("drops").alias("_total"))
    order = [F.col("drops").desc(), F.col("item").asc()]
    sharded = daily.withColumn("_shard", F.pmod(F.xxhash64("item"), F.lit(shards)))
    local = (sharded.withColumn("_r", F.row_number().over(Window.partitionBy("epoch", "_shard").orderBy(*order)))
             .filter(F.col("_r") <= top).drop("_r", "_shard"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("epoch").orderBy(*order)))
    ranked = ranked.filter(F.col("rank") <= top)
    return (ranked.join(totals, "epoch")
            .select("epoch", F.col("rank").cast("int").alias("rank"), "item", "drops",
                    (F.col("drops") / F.col("_total")).alias("share")))


# Oracle SQL (DuckDB, tables registered as views under their names).
SCHEDULE_START_US = 1_699_501_500_000_000
DAY_US = 86_400_000_000
FIRST_ARRIVALS_SQL = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                      "(PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM loot_drops) WHERE rn = 1")
EPOCH_SQL = (f"CASE WHEN epoch_us(ts) >= {SCHEDULE_START_US} "
             f"THEN CAST(floor((epoch_us(ts) - {SCHEDULE_START_US}) / {DAY_US}) AS INTEGER) END")
FIRST_WITH_EPOCH_SQL = f"SELECT *, {EPOCH_SQL} AS epoch FROM ({FIRST_ARRIVALS_SQL})"
CLOSE_US_SQL = f"({SCHEDULE_START_US} + (CAST(epoch AS BIGINT) + 1) * {DAY_US} + 172800000000)"
_BASE = "SELECT new_entry, min(entry) AS base FROM variable_loot_ref GROUP BY new_entry"

DEDUP_DROPS_SQL = ("SELECT event_id, ts, ingest_ts, character_guid, map_id, source_type, source_entry, item, "
                   f"item_count FROM ({FIRST_ARRIVALS_SQL})")

CHARACTER_VARIANT_COLLECTION_SQL = f"""
SELECT character_guid, count(*) AS drops, count(DISTINCT CASE WHEN b.base IS NOT NULL THEN f.item END) AS variant_items,
       count(DISTINCT COALESCE(b.base, f.item)) AS base_items
FROM ({FIRST_ARRIVALS_SQL}) f LEFT JOIN ({_BASE}) b ON b.new_entry = f.item
WHERE character_guid IS NOT NULL AND f.item IS NOT NULL GROUP BY character_guid
"""

FIRST_DROP_PER_VARIANT_SQL = """
WITH l AS (SELECT new_entry, min(entry) AS entry, min(value) AS value FROM variable_loot_ref GROUP BY new_entry),
     d AS (SELECT * FROM loot_drops WHERE item IN (SELECT new_entry FROM l)),
     f AS (SELECT item, min({'ts': ts, 'e': event_id, 'c': character_guid}) AS m, count(DISTINCT event_id) AS drops
           FROM d GROUP BY item)
SELECT f.item, l.entry, l.value, f.m.ts AS first_ts, f.m.e AS first_event, f.m.c AS first_character, f.drops
FROM f JOIN l ON l.new_entry = f.item
"""

UNKNOWN_DROP_ITEMS_SQL = f"""
SELECT item, count(*) AS drops, min(ts) AS first_ts, max(ts) AS last_ts FROM ({FIRST_ARRIVALS_SQL})
WHERE item IS NOT NULL AND item NOT IN (SELECT entry FROM item_template) GROUP BY item
"""

DROPS_PER_MAP_DAY_SQL = f"""
SELECT epoch, map_id, count(*) AS drops, sum(item_count) AS units, count(DISTINCT character_guid) AS characters
FROM ({FIRST_WITH_EPOCH_SQL}) WHERE epoch IS NOT NULL GROUP BY epoch, map_id
"""

ITEM_DROP_TREND_SQL = f"""
WITH d AS (SELECT item, epoch, count(*) AS n FROM ({FIRST_WITH_EPOCH_SQL})
           WHERE epoch IS NOT NULL AND item IS NOT NULL GROUP BY item, epoch),
     g AS (SELECT s.item, CAST(e.epoch AS INTEGER) AS epoch
           FROM (SELECT item, min(epoch) AS f FROM d GROUP BY item) s,
                LATERAL (SELECT unnest(range(s.f, (SELECT max(epoch) FROM d) + 1)) AS epoch) e),
     s AS (SELECT g.item, g.epoch, COALESCE(d.n, 0) AS drops FROM g LEFT JOIN d ON d.item = g.item AND d.epoch = g.epoch)
SELECT item, epoch, drops,
       sum(drops) OVER (PARTITION BY item ORDER BY epoch ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS mean_7d
FROM s
"""

DROP_SOURCE_BREAKDOWN_SQL = f"""
SELECT epoch, lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g')) AS source, count(*) AS drops,
       sum(item_count) AS units, count(*) FILTER (WHERE source_entry IS NULL) AS null_source_entry
FROM ({FIRST_WITH_EPOCH_SQL}) WHERE epoch IS NOT NULL GROUP BY ALL
"""

LATE_DROP_REPORT_SQL = f"""
SELECT epoch, count(*) AS drops,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(ingest_ts) >= {CLOSE_US_SQL}) AS late_48h,
       count(*) FILTER (WHERE epoch_us(ingest_ts) < epoch_us(ts)) AS early,
       max(CAST(floor((epoch_us(ingest_ts) - epoch_us(ts)) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM ({FIRST_WITH_EPOCH_SQL}) WHERE epoch IS NOT NULL GROUP BY epoch
"""

DROPS_PER_BASE_ITEM_SQL = f"""
SELECT epoch, COALESCE(b.base, f.item) AS base_item, count(*) AS drops,
       count(*) FILTER (WHERE b.base IS NOT NULL) AS variant_drops,
       count(DISTINCT CASE WHEN b.base IS NOT NULL THEN f.item END) AS distinct_variants
FROM ({FIRST_WITH_EPOCH_SQL}) f LEFT JOIN ({_BASE}) b ON b.new_entry = f.item
WHERE epoch IS NOT NULL AND f.item IS NOT NULL GROUP BY ALL
"""

TOP_ITEMS_PER_DAY_SQL = f"""
WITH d AS (SELECT epoch, item, count(*) AS drops FROM ({FIRST_WITH_EPOCH_SQL})
           WHERE epoch IS NOT NULL AND item IS NOT NULL GROUP BY epoch, item)
SELECT epoch, CAST(rank AS INTEGER) AS rank, item, drops, share FROM (
  SELECT epoch, item, drops, row_number() OVER (PARTITION BY epoch ORDER BY drops DESC, item ASC) AS rank,
         drops / sum(drops) OVER (PARTITION BY epoch) AS share FROM d)
WHERE rank <= 10
"""
