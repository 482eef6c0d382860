"""Checks and reports over the loot tables and their re-rolls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.checks import failing_rows
from varforge.operators.joins import salted_join
from varforge.sources.tables import LOOT_COLUMNS


def loot_items_with_variants(loot: DataFrame, lineage: DataFrame) -> DataFrame:
    """Loot rows whose item has variants, with the number of lineage rows for it."""
    counts = lineage.groupBy(F.col("entry").alias("item")).agg(F.count(F.lit(1)).alias("variants"))
    joined = salted_join(loot, counts, "item", "inner", salt_from=["loot_table", "entry"])
    return joined.select("loot_table", *LOOT_COLUMNS, "variants")


def distinct_rows(loot: DataFrame) -> DataFrame:
    """Identical loot rows once, with ``copies`` = their number."""
    return loot.groupBy("loot_table", *LOOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def validate_loot_tables(loot: DataFrame, catalog: DataFrame, references: DataFrame) -> DataFrame:
    """Distinct failing loot rows with the first broken rule and their copy count.

    Item and reference checks are first resolved once per distinct value, then
    attached with salted joins: most rows share reference 0, and one item can
    fill a large share of the table.
    """
    rows = distinct_rows(loot)
    known = catalog.select(F.col("entry").alias("item"), F.lit(True).alias("_known_item"))
    items = rows.select("item").distinct().join(known, "item", "left")
    targets = references.select(F.col("entry").alias("reference")).distinct().withColumn("_known_ref", F.lit(True))
    refs = rows.select("reference").distinct().join(targets, "reference", "left")
    salt = ["loot_table", "entry", "item"]
    rows = salted_join(salted_join(rows, items, "item", "left", salt_from=salt), refs, "reference", "left",
                       salt_from=salt)
    rules = [
        ("unknown_item", (F.col("reference") == 0) & F.col("_known_item").isNull()),
        ("unknown_reference", (F.col("reference") != 0) & F.col("_known_ref").isNull()),
        ("bad_counts", (F.col("mincount") < 1) | (F.col("maxcount") < F.col("mincount"))),
        ("bad_chance", (F.col("chance") > 100) | (F.col("chance") < -100)),
    ]
    return failing_rows(rows, rules).select("loot_table", "entry", "item", "reason", "copies")


def duplicate_loot_rows(loot: DataFrame) -> DataFrame:
    """(table, entry, item) that occur two or more times."""
    return (loot.groupBy("loot_table", "entry", "item").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def loot_item_skew(loot: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` items in the most distinct, non-reference loot rows, with their share.

    The ranking is a top-k (per-partition heaps, then a merge), not a global sort.
    """
    rows = distinct_rows(loot).filter(F.col("reference") == 0)
    per_item = rows.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    head = per_item.orderBy(F.col("rows").desc(), F.col("item").asc()).limit(top)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("item").asc())))
    return (ranked.crossJoin(F.broadcast(total))
            .select(F.col("rank").cast("int").alias("rank"), "item", "rows",
                    (F.col("rows") / F.col("_total")).alias("share")))


def creature_loot_summary(creature: DataFrame) -> DataFrame:
    """Per creature loot list: size, distinct items, quest rows, reference rows and chance total."""
    rows = creature.distinct()
    return rows.groupBy("entry").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(F.col("reference") == 0, F.col("item"))).alias("items"),
        F.count(F.when(F.col("chance") < 0, 1)).alias("quest_rows"),
        F.count(F.when(F.col("reference") != 0, 1)).alias("reference_rows"),
        F.coalesce(F.sum(F.when(F.col("chance") > 0, F.col("chance"))), F.lit(0.0)).alias("chance_sum"),
    )


def remap_hit_rate(detail: DataFrame) -> DataFrame:
    """Per loot table: rows, eligible rows, remapped rows and rows remapped to variant 0."""
    return detail.groupBy("loot_table").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("eligible"), 1)).alias("eligible"),
        F.count(F.when(F.col("item") != F.col("original_item"), 1)).alias("remapped"),
        F.count(F.when((F.col("item") != F.col("original_item")) & (F.col("value") == 0), 1)).alias("value_zero"),
    )


def variant_choice_uniformity(detail: DataFrame, lo: int = preset.REROLL_VALUE_LO,
                              hi: int = preset.REROLL_VALUE_HI) -> DataFrame:
    """Remapped rows per loot table and variant number lo..hi, zero counts included."""
    remapped = detail.filter(F.col("item") != F.col("original_item"))
    counts = remapped.groupBy("loot_table", "value").agg(F.count(F.lit(1)).alias("rows"))
    labels = detail.select("loot_table").distinct()
    grid = labels.withColumn("value", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    return (grid.join(counts, ["loot_table", "value"], "left")
            .select("loot_table", F.col("value").cast("int").alias("value"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def reroll_epoch_diff(two_days: DataFrame) -> DataFrame:
    """Per loot table: eligible rows and rows whose item differs between the two days."""
    return two_days.groupBy("loot_table").agg(
        F.count(F.when(F.col("eligible"), 1)).alias("eligible"),
        F.count(F.when(F.col("item_a") != F.col("item_b"), 1)).alias("changed"))


# Oracle SQL (DuckDB, tables registered as views under their names).
_LOOT = ("SELECT 'creature' AS loot_table, * FROM creature_loot_template "
         "UNION ALL SELECT 'reference' AS loot_table, * FROM reference_loot_template")
_ALL = "loot_table, entry, item, reference, chance, questrequired, lootmode, groupid, mincount, maxcount, comment"

SNAPSHOT_LOOT_TABLES_SQL = f"SELECT {_ALL} FROM ({_LOOT})"
RESTORE_LOOT_TABLES_SQL = SNAPSHOT_LOOT_TABLES_SQL

LOOT_ITEMS_WITH_VARIANTS_SQL = f"""
SELECT {', '.join('l.' + c for c in _ALL.split(', '))}, v.variants
FROM ({_LOOT}) l JOIN (SELECT entry, count(*) AS variants FROM variable_loot_ref GROUP BY entry) v ON v.entry = l.item
"""

VALIDATE_LOOT_TABLES_SQL = f"""
SELECT loot_table, entry, item, reason, copies FROM (
  SELECT d.*, CASE
    WHEN d.reference = 0 AND d.item NOT IN (SELECT entry FROM item_template) THEN 'unknown_item'
    WHEN d.reference <> 0 AND d.reference NOT IN (SELECT entry FROM reference_loot_template) THEN 'unknown_reference'
    WHEN d.mincount < 1 OR d.maxcount < d.mincount THEN 'bad_counts'
    WHEN d.chance > 100 OR d.chance < -100 THEN 'bad_chance' END AS reason
  FROM (SELECT {_ALL}, count(*) AS copies FROM ({_LOOT}) GROUP BY ALL) d)
WHERE reason IS NOT NULL
"""

DUPLICATE_LOOT_ROWS_SQL = f"""
SELECT loot_table, entry, item, count(*) AS copies FROM ({_LOOT}) GROUP BY loot_table, entry, item HAVING count(*) >= 2
"""

LOOT_ITEM_SKEW_SQL = f"""
WITH d AS (SELECT DISTINCT {_ALL} FROM ({_LOOT}) WHERE reference = 0),
     c AS (SELECT item, count(*) AS rows FROM d GROUP BY item)
SELECT CAST(rank AS INTEGER) AS rank, item, rows, share FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, item ASC) AS rank, item, rows,
         rows / (SELECT count(*) FROM d) AS share FROM c)
WHERE rank <= 20
"""

CREATURE_LOOT_SUMMARY_SQL = """
SELECT entry, count(*) AS rows, count(DISTINCT item) FILTER (WHERE reference = 0) AS items,
       count(*) FILTER (WHERE chance < 0) AS quest_rows, count(*) FILTER (WHERE reference <> 0) AS reference_rows,
       COALESCE(sum(chance) FILTER (WHERE chance > 0), 0) AS chance_sum
FROM (SELECT DISTINCT * FROM creature_loot_template) GROUP BY entry
"""


def reroll_catalog_consistency(rerolled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Re-rolled loot rows pointing at an item the catalog lacks, when their original item is in it.

    Such rows mean the lineage and the catalog disagree (a variant listed in
    the lineage was never published, or was removed). The check is resolved
    once per distinct item and attached with a salted join.
    """
    known = catalog.select(F.col("entry").alias("item"), F.lit(True).alias("_known"))
    items = (rerolled.select("item").union(rerolled.select(F.col("original_item").alias("item"))).distinct()
             .join(known, "item", "left"))
    flagged = salted_join(rerolled, items, "item", "left", salt_from=["loot_table", "entry"])
    orig = items.select(F.col("item").alias("original_item"), F.col("_known").alias("_orig_known"))
    flagged = salted_join(flagged, orig, "original_item", "left", salt_from=["loot_table", "entry"])
    bad = flagged.filter(F.col("_known").isNull() & F.col("_orig_known").isNotNull())
    return bad.groupBy("loot_table", "entry", "original_item", "item").agg(F.count(F.lit(1)).alias("copies"))



