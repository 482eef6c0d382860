"""Changes to a published catalog that keep what players own: missing variants, replaced keys, rankings, patches.

The SQL constants state results over the given tables (DuckDB, tables as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.numeric import store_lenient
from varforge.operators.arrivals import first_arrivals
from varforge.operators.effects import update_from
from varforge.operators.keys import global_rank, key_stats, variant_key
from varforge.operators.perturb import scale_columns
from varforge.operators.scope import CANDIDATES_SQL, PRESET_RULE, ScopeRule, candidates, scope_filter
from varforge.plans.variants import PLAN_VARIANT_KEYS_SQL, PLANNED_KEYS_SQL, eligible_items

ROLL_DIGITS = 9


def missing_variants(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE, n: int = preset.VARIANTS) -> DataFrame:
    """``(value, new_entry, entry)`` for every variant number that an eligible original lacks.

    The gaps are irregular, so they have no formula for their keys. They are ranked by value and then
    original in ranges, and each range starts where the ones before it end (see
    :func:`varforge.operators.keys.global_rank`). New keys follow the largest one in catalog or lineage.
    """
    held = (lineage.filter(F.col("value").between(0, n - 1)).groupBy("entry").agg(F.collect_set("value").alias("_held")))  # n numbers at most
    numbers = F.sequence(F.lit(0), F.lit(n - 1))
    gaps = (eligible_items(catalog, lineage, rule).select("entry").join(held, "entry", "left")
            .select("entry", F.explode(F.array_except(numbers, F.coalesce("_held", F.array().cast("array<int>")))).alias("value")))
    ranked = global_rank(gaps.withColumn("_order", F.struct("value", "entry")), "_order", "_rank")
    top = catalog.select("entry").unionByName(lineage.select(F.col("new_entry").alias("entry"))).agg(F.max("entry").alias("_top"))
    return ranked.crossJoin(F.broadcast(top)).select("value", (F.col("_top") + 1 + F.col("_rank")).cast("long").alias("new_entry"), "entry")


def owned_variants(drops: DataFrame, lineage: DataFrame) -> DataFrame:
    """``(character_guid, old_item, entry, value, drops)``: the variants that each character has looted, every event once.

    Drops are counted per character and item before the lineage is joined, so a popular item is a
    row per character by then.
    """
    first = first_arrivals(drops, columns=["character_guid", "item"]).filter("character_guid IS NOT NULL AND item IS NOT NULL")
    counted = first.groupBy("character_guid", F.col("item").alias("old_item")).agg(F.count(F.lit(1)).alias("drops"))
    return counted.join(lineage.select(F.col("new_entry").alias("old_item"), "entry", "value"), "old_item")


def carry_over(owned: DataFrame, catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """What each owned variant becomes when the next run replaces all variants.

    The next run's keys follow from an original's rank and the variant number, so only the originals
    are ranked. An original out of scope stands in for its variants itself; one that is gone leaves none.
    """
    originals = candidates(catalog, lineage)
    ranked = global_rank(scope_filter(originals, rule).select("entry"), "entry", "_rank")
    known = originals.select("entry").join(ranked, "entry", "left").withColumn("_known", F.lit(True))
    planned = owned.join(known, "entry", "left").crossJoin(F.broadcast(key_stats(originals, ranked)))
    return planned.select(
        "character_guid", "old_item", "entry", "value",
        F.when(F.col("_rank").isNotNull(), variant_key()).when(F.col("_known"), F.col("entry")).alias("new_item"),
        F.when(F.col("_rank").isNotNull(), "variant").when(F.col("_known"), "original").otherwise("lost").alias("outcome"), "drops")


def replace_items(inventory: DataFrame, replacements: DataFrame) -> DataFrame:
    """Give each character's items their replacement, all at once.

    A new key may be another item's old key. Every row is looked up once, by what it was before, so
    nothing is replaced twice. Lost items become null; items without a replacement stay.
    """
    changes = replacements.select("character_guid", F.col("old_item").alias("_old"), F.col("new_item").alias("item"))
    return update_from(inventory.withColumn("_old", F.col("item")), changes, ["character_guid", "_old"], ["item"]).drop("_old")


def variant_rolls(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """``(new_entry, entry, value, better, worse, roll)`` of every variant whose original is in the catalog with it.

    ``roll`` is the mean of variant over original in the scaled columns where the original is above 0.
    """
    columns = preset.JITTER_COLUMNS
    own = catalog.select(F.col("entry").alias("new_entry"), *[F.col(c).cast("double").alias(f"v_{c}") for c in columns])
    original = catalog.select("entry", *[F.when(F.col(c) > 0, F.col(c).cast("double")).alias(f"o_{c}") for c in columns])
    rows = lineage.select("value", "new_entry", "entry").join(own, "new_entry").join(original, "entry")
    ratios = [F.col(f"v_{c}") / F.col(f"o_{c}") for c in columns]
    count = sum((r.isNotNull().cast("int") for r in ratios), F.lit(0))
    total = sum((F.coalesce(r, F.lit(0.0)) for r in ratios), F.lit(0.0))

    def counted(sign: int):
        return sum((F.coalesce((sign * (F.col(f"v_{c}") - F.col(f"o_{c}")) > 0).cast("int"), F.lit(0)) for c in columns), F.lit(0))

    return rows.select("new_entry", "entry", "value", counted(1).alias("better"), counted(-1).alias("worse"),
                       F.round(F.try_divide(total, count), ROLL_DIGITS).alias("roll"))


def rank_rolls(rolls: DataFrame) -> DataFrame:
    """Add ``roll_rank`` among the variants of an original, equal rolls sharing a rank. An original has few variants."""
    best_first = Window.partitionBy("entry").orderBy(F.col("roll").desc_nulls_last())
    return rolls.withColumn("roll_rank", F.when(F.col("roll").isNotNull(), F.rank().over(best_first)))


def balance_patch(originals: DataFrame, item_class: int, percent: int) -> DataFrame:
    """``(entry, <scaled columns>)``: each old value times ``percent`` / 100, for the originals of one class.

    Whole numbers come as BIGINT; storing them must fit them to their column.
    """
    rows = originals.filter(F.col("class") == item_class).select("entry", *preset.JITTER_COLUMNS)
    return rows if percent == 100 else scale_columns(rows, {c: (F.lit(int(percent)), F.lit(100)) for c in preset.JITTER_COLUMNS})


def patched_rows(catalog: DataFrame, lineage: DataFrame, patch: DataFrame) -> DataFrame:
    """``(entry, original, class, <scaled columns>)`` of every original in ``patch`` and of its variants, after the patch.

    A variant keeps its roll: it changes by the same factor as its original. Where the original had
    0 or nothing, or did not change, the variant's value stays.
    """
    columns = preset.JITTER_COLUMNS
    old = catalog.select("entry", *[F.col(c).alias(f"_old_{c}") for c in columns])
    change = patch.select("entry", *[F.col(c).alias(f"_new_{c}") for c in columns]).join(old, "entry").withColumnRenamed("entry", "original")
    members = lineage.select(F.col("new_entry").alias("entry"), F.col("entry").alias("original"))
    variants = catalog.select("entry", "class", *columns).join(members, "entry").join(change, "original")
    same = {c: (F.col(f"_old_{c}") == 0) | F.col(f"_old_{c}").isNull() | F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")) for c in columns}
    kept = variants.withColumns({f"_kept_{c}": F.when(same[c], F.col(c)) for c in columns})
    moved = scale_columns(kept, {c: (F.col(f"_new_{c}"), F.when(~same[c], F.col(f"_old_{c}"))) for c in columns})
    fitted = moved.withColumns({c: F.when(same[c], F.col(f"_kept_{c}")).otherwise(
        store_lenient(F.col(c), moved.schema[c].dataType, catalog.schema[c].dataType)) for c in columns})
    own = catalog.select("entry", "class").join(patch, "entry").withColumn("original", F.col("entry"))
    order = ["entry", "original", "class", *columns]
    return own.select(*order).unionByName(fitted.select(*order))


def season_fates(catalog: DataFrame, lineage: DataFrame, drops: DataFrame, loot: DataFrame, start) -> DataFrame:
    """``(new_entry, entry, value, kept)`` of the variants in the catalog: looted before ``start``, or named by a loot row, means kept."""
    old = lineage.join(catalog.select(F.col("entry").alias("new_entry")), "new_entry", "left_semi")
    in_use = drops.filter(F.col("ts") < start).select("item").unionByName(loot.select("item")).distinct()
    marked = old.join(in_use.select(F.col("item").alias("new_entry"), F.lit(True).alias("_used")), "new_entry", "left")
    return marked.select("new_entry", "entry", "value", F.coalesce("_used", F.lit(False)).alias("kept"))


def recover_lineage(catalog: DataFrame, n: int = preset.VARIANTS) -> DataFrame:
    """``(value, new_entry, entry)`` of the catalog rows that look like variants of another row.

    A run changes only certain columns. Rows equal in all others form a family: its smallest key is the
    original, and with exactly ``n`` variants their order gives the variant numbers. Other families
    get no numbers. They are never sorted, however large, since only a family's size and smallest key are needed.
    """
    changed = {"entry", *preset.JITTER_COLUMNS, *preset.SOCKET_FILLS, *preset.ALL_SLOT_COLUMNS}
    shared = F.to_json(F.struct(*[F.col(c) for c in catalog.columns if c not in changed]), {"ignoreNullFields": "false"})
    rows = catalog.select(F.sha2(shared, 256).alias("family"), F.col("entry").alias("new_entry"))
    families = rows.groupBy("family").agg(F.min("new_entry").alias("entry"), (F.count(F.lit(1)) - 1).alias("variants")).filter("variants > 0")
    members = rows.join(families, "family").filter("new_entry > entry")
    whole, other = members.filter(F.col("variants") == n), members.filter(F.col("variants") != n)
    number = F.row_number().over(Window.partitionBy("entry").orderBy("new_entry")) - 1  # n rows
    return whole.select(number.alias("value"), "new_entry", "entry").unionByName(
        other.select(F.lit(None).cast("int").alias("value"), "new_entry", "entry"))


ADD_MISSING_VARIANTS_SQL = f"""
WITH elig AS (SELECT DISTINCT entry FROM ({PLAN_VARIANT_KEYS_SQL})),
     gaps AS (SELECT it.value, e.entry, row_number() OVER (ORDER BY it.value, e.entry) AS r
              FROM elig e CROSS JOIN range({preset.VARIANTS}) AS it(value)
              WHERE NOT EXISTS (SELECT 1 FROM variable_loot_ref l WHERE l.entry = e.entry AND l.value = it.value)),
     top AS (SELECT max(k) AS m FROM (SELECT entry AS k FROM item_template UNION ALL SELECT new_entry FROM variable_loot_ref))
SELECT value, new_entry, entry, FALSE AS added FROM variable_loot_ref
UNION ALL SELECT value, m + 1 + r, entry, TRUE FROM gaps, top
"""

FIRST_DROPS_SQL = "SELECT * FROM loot_drops QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1"

CARRY_OVER_OWNED_VARIANTS_SQL = f"""
SELECT d.character_guid, d.item AS old_item, l.entry, l.value,
       CASE WHEN c.entry IS NOT NULL THEN COALESCE(p.new_entry, l.entry) END AS new_item,
       CASE WHEN p.new_entry IS NOT NULL THEN 'variant' WHEN c.entry IS NOT NULL THEN 'original' ELSE 'lost' END AS outcome,
       count(*) AS drops
FROM ({FIRST_DROPS_SQL}) d JOIN variable_loot_ref l ON l.new_entry = d.item
LEFT JOIN ({PLAN_VARIANT_KEYS_SQL}) p ON p.entry = l.entry AND p.value = l.value
LEFT JOIN ({CANDIDATES_SQL}) c ON c.entry = l.entry
WHERE d.character_guid IS NOT NULL GROUP BY ALL
"""

_ratios = ", ".join(f"CASE WHEN o.{c} > 0 THEN CAST(v.{c} AS DOUBLE) / o.{c} END" for c in preset.JITTER_COLUMNS)
VARIANT_ROLL_RANKING_SQL = f"""
WITH r AS (SELECT l.new_entry, l.entry, l.value, list_filter([{_ratios}], lambda x: x IS NOT NULL) AS q
           FROM variable_loot_ref l JOIN item_template v ON v.entry = l.new_entry JOIN item_template o ON o.entry = l.entry),
     m AS (SELECT *, round(list_sum(q) / NULLIF(len(q), 0), {ROLL_DIGITS}) AS roll FROM r)
SELECT new_entry, entry, value, len(list_filter(q, lambda x: x > 1)) AS better, len(list_filter(q, lambda x: x < 1)) AS worse, roll,
       CASE WHEN roll IS NOT NULL THEN rank() OVER (PARTITION BY entry ORDER BY roll DESC NULLS LAST) END AS roll_rank
FROM m
"""


def _patched_sql(c: str, percent: int = 110) -> str:
    """Value of column ``c`` after the patch: of the original itself, or of a variant that follows it."""
    whole = not c.startswith("dmg_")
    new = f"(o.{c} * {percent} / 100.0)" if not whole else f"round_even(CAST(o.{c} AS DOUBLE) * {percent} / 100, 0)"
    moved = f"CAST(v.{c} AS DOUBLE) * {new} / o.{c}"
    return (f"CASE WHEN v.entry = o.entry THEN {new} WHEN COALESCE(o.{c}, 0) = 0 THEN v.{c} "
            f"ELSE {f'round_even({moved}, 0)' if whole else moved} END AS {c}")


APPLY_CATALOG_PATCH_SQL = f"""
SELECT v.entry, o.entry AS original, {", ".join(map(_patched_sql, preset.JITTER_COLUMNS))}
FROM ({CANDIDATES_SQL}) o
JOIN (SELECT new_entry AS key, entry AS original FROM variable_loot_ref UNION ALL SELECT entry, entry FROM ({CANDIDATES_SQL})) m ON m.original = o.entry
JOIN item_template v ON v.entry = m.key
WHERE o.class = 4
"""


def season_rollover_sql(start: str, reroll: str) -> str:
    """SQL of a season's variants, from the UTC time ``start`` and the SQL of the loot re-rolled with view ``lineage``."""
    return f"""
WITH planned AS (SELECT *, row_number() OVER (ORDER BY value, entry) AS r FROM ({PLANNED_KEYS_SQL})),
     top AS (SELECT max(k) AS m FROM (SELECT entry AS k FROM item_template UNION ALL SELECT new_entry FROM variable_loot_ref)),
     fresh AS (SELECT value, m + 1 + r AS new_entry, entry FROM planned, top),
     used AS (SELECT item FROM loot_drops WHERE ts < TIMESTAMPTZ '{start}' UNION SELECT item FROM creature_loot_template
              UNION SELECT item FROM reference_loot_template),
     fates AS (SELECT new_entry, entry, value, CASE WHEN new_entry IN (SELECT item FROM used WHERE item IS NOT NULL) THEN 'kept' ELSE 'deleted' END AS fate
               FROM variable_loot_ref WHERE new_entry IN (SELECT entry FROM item_template)
               UNION ALL SELECT new_entry, entry, value, 'new' FROM fresh),
     rolled AS (SELECT item, count(*) AS n FROM ({reroll}) GROUP BY item)
SELECT f.*, COALESCE(n, 0) AS loot_rows FROM fates f LEFT JOIN rolled ON rolled.item = f.new_entry
"""

# Catalog columns that a run never changes.
_SHARED_SQL = ", ".join(["class", "subclass", "name", "displayid", "quality", "flags", "buyprice", "sellprice", "inventorytype", "itemlevel",
                         "requiredlevel", "requiredreputationfaction", "bonding", "maxdurability", "description",
                         *[f"stat_type{i}" for i in range(1, 11)]])
RECOVER_LOST_LINEAGE_SQL = f"""
WITH f AS (SELECT entry, min(entry) OVER w AS original, count(*) OVER w AS n, row_number() OVER (PARTITION BY {_SHARED_SQL} ORDER BY entry) AS i
           FROM item_template WINDOW w AS (PARTITION BY {_SHARED_SQL}))
SELECT CAST(CASE WHEN n = {preset.VARIANTS + 1} THEN i - 2 END AS INTEGER) AS value, entry AS new_entry, original AS entry
FROM f WHERE entry <> original
"""
