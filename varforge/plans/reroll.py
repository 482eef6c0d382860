"""Daily re-roll of the loot tables and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.draws import keyed_uniform_sql
from varforge.operators.remap import hit_probability, literal_passes, reroll
from varforge.sources.tables import LOOT_COLUMNS

REROLL_COLUMNS = ["loot_table", "entry", "item", "original_item", *[c for c in LOOT_COLUMNS if c not in ("entry", "item")]]


def daily_reroll(snapshot: DataFrame, lineage: DataFrame, seed, epoch: int,
                 passes: int = preset.REROLL_PASSES) -> DataFrame:
    """Both loot tables for one epoch, computed from their snapshot; repeats kept."""
    return reroll(snapshot, lineage, seed, epoch, passes).select(*REROLL_COLUMNS)


def reroll_epochs(snapshot: DataFrame, lineage: DataFrame, seed, epochs,
                  passes: int = preset.REROLL_PASSES) -> DataFrame:
    """The re-rolled loot tables of several epochs, each from the snapshot, with an ``epoch`` column.

    The epochs are a narrow explode; all epochs share one lineage join.
    """
    days = snapshot.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    return reroll(days, lineage, seed, F.col("epoch"), passes).select("epoch", *REROLL_COLUMNS)


def reroll_detail(snapshot: DataFrame, lineage: DataFrame, seed, epoch: int,
                  passes: int = preset.REROLL_PASSES) -> DataFrame:
    """Re-roll with the chosen ``value`` and the ``eligible`` flag of each row."""
    return reroll(snapshot, lineage, seed, epoch, passes, with_detail=True)


def two_day_items(snapshot: DataFrame, lineage: DataFrame, seed, first: int, second: int,
                  passes: int = preset.REROLL_PASSES) -> DataFrame:
    """Each snapshot row with its item on two days (``item_a``, ``item_b``), side by side.

    The second re-roll reads the first one's original item, so both results
    stay on the same row and no join between the two days is needed.
    """
    a = reroll(snapshot, lineage, seed, first, passes, with_detail=True).withColumnRenamed("item", "item_a")
    a = a.drop("value").withColumnRenamed("original_item", "item")
    return reroll(a, lineage, seed, second, passes).withColumnRenamed("item", "item_b")


def single_remap_pass(snapshot: DataFrame, lineage: DataFrame, seed, epoch: int) -> DataFrame:
    """One literal pass over both loot tables; ``matched`` when the item changed."""
    out = literal_passes(snapshot, lineage, seed, epoch, passes=1)
    return out.select("loot_table", "entry", "original_item", "item",
                      F.col("pass_no").isNotNull().alias("matched"))


def iterative_remap_passes(snapshot: DataFrame, lineage: DataFrame, seed, epoch: int,
                           passes: int = preset.REROLL_PASSES) -> DataFrame:
    """Repeated literal passes; ``pass_no`` is the pass that remapped a row, NULL if none."""
    out = literal_passes(snapshot, lineage, seed, epoch, passes=passes)
    return out.select("loot_table", "entry", "original_item", "item", "pass_no")


# Oracle SQL (DuckDB, tables registered as views under their names), for the
# default seed and epochs.
LOOT_SQL = ("SELECT 'creature' AS loot_table, * FROM creature_loot_template "
            "UNION ALL SELECT 'reference' AS loot_table, * FROM reference_loot_template")
LOOKUP_SQL = "SELECT entry AS item, value, min(new_entry) AS new_entry FROM variable_loot_ref GROUP BY entry, value"


def reroll_sql(seed, epoch_sql: str, passes: int = preset.REROLL_PASSES, source: str = LOOT_SQL, lookup: str = LOOKUP_SQL) -> str:
    """SQL of the daily re-roll of ``source`` rows for the epoch expression ``epoch_sql``.

    ``lookup`` gives the variants as (item, value, new_entry).

    Adds ``original_item``, ``value`` (the chosen variant number, NULL when not
    remapped) and ``eligible`` to the loot columns.
    """
    key = ("loot_table", "entry", "item", epoch_sql)
    hit = keyed_uniform_sql(seed, "reroll:hit", *key)
    val = keyed_uniform_sql(seed, "reroll:value", *key)
    p = repr(hit_probability(passes))
    return f"""
SELECT d.* EXCLUDE (item, v), COALESCE(k.new_entry, d.item) AS item, d.item AS original_item,
       CASE WHEN k.new_entry IS NOT NULL THEN d.v END AS value,
       d.item IN (SELECT entry FROM variable_loot_ref) AS eligible
FROM (SELECT s.*, CASE WHEN {hit} < CAST({p} AS DOUBLE)
                       THEN CAST(floor({val} * 49) AS INTEGER) + 1 END AS v
      FROM ({source}) s) d
LEFT JOIN ({lookup}) k ON k.item = d.item AND k.value = d.v
"""


_OUT = ", ".join(REROLL_COLUMNS)
DAILY_REROLL_SQL = f"SELECT {_OUT} FROM ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))})"

REROLL_EPOCHS_SQL = f"""
SELECT CAST(epoch AS INTEGER) AS epoch, {_OUT} FROM (
  {reroll_sql(preset.DEFAULT_SEED, "epoch",
              source=f"SELECT l.*, e.epoch FROM ({LOOT_SQL}) l CROSS JOIN range({preset.DEFAULT_EPOCH}, "
                     f"{preset.DEFAULT_EPOCH + 7}) AS e(epoch)")})
"""

REMAP_HIT_RATE_SQL = f"""
SELECT loot_table, count(*) AS rows, count(*) FILTER (WHERE eligible) AS eligible,
       count(*) FILTER (WHERE item <> original_item) AS remapped,
       count(*) FILTER (WHERE item <> original_item AND value = 0) AS value_zero
FROM ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))}) GROUP BY loot_table
"""

VARIANT_CHOICE_UNIFORMITY_SQL = f"""
SELECT t.loot_table, CAST(v.value AS INTEGER) AS value, count(r.item) AS rows
FROM (SELECT DISTINCT loot_table FROM ({LOOT_SQL})) t CROSS JOIN range(1, 50) AS v(value)
LEFT JOIN (SELECT * FROM ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))}) WHERE item <> original_item) r
  ON r.loot_table = t.loot_table AND r.value = v.value
GROUP BY t.loot_table, v.value
"""

REROLL_EPOCH_DIFF_SQL = f"""
WITH a AS ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))}),
     b AS ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH + 1))}),
     ka AS (SELECT DISTINCT loot_table, entry, original_item, item, eligible FROM a),
     kb AS (SELECT DISTINCT loot_table, entry, original_item, item FROM b)
SELECT s.loot_table, count(*) FILTER (WHERE ka.eligible) AS eligible,
       count(*) FILTER (WHERE ka.item <> kb.item) AS changed
FROM ({LOOT_SQL}) s
JOIN ka ON ka.loot_table = s.loot_table AND ka.entry = s.entry AND ka.original_item = s.item
JOIN kb ON kb.loot_table = s.loot_table AND kb.entry = s.entry AND kb.original_item = s.item
GROUP BY s.loot_table
"""

MERGE_REROLL_INTO_LIVE_SQL = f"""
WITH a AS ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH - 1))}),
     b AS ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))}),
     ka AS (SELECT DISTINCT loot_table, entry, original_item, item FROM a),
     kb AS (SELECT DISTINCT loot_table, entry, original_item, item FROM b)
SELECT s.loot_table, s.entry, s.item AS original_item, ka.item AS old_item, kb.item AS new_item
FROM ({LOOT_SQL}) s
JOIN ka ON ka.loot_table = s.loot_table AND ka.entry = s.entry AND ka.original_item = s.item
JOIN kb ON kb.loot_table = s.loot_table AND kb.entry = s.entry AND kb.original_item = s.item
WHERE ka.item <> kb.item
"""


def literal_passes_sql(seed, epoch: int, passes: int) -> str:
    """SQL of :func:`literal_passes` over both loot tables: per-pair draws, first matching pass."""
    key = ("loot_table", "entry", "original_item", str(epoch))
    choices = []
    for j in range(1, passes + 1):
        pair = keyed_uniform_sql(seed, "pass:pair", *key, str(j), "v")
        matches = f"list_filter(range(1, 50), lambda v: CAST(floor({pair} * 49) AS INTEGER) + 1 = v)"
        pick = keyed_uniform_sql(seed, "pass:choice", *key, str(j))
        choices.append(f"list_extract({matches}, CAST(floor({pick} * len({matches})) AS INTEGER) + 1)")
    first_pass = "COALESCE(" + ", ".join(f"CASE WHEN c{j} IS NOT NULL THEN {j} END" for j in range(1, passes + 1)) + ")"
    chosen = "COALESCE(" + ", ".join(f"c{j}" for j in range(1, passes + 1)) + ")"
    cols = ", ".join(f"{c} AS c{j}" for j, c in enumerate(choices, start=1))
    return f"""
WITH base AS (SELECT loot_table, entry, item AS original_item FROM ({LOOT_SQL})),
     elig AS (SELECT *, original_item IN (SELECT entry FROM variable_loot_ref) AS eligible FROM base),
     drawn AS (SELECT *, {cols} FROM elig WHERE eligible),
     firsts AS (SELECT loot_table, entry, original_item, {first_pass} AS p, {chosen} AS v FROM drawn),
     picked AS (SELECT DISTINCT f.*, k.new_entry FROM firsts f
                LEFT JOIN ({LOOKUP_SQL}) k ON k.item = f.original_item AND k.value = f.v)
SELECT b.loot_table, b.entry, b.original_item, COALESCE(p.new_entry, b.original_item) AS item,
       CAST(CASE WHEN p.new_entry IS NOT NULL THEN p.p END AS INTEGER) AS pass_no
FROM base b LEFT JOIN picked p
  ON p.loot_table = b.loot_table AND p.entry = b.entry AND p.original_item = b.original_item
"""


ITERATIVE_REMAP_PASSES_SQL = literal_passes_sql(preset.DEFAULT_SEED, preset.DEFAULT_EPOCH, preset.REROLL_PASSES)

SINGLE_REMAP_PASS_SQL = f"""
SELECT loot_table, entry, original_item, item, pass_no IS NOT NULL AS matched
FROM ({literal_passes_sql(preset.DEFAULT_SEED, preset.DEFAULT_EPOCH, 1)})
"""

# A row still unmatched after 64 passes has probability 0.3642 ** 64, below 1e-28.
REMAP_UNTIL_SETTLED_SQL = literal_passes_sql(preset.DEFAULT_SEED, preset.DEFAULT_EPOCH, 64)

REROLL_CATALOG_CONSISTENCY_SQL = f"""
SELECT loot_table, entry, original_item, item, count(*) AS copies FROM ({DAILY_REROLL_SQL}) r
WHERE item NOT IN (SELECT entry FROM item_template) AND original_item IN (SELECT entry FROM item_template)
GROUP BY loot_table, entry, original_item, item
"""
