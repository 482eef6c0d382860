"""Distribution checks of generated variants and their effects.

Each check carries the original values through the same plan that perturbs
them, so no join between variants and originals is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.plans.variants import (ASSIGN_EFFECTS_SQL, GENERATE_VARIANTS_SQL, PLANNED_KEYS_SQL, VARIANT_KEY,
                                     assign_effects, plan_variant_keys)
from varforge.operators.perturb import fill_with_probability, jitter_columns

SLOTS = range(1, preset.EFFECT_SLOTS + 1)


def variants_with_originals(catalog: DataFrame, lineage: DataFrame, seed, cols) -> DataFrame:
    """Generated variants with ``orig_<c>`` holding each listed column's value before perturbation."""
    keyed = plan_variant_keys(catalog, lineage)
    keyed = keyed.withColumns({f"orig_{c}": F.col(c) for c in cols})
    jittered = jitter_columns(keyed, preset.JITTER_COLUMNS, seed, VARIANT_KEY)
    return fill_with_probability(jittered, preset.SOCKET_FILLS, seed, VARIANT_KEY)


def variant_factor_summary(catalog: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """Per jittered column: variants with an original above 0, and the variant/original ratios.

    Every jittered column has a row; one with no positive original has n 0 and
    NULL ratios.
    """
    rows = variants_with_originals(catalog, lineage, seed, preset.JITTER_COLUMNS)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("v"),
                               F.col(f"orig_{c}").cast("double").alias("o")) for c in preset.JITTER_COLUMNS])
    long = rows.select(F.inline(pairs)).filter(F.col("o").isNotNull() & (F.col("o") > 0))
    ratio = F.col("v") / F.col("o")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio"))
    names = catalog.sparkSession.createDataFrame([(c,) for c in preset.JITTER_COLUMNS], "column_name STRING")
    return (names.join(F.broadcast(stats), "column_name", "left")
            .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    "mean_ratio", "min_ratio", "max_ratio"))


def socket_fill_rates(catalog: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """Per socket slot: open variants, those filled with the slot's colour, and any other change."""
    cols = list(preset.SOCKET_FILLS)
    rows = variants_with_originals(catalog, lineage, seed, cols)
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("v"), F.col(f"orig_{c}").alias("o"),
                               F.lit(fill).alias("fill"))
                      for i, (c, fill) in enumerate(preset.SOCKET_FILLS.items())])
    long = rows.select(F.inline(pairs))
    is_open = F.col("o").isNull() | (F.col("o") <= 0)
    same = F.col("v").eqNullSafe(F.col("o"))
    stats = long.groupBy(F.col("slot").cast("int").alias("slot")).agg(
        F.count(F.when(is_open, 1)).alias("open"),
        F.count(F.when(is_open & (F.col("v") == F.col("fill")), 1)).alias("filled"),
        F.count(F.when(is_open & ~same & ~F.coalesce(F.col("v") == F.col("fill"), F.lit(False)), 1)).alias("other"))
    slots = catalog.sparkSession.range(1, len(cols) + 1).select(F.col("id").cast("int").alias("slot"))
    return slots.join(F.broadcast(stats), "slot", "left").select(
        "slot", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("open", "filled", "other")])


def enriched_with_original_slots(variants: DataFrame, pool: DataFrame, seed) -> DataFrame:
    """Enriched weapon variants with ``orig_spellid_<i>`` kept from before enrichment."""
    keep = variants.withColumns({f"orig_spellid_{i}": F.col(f"spellid_{i}") for i in SLOTS})
    return assign_effects(keep, pool, seed)


def effect_flag_rates(enriched: DataFrame) -> DataFrame:
    """Per subclass: weapons, NULL thresholds, expected and observed effect flags."""
    p = F.lit(1.0) - F.col("threshold").cast("double")
    flags = sum((F.col(f"flag_{i}") for i in SLOTS), F.lit(0))
    return enriched.groupBy("subclass").agg(
        F.count(F.lit(1)).alias("weapons"),
        F.count(F.when(F.col("threshold").isNull(), 1)).alias("null_threshold"),
        F.coalesce(F.sum(p * F.lit(preset.EFFECT_SLOTS)), F.lit(0.0)).alias("expected"),
        F.sum(flags).cast("long").alias("flags"))


def effect_pick_uniformity(enriched: DataFrame, pool: DataFrame) -> DataFrame:
    """Per pool spell: how many newly filled slots got it, and the range of their rates."""
    pairs = F.array(*[F.struct(F.col(f"orig_spellid_{i}").alias("o"), F.col(f"flag_{i}").alias("f"),
                               F.col(f"spellid_{i}").alias("spell_id"), F.col(f"spellppmrate_{i}").alias("rate"))
                      for i in SLOTS])
    new = enriched.select(F.inline(pairs)).filter((F.col("o") == 0) & (F.col("f") == 1))
    picks = new.groupBy("spell_id").agg(F.count(F.lit(1)).alias("picks"), F.min("rate").alias("min_rate"),
                                        F.max("rate").alias("max_rate"))
    return (pool.select("spell_id", "power").join(picks, "spell_id", "left")
            .select("spell_id", "power", F.coalesce(F.col("picks"), F.lit(0)).cast("long").alias("picks"),
                    "min_rate", "max_rate"))


def inverted_damage_variants(catalog: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """Weapon variants whose jittered minimum damage exceeds the maximum, with the originals."""
    rows = variants_with_originals(catalog, lineage, seed, ["dmg_min1", "dmg_max1"])
    rows = rows.filter((F.col("class") == preset.CLASS_WEAPON) & (F.col("dmg_min1") > F.col("dmg_max1")))
    return rows.select("new_entry", "entry", F.col("value").cast("int").alias("value"), "dmg_min1", "dmg_max1",
                       F.col("orig_dmg_min1").alias("orig_min"), F.col("orig_dmg_max1").alias("orig_max"))


# Oracle SQL (DuckDB, tables registered as views under their names), for the default seed.
_ORIG = ", ".join(f"o.{c} AS orig_{c}" for c in (*preset.JITTER_COLUMNS, *preset.SOCKET_FILLS))
_WITH_ORIGINALS = (f"SELECT g.*, {_ORIG} FROM ({GENERATE_VARIANTS_SQL}) g "
                   "JOIN item_template o ON o.entry = g.entry")

INVERTED_DAMAGE_VARIANTS_SQL = f"""
SELECT new_entry, entry, value, dmg_min1, dmg_max1, orig_dmg_min1 AS orig_min, orig_dmg_max1 AS orig_max
FROM ({_WITH_ORIGINALS}) WHERE class = 2 AND dmg_min1 > dmg_max1
"""

VARIANT_FACTOR_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n, avg(CAST({c} AS DOUBLE) / orig_{c}) AS mean_ratio, "
    f"min(CAST({c} AS DOUBLE) / orig_{c}) AS min_ratio, max(CAST({c} AS DOUBLE) / orig_{c}) AS max_ratio "
    f"FROM ({_WITH_ORIGINALS}) WHERE orig_{c} > 0"
    for c in preset.JITTER_COLUMNS)

SOCKET_FILL_RATES_SQL = " UNION ALL ".join(
    f"SELECT {i} AS slot, count(*) FILTER (WHERE orig_{c} IS NULL OR orig_{c} <= 0) AS open, "
    f"count(*) FILTER (WHERE (orig_{c} IS NULL OR orig_{c} <= 0) AND {c} = {fill}) AS filled, "
    f"count(*) FILTER (WHERE (orig_{c} IS NULL OR orig_{c} <= 0) AND {c} IS DISTINCT FROM orig_{c} "
    f"AND {c} IS DISTINCT FROM {fill}) AS other FROM ({_WITH_ORIGINALS})"
    for i, (c, fill) in enumerate(preset.SOCKET_FILLS.items(), start=1))


def weapon_effect_summary(enriched: DataFrame) -> DataFrame:
    """Per subclass and effect spell: weapon variants carrying it, slots holding it and its mean rate.

    Counts cover all five slots of the enriched weapon variants, old effects
    included; slots without an effect (spell id 0) are skipped.
    """
    pairs = F.array(*[F.struct(F.col(f"spellid_{i}").alias("spell_id"), F.col(f"spellppmrate_{i}").alias("rate"))
                      for i in SLOTS])
    slots = enriched.select("subclass", "new_entry", F.inline(pairs)).filter(
        F.col("spell_id").isNotNull() & (F.col("spell_id") != 0))
    return slots.groupBy("subclass", "spell_id").agg(
        F.countDistinct("new_entry").alias("weapons"), F.count(F.lit(1)).alias("slots"),
        F.avg("rate").alias("mean_rate"))


def variant_stat_drift(catalog: DataFrame, lineage: DataFrame, seed) -> DataFrame:
    """Per original and jittered column: mean variant/original ratio over its variants, and its drift from 1.05.

    Rounding to whole numbers moves the mean ratio of small integer stats away
    from the factor's mean 1.05; ``drift`` shows by how much. Only originals
    whose value is above 0 are reported.
    """
    rows = variants_with_originals(catalog, lineage, seed, preset.JITTER_COLUMNS)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"),
                               F.col(f"orig_{c}").cast("double").alias("o")) for c in preset.JITTER_COLUMNS])
    long = rows.select("entry", F.inline(pairs)).filter(F.col("o").isNotNull() & (F.col("o") > 0))
    mean_factor = preset.JITTER_LO + preset.JITTER_WIDTH / 2
    return (long.groupBy("entry", "column_name")
            .agg(F.first("o").alias("original"), F.count(F.lit(1)).alias("variants"),
                 F.avg(F.col("v") / F.col("o")).alias("mean_ratio"))
            .withColumn("drift", F.col("mean_ratio") - F.lit(mean_factor)))

EFFECT_FLAG_RATES_SQL = f"""
SELECT subclass, count(*) AS weapons, count(*) FILTER (WHERE threshold IS NULL) AS null_threshold,
       COALESCE(sum((1.0 - CAST(threshold AS DOUBLE)) * 5), 0.0) AS expected,
       sum(flag_1 + flag_2 + flag_3 + flag_4 + flag_5) AS flags
FROM ({ASSIGN_EFFECTS_SQL}) GROUP BY subclass
"""

WEAPON_EFFECT_SUMMARY_SQL = f"""
SELECT subclass, spell_id, count(DISTINCT entry) AS weapons, count(*) AS slots, avg(rate) AS mean_rate FROM (
  {" UNION ALL ".join(f"SELECT subclass, entry, spellid_{i} AS spell_id, spellppmrate_{i} AS rate FROM ({ASSIGN_EFFECTS_SQL})"
                      for i in SLOTS)})
WHERE spell_id IS NOT NULL AND spell_id <> 0 GROUP BY subclass, spell_id
"""

VARIANT_STAT_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT entry, '{c}' AS column_name, min(orig_{c}) AS original, count(*) AS variants, "
    f"avg(CAST({c} AS DOUBLE) / orig_{c}) AS mean_ratio, avg(CAST({c} AS DOUBLE) / orig_{c}) - 1.05 AS drift "
    f"FROM ({_WITH_ORIGINALS}) WHERE orig_{c} > 0 GROUP BY entry"
    for c in preset.JITTER_COLUMNS)

EFFECT_PICK_UNIFORMITY_SQL = f"""
WITH e AS ({ASSIGN_EFFECTS_SQL}),
     o AS (SELECT new_entry, {", ".join(f"spellid_{i} AS o{i}" for i in SLOTS)} FROM ({PLANNED_KEYS_SQL})),
     j AS (SELECT e.*, {", ".join(f"o.o{i}" for i in SLOTS)} FROM e JOIN o ON o.new_entry = e.entry),
     s AS ({" UNION ALL ".join(f"SELECT spellid_{i} AS spell_id, spellppmrate_{i} AS rate FROM j WHERE o{i} = 0 AND flag_{i} = 1"
                               for i in SLOTS)}),
     c AS (SELECT spell_id, count(*) AS picks, min(rate) AS min_rate, max(rate) AS max_rate FROM s GROUP BY spell_id)
SELECT p.spell_id, p.power, COALESCE(c.picks, 0) AS picks, c.min_rate, c.max_rate
FROM proc_spell p LEFT JOIN c ON c.spell_id = p.spell_id
"""


def effect_chance_calibration(enriched: DataFrame) -> DataFrame:
    """Per subclass and 1% bin of the per-slot chance: weapons, expected and observed effect flags.

    The per-slot chance is 1 - threshold; weapons without a threshold are left
    out. Comparing ``flags`` with ``expected`` bin by bin checks the shape of
    the chance curve, including its floor of 2.5%.
    """
    chance = F.lit(1.0) - F.col("threshold").cast("double")
    flags = sum((F.col(f"flag_{i}") for i in SLOTS), F.lit(0))
    rows = enriched.filter(F.col("threshold").isNotNull()).withColumn("_chance", chance)
    binned = rows.withColumn("chance_bin", (F.floor(F.col("_chance") * 100) / 100.0))
    return binned.groupBy("subclass", "chance_bin").agg(
        F.count(F.lit(1)).alias("weapons"),
        F.sum(F.col("_chance") * F.lit(float(preset.EFFECT_SLOTS))).alias("expected"),
        F.sum(flags).cast("long").alias("flags"))


EFFECT_CHANCE_CALIBRATION_SQL = f"""
SELECT subclass, floor((1.0 - CAST(threshold AS DOUBLE)) * 100) / 100.0 AS chance_bin, count(*) AS weapons,
       sum((1.0 - CAST(threshold AS DOUBLE)) * 5.0) AS expected, sum(flag_1 + flag_2 + flag_3 + flag_4 + flag_5) AS flags
FROM ({ASSIGN_EFFECTS_SQL}) WHERE threshold IS NOT NULL GROUP BY 1, 2
"""
