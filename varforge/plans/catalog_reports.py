"""Checks and reports over the catalog, the lineage and the effect pool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.numeric import rate_metric
from varforge.functions.text import normalise_name
from varforge.operators.checks import failing_rows
from varforge.operators.effects import pool_failures
from varforge.operators.scope import (CANDIDATES_SQL, ELIGIBLE_SQL, FACTION_OK_SQL, KIND_OK_SQL, LEVEL_OK_SQL,
                                      NAME_OK_SQL, PRESET_RULE, ScopeRule, candidates, with_reasons)

SLOTS = range(1, preset.EFFECT_SLOTS + 1)


def _slots(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry and effect slot: (entry, slot, spellid, rate)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"spellid_{i}").alias("spellid"),
                               F.col(f"spellppmrate_{i}").alias("rate")) for i in SLOTS])
    return catalog.select("entry", F.inline(pairs))


def catalog_rules():
    """Input rules of the catalog in check order, as (reason, failed)."""
    weapon = F.col("class") == preset.CLASS_WEAPON
    occupied_marker = F.lit(False)
    for i in SLOTS:
        occupied_marker = occupied_marker | F.coalesce(
            (F.col(f"spellid_{i}") != 0) & (F.col(f"spellppmrate_{i}") == preset.RATE_MARKER), F.lit(False))
    null_socket = F.lit(False)
    for c in preset.SOCKET_FILLS:
        null_socket = null_socket | F.col(c).isNull()
    return [
        ("null_name", F.col("name").isNull()),
        ("blank_name", F.regexp_replace(F.col("name"), r"^\s+|\s+$", "") == ""),
        ("null_damage", weapon & (F.col("dmg_min1").isNull() | F.col("dmg_max1").isNull())),
        ("zero_delay", weapon & (F.col("delay").isNull() | (F.col("delay") == 0))),
        ("damage_inverted", weapon & (F.col("dmg_min1") > F.col("dmg_max1"))),
        ("null_socket", null_socket),
        ("marker_rate", occupied_marker),
    ]


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows that break an input rule, with the first broken rule."""
    return failing_rows(catalog, catalog_rules()).select("entry", "class", "name", "reason")


def eligible_preview(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Eligible candidates with their identifying columns."""
    rows = with_reasons(candidates(catalog, lineage), rule).filter("eligible")
    return rows.select("entry", "class", "subclass", "name", "quality", "itemlevel")


def eligibility_reasons(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Every candidate with the four scope parts and their conjunction."""
    return with_reasons(candidates(catalog, lineage), rule).select(
        "entry", "kind_ok", "level_ok", "name_ok", "faction_ok", "eligible")


def name_excluded_items(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Candidates kept out of scope by the name rule alone, with the first pattern that hit."""
    rows = with_reasons(candidates(catalog, lineage), rule)
    rows = rows.filter(F.col("kind_ok") & F.col("level_ok") & F.col("faction_ok") & ~F.col("name_ok"))
    return rows.select("entry", "name", rule.first_name_hit().alias("pattern"))


def variant_volume_forecast(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE,
                            n: int = preset.VARIANTS) -> DataFrame:
    """Eligible candidates and the variants a run adds, per class and subclass."""
    rows = with_reasons(candidates(catalog, lineage), rule).filter("eligible")
    return (rows.groupBy("class", "subclass").agg(F.count(F.lit(1)).alias("eligible"))
            .withColumn("variants", F.col("eligible") * F.lit(n)))


def duplicate_item_names(catalog: DataFrame) -> DataFrame:
    """Normalised names held by two or more entries."""
    named = catalog.filter(F.col("name").isNotNull()).select("entry", "name", normalise_name(F.col("name")).alias("norm_name"))
    return (named.groupBy("norm_name")
            .agg(F.count(F.lit(1)).alias("entries"), F.min("entry").alias("first_entry"),
                 F.countDistinct("name").alias("spellings"))
            .filter(F.col("entries") >= 2))


def weapon_dps_by_subclass(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """Damage per second of candidate weapons per subclass."""
    weapons = candidates(catalog, lineage).filter(F.col("class") == preset.CLASS_WEAPON)
    usable = (F.col("delay") > 0) & F.col("dmg_min1").isNotNull() & F.col("dmg_max1").isNotNull()
    dps = F.when(usable, rate_metric(F.col("dmg_min1"), F.col("dmg_max1"), F.col("delay")))
    return (weapons.withColumn("_dps", dps).groupBy("subclass").agg(
        F.count("_dps").alias("weapons"), F.max("_dps").alias("max_dps"), F.avg("_dps").alias("mean_dps"),
        F.count(F.when(F.col("delay").isNull() | (F.col("delay") == 0), 1)).alias("zero_delay")))


def unknown_effect_spells(catalog: DataFrame, pool: DataFrame) -> DataFrame:
    """Occupied effect slots whose spell is not in the pool."""
    slots = _slots(catalog).filter(F.col("spellid").isNotNull() & (F.col("spellid") != 0))
    known = pool.select(F.col("spell_id").alias("spellid"))
    return (slots.join(known, "spellid", "left_anti")
            .select("entry", F.col("slot").cast("int").alias("slot"), "spellid", "rate",
                    (F.col("rate") == preset.RATE_MARKER).alias("marker")))


def marker_rate_slots(catalog: DataFrame, pool: DataFrame) -> DataFrame:
    """Occupied slots whose rate already equals the marker, with the spell's pool power."""
    slots = _slots(catalog).filter((F.col("spellid") != 0) & (F.col("rate") == preset.RATE_MARKER))
    known = pool.select(F.col("spell_id").alias("spellid"), "power", F.lit(True).alias("_in"))
    return (slots.join(known, "spellid", "left")
            .select("entry", F.col("slot").cast("int").alias("slot"), "spellid",
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_pool"), "power"))


def lineage_completeness(lineage: DataFrame, n: int = preset.VARIANTS) -> DataFrame:
    """Per original: variants, distinct numbers and whether it has exactly 0..n-1."""
    return (lineage.groupBy("entry").agg(
        F.count(F.lit(1)).alias("variants"), F.countDistinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .withColumn("complete", (F.col("variants") == n) & (F.col("distinct_values") == n)
                    & (F.col("min_value") == 0) & (F.col("max_value") == n - 1)))


def orphan_lineage(lineage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lineage rows whose variant or original is missing from the catalog."""
    keys = catalog.select("entry")
    has_variant = keys.select(F.col("entry").alias("new_entry"), F.lit(True).alias("_v"))
    has_original = keys.select("entry", F.lit(True).alias("_o"))
    rows = lineage.join(has_variant, "new_entry", "left").join(has_original, "entry", "left")
    reason = (F.when(F.col("_v").isNull(), F.lit("missing_variant"))
              .when(F.col("_o").isNull(), F.lit("missing_original")))
    return rows.select("value", "new_entry", "entry", reason.alias("reason")).filter(F.col("reason").isNotNull())


def variant_directory(lineage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every lineage row with its original's name, class and subclass and whether it is stored."""
    originals = catalog.select("entry", "name", "class", "subclass")
    stored = catalog.select(F.col("entry").alias("new_entry"), F.lit(True).alias("_in"))
    return (lineage.join(originals, "entry", "left").join(stored, "new_entry", "left")
            .select("new_entry", "entry", "value", "name", "class", "subclass",
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog")))


def row_differences(a: DataFrame, b: DataFrame, key: str = "entry") -> DataFrame:
    """Keys whose rows differ between two tables, or exist in one only: (key, side).

    Columns are compared NULL-safely; both tables need the same columns.
    """
    cols = [c for c in a.columns if c != key]
    left = a.select(key, F.struct(*cols).alias("_a"))
    right = b.select(key, F.struct(*[F.col(c) for c in cols]).alias("_b"))
    j = left.join(right, key, "full_outer")
    side = (F.when(F.col("_b").isNull(), F.lit("a_only"))
            .when(F.col("_a").isNull(), F.lit("b_only"))
            .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("differs")))
    return j.select(key, side.alias("side")).filter(F.col("side").isNotNull())


def catalog_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per class: entries removed, added and changed between two catalog versions."""
    cols = [c for c in old.columns if c != "entry"]
    left = old.select("entry", F.col("class").alias("_ca"), F.struct(*cols).alias("_a"))
    right = new.select("entry", F.col("class").alias("_cb"), F.struct(*[F.col(c) for c in cols]).alias("_b"))
    j = left.join(right, "entry", "full_outer")
    cls = F.coalesce(F.col("_ca"), F.col("_cb"))
    return (j.groupBy(cls.alias("class")).agg(
        F.count(F.when(F.col("_b").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull()
                       & ~F.col("_a").eqNullSafe(F.col("_b")), 1)).alias("changed")))


def validate_effect_pool(pool: DataFrame) -> DataFrame:
    """Pool rows that fail a check, with the first failure; empty means the pool is usable."""
    return pool_failures(pool)


# Oracle SQL (DuckDB, tables registered as views under their names).

_SLOTS_SQL = " UNION ALL ".join(
    f"SELECT entry, {i} AS slot, spellid_{i} AS spellid, spellppmrate_{i} AS rate FROM item_template"
    for i in SLOTS)

VALIDATE_CATALOG_SQL = """
SELECT entry, class, name, reason FROM (
  SELECT entry, class, name, CASE
    WHEN name IS NULL THEN 'null_name'
    WHEN regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank_name'
    WHEN class = 2 AND (dmg_min1 IS NULL OR dmg_max1 IS NULL) THEN 'null_damage'
    WHEN class = 2 AND (delay IS NULL OR delay = 0) THEN 'zero_delay'
    WHEN class = 2 AND dmg_min1 > dmg_max1 THEN 'damage_inverted'
    WHEN socketcolor_1 IS NULL OR socketcolor_2 IS NULL OR socketcolor_3 IS NULL THEN 'null_socket'
    WHEN COALESCE(spellid_1 <> 0 AND spellppmrate_1 = 99, FALSE) OR COALESCE(spellid_2 <> 0 AND spellppmrate_2 = 99, FALSE)
      OR COALESCE(spellid_3 <> 0 AND spellppmrate_3 = 99, FALSE) OR COALESCE(spellid_4 <> 0 AND spellppmrate_4 = 99, FALSE)
      OR COALESCE(spellid_5 <> 0 AND spellppmrate_5 = 99, FALSE) THEN 'marker_rate'
  END AS reason FROM item_template)
WHERE reason IS NOT NULL
"""

ELIGIBLE_ITEMS_SQL = f"""
SELECT entry, class, subclass, name, quality, itemlevel FROM ({CANDIDATES_SQL}) c WHERE {ELIGIBLE_SQL}
"""

ELIGIBILITY_REASONS_SQL = f"""
SELECT entry, {KIND_OK_SQL} AS kind_ok, {LEVEL_OK_SQL} AS level_ok, {NAME_OK_SQL} AS name_ok,
       {FACTION_OK_SQL} AS faction_ok, {ELIGIBLE_SQL} AS eligible
FROM ({CANDIDATES_SQL}) c
"""

NAME_EXCLUDED_ITEMS_SQL = f"""
SELECT entry, name, CASE
    WHEN name IS NULL THEN 'null'
    WHEN contains(lower(name), 'gladiator') THEN 'gladiator'
    WHEN contains(lower(name), 'high warlord') THEN 'high warlord'
    WHEN contains(lower(name), 'grand marshal') THEN 'grand marshal'
    WHEN starts_with(lower(name), 'chancellor''s') THEN 'chancellor_prefix' END AS pattern
FROM ({CANDIDATES_SQL}) c
WHERE {KIND_OK_SQL} AND {LEVEL_OK_SQL} AND {FACTION_OK_SQL} AND NOT {NAME_OK_SQL}
"""

VARIANT_VOLUME_FORECAST_SQL = f"""
SELECT class, subclass, count(*) AS eligible, 50 * count(*) AS variants
FROM ({CANDIDATES_SQL}) c WHERE {ELIGIBLE_SQL} GROUP BY class, subclass
"""

DUPLICATE_ITEM_NAMES_SQL = """
SELECT norm_name, count(*) AS entries, min(entry) AS first_entry, count(DISTINCT name) AS spellings
FROM (SELECT entry, name, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS norm_name
      FROM item_template WHERE name IS NOT NULL)
GROUP BY norm_name HAVING count(*) >= 2
"""

WEAPON_DPS_BY_SUBCLASS_SQL = f"""
SELECT subclass, count(dps) AS weapons, max(dps) AS max_dps, avg(dps) AS mean_dps,
       count(*) FILTER (WHERE delay IS NULL OR delay = 0) AS zero_delay
FROM (SELECT *, CASE WHEN delay > 0 AND dmg_min1 IS NOT NULL AND dmg_max1 IS NOT NULL
                     THEN ((dmg_min1 + dmg_max1) / 2.0) / CAST(delay AS DOUBLE) * 1000.0 END AS dps
      FROM ({CANDIDATES_SQL}) c WHERE class = 2)
GROUP BY subclass
"""

UNKNOWN_EFFECT_SPELLS_SQL = f"""
SELECT entry, slot, spellid, rate, rate = 99 AS marker FROM ({_SLOTS_SQL}) s
WHERE spellid IS NOT NULL AND spellid <> 0 AND spellid NOT IN (SELECT spell_id FROM proc_spell)
"""

MARKER_RATE_SLOTS_SQL = f"""
SELECT s.entry, s.slot, s.spellid, p.spell_id IS NOT NULL AS in_pool, p.power
FROM ({_SLOTS_SQL}) s LEFT JOIN proc_spell p ON p.spell_id = s.spellid
WHERE s.spellid <> 0 AND s.rate = 99
"""

VALIDATE_EFFECT_POOL_SQL = """
SELECT name, spell_id, power, reason FROM (
  SELECT name, spell_id, power, CASE
    WHEN name IS NULL OR spell_id IS NULL OR power IS NULL THEN 'null_field'
    WHEN power NOT BETWEEN 1 AND 5 THEN 'bad_power'
    WHEN count(*) OVER (PARTITION BY spell_id) > 1 THEN 'repeated_id'
    WHEN count(*) OVER (PARTITION BY lower(trim(name))) > 1 THEN 'repeated_name' END AS reason
  FROM proc_spell)
WHERE reason IS NOT NULL
"""

VARIANT_DIRECTORY_SQL = """
SELECT l.new_entry, l.entry, l.value, o.name, o.class, o.subclass,
       EXISTS (SELECT 1 FROM item_template v WHERE v.entry = l.new_entry) AS in_catalog
FROM variable_loot_ref l LEFT JOIN item_template o ON o.entry = l.entry
"""

LINEAGE_COMPLETENESS_SQL = """
SELECT entry, count(*) AS variants, count(DISTINCT value) AS distinct_values, min(value) AS min_value,
       max(value) AS max_value,
       count(*) = 50 AND count(DISTINCT value) = 50 AND min(value) = 0 AND max(value) = 49 AS complete
FROM variable_loot_ref GROUP BY entry
"""

ORPHAN_LINEAGE_SQL = """
SELECT value, new_entry, entry, reason FROM (
  SELECT value, new_entry, entry, CASE
    WHEN new_entry NOT IN (SELECT entry FROM item_template) THEN 'missing_variant'
    WHEN entry NOT IN (SELECT entry FROM item_template) THEN 'missing_original' END AS reason
  FROM variable_loot_ref)
WHERE reason IS NOT NULL
"""
