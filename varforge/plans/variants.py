"""Generate, enrich, publish and reset variants of catalog items.

All plans are lazy DataFrames. The only shuffles are the anti join that drops
old variants, the range partitioning that ranks the eligible base rows, the
small per-subclass maximum, and the broadcast joins with bounded tables. The
fifty-fold expansion is a narrow explode after ranking, and every draw is keyed
by the original's entry and the variant number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.operators.effects import (assign_slot_effects, bernoulli_flags, ratio_to_group_max,
                                        with_dps, with_threshold)
from varforge.operators.joins import delete_matching
from varforge.operators.keys import assign_variant_keys, lineage_of, rekey
from varforge.operators.perturb import fill_with_probability, jitter_columns, split_by
from varforge.functions.draws import keyed_uniform_sql
from varforge.operators.scope import CANDIDATES_SQL, ELIGIBLE_SQL, PRESET_RULE, ScopeRule, candidates, scope_filter

VARIANT_KEY = ("entry", "value")

GENERATED_COLUMNS = ["value", "new_entry", "entry", "class", "subclass", *preset.JITTER_COLUMNS,
                     *preset.SOCKET_FILLS]

EFFECT_COLUMNS = ["entry", "subclass", "threshold", *[f"flag_{i}" for i in range(1, preset.EFFECT_SLOTS + 1)],
                  *preset.ALL_SLOT_COLUMNS]


def eligible_items(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Candidates (catalog rows that are not old variants) that satisfy the scope rule."""
    return scope_filter(candidates(catalog, lineage), rule)


def plan_variant_keys(catalog: DataFrame, lineage: DataFrame, rule: ScopeRule = PRESET_RULE,
                      n: int = preset.VARIANTS) -> DataFrame:
    """Eligible rows fanned out to ``n`` variants with dense new keys; catalog columns kept."""
    cands = candidates(catalog, lineage)
    return assign_variant_keys(scope_filter(cands, rule), cands, n)


def generate_variants(catalog: DataFrame, lineage: DataFrame, seed, rule: ScopeRule = PRESET_RULE,
                      n: int = preset.VARIANTS) -> DataFrame:
    """Perturbed variants: ``value``, ``new_entry``, the original ``entry`` and all catalog columns.

    Jittered columns get independent factors on [0.9, 1.2); empty sockets fill
    with chance 0.2. Draws are keyed by (entry, value).
    """
    return perturb(plan_variant_keys(catalog, lineage, rule, n), seed)


def perturb(keyed: DataFrame, seed) -> DataFrame:
    """Variants with their jittered columns and filled sockets, from copies of their originals with ``value``."""
    jittered = jitter_columns(keyed, preset.JITTER_COLUMNS, seed, VARIANT_KEY)
    return fill_with_probability(jittered, preset.SOCKET_FILLS, seed, VARIANT_KEY)


def variant_lineage(variants: DataFrame) -> DataFrame:
    """Lineage (value, new_entry, entry) of generated variants."""
    return lineage_of(variants)


def variants_as_catalog(variants: DataFrame, catalog_columns) -> DataFrame:
    """Variants in catalog shape: ``new_entry`` becomes ``entry``; columns in catalog order."""
    return rekey(variants).select(*catalog_columns)


def assign_effects(variants: DataFrame, pool: DataFrame, seed, indexed=None, published: DataFrame | None = None) -> DataFrame:
    """Weapon variants with thresholds, flags and effect slots; catalog columns kept.

    ``variants`` is the output of :func:`generate_variants`. The subclass
    maximum covers all variants given, of any class; only weapons are returned.
    The slot fields are set on each weapon's own row, keyed by its entry, so no
    self-join is needed to merge them. ``indexed`` is an already checked and
    numbered pool (see :func:`varforge.operators.effects.indexed_pool`).
    ``published`` holds variants of earlier runs that count for the maximum too.
    """
    scored = with_dps(variants)
    among = None if published is None else scored.select("subclass", "dps").unionByName(with_dps(published).select("subclass", "dps"))
    scored = ratio_to_group_max(scored, "subclass", "dps", "group_max", among)
    weapons = scored.filter(F.col("class") == preset.CLASS_WEAPON)
    flagged = bernoulli_flags(with_threshold(weapons), seed, VARIANT_KEY)
    return assign_slot_effects(flagged, pool, seed, VARIANT_KEY, indexed=indexed).drop("dps", "group_max")


def effects_table(enriched: DataFrame) -> DataFrame:
    """The effects of enriched weapon variants, keyed by the variant's new key."""
    return enriched.select(F.col("new_entry").alias("entry"), *[c for c in EFFECT_COLUMNS if c != "entry"])


def reset_variants(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """The catalog without any row listed as a variant in ``lineage``."""
    return delete_matching(catalog, lineage.select(F.col("new_entry").alias("entry")), "entry")


def publish_variants(catalog: DataFrame, lineage: DataFrame, variants: DataFrame,
                     enriched_weapons: DataFrame) -> DataFrame:
    """New catalog version: the reset catalog plus all variants, weapons with their effects."""
    cols = catalog.columns
    _, others = split_by(variants, F.col("class") == preset.CLASS_WEAPON)
    return (reset_variants(catalog, lineage).select(*cols)
            .unionByName(variants_as_catalog(others, cols))
            .unionByName(variants_as_catalog(enriched_weapons, cols)))


# Oracle SQL (DuckDB, tables registered as views under their names), for the default seed.
def _u(seed, tag: str) -> str:
    return keyed_uniform_sql(seed, tag, "entry", "value")


def _jitter_sql(seed, col: str, integral: bool) -> str:
    factor = f"(CAST({preset.JITTER_LO!r} AS DOUBLE) + {_u(seed, 'jitter:' + col)} * CAST({preset.JITTER_WIDTH!r} AS DOUBLE))"
    prod = f"(CAST({col} AS DOUBLE) * {factor})"
    return f"CAST(round_even({prod}, 0) AS INTEGER)" if integral else prod


def _socket_sql(seed, col: str, fill: int) -> str:
    return (f"CASE WHEN COALESCE({col} > 0, FALSE) OR {_u(seed, 'fill:' + col)} > CAST({preset.SOCKET_FILL_CHANCE!r} AS DOUBLE) "
            f"THEN {col} ELSE {fill} END")


PLANNED_KEYS_SQL = f"""
WITH cand AS ({CANDIDATES_SQL}), elig AS (SELECT * FROM cand WHERE {ELIGIBLE_SQL}),
     ranked AS (SELECT *, row_number() OVER (ORDER BY entry) AS r FROM elig)
SELECT CAST(it.value AS INTEGER) AS value,
       (SELECT max(entry) FROM cand) + 1 + it.value * (SELECT count(*) FROM elig) + ranked.r AS new_entry,
       ranked.* EXCLUDE (r)
FROM ranked CROSS JOIN range({preset.VARIANTS}) AS it(value)
"""

PLAN_VARIANT_KEYS_SQL = f"SELECT value, new_entry, entry FROM ({PLANNED_KEYS_SQL})"


def generated_variants_sql(seed) -> str:
    """SQL of :func:`generate_variants` with its generated columns."""
    cols = ", ".join(
        [f"{_jitter_sql(seed, c, not c.startswith('dmg_'))} AS {c}" for c in preset.JITTER_COLUMNS]
        + [f"{_socket_sql(seed, c, fill)} AS {c}" for c, fill in preset.SOCKET_FILLS.items()])
    return f"SELECT value, new_entry, entry, class, subclass, {cols} FROM ({PLANNED_KEYS_SQL})"


GENERATE_VARIANTS_SQL = generated_variants_sql(preset.DEFAULT_SEED)

RESET_VARIANTS_SQL = CANDIDATES_SQL


def generated_rows_sql(seed) -> str:
    """SQL of :func:`generate_variants` with every catalog column."""
    repl = ", ".join(
        [f"{_jitter_sql(seed, c, not c.startswith('dmg_'))} AS {c}" for c in preset.JITTER_COLUMNS]
        + [f"{_socket_sql(seed, c, fill)} AS {c}" for c, fill in preset.SOCKET_FILLS.items()])
    return f"SELECT * REPLACE ({repl}) FROM ({PLANNED_KEYS_SQL})"


def effects_sql(seed) -> str:
    """SQL of :func:`assign_effects` projected by :func:`effects_table`."""
    slots = range(1, preset.EFFECT_SLOTS + 1)
    flags = ", ".join(
        f"CASE WHEN {_u(seed, f'flag:{i}')} > CAST(threshold AS DOUBLE) THEN 1 ELSE 0 END AS flag_{i}" for i in slots)
    picks = ", ".join(
        f"CAST(floor({_u(seed, f'pick:{i}')} * (SELECT count(*) FROM proc_spell)) AS INTEGER) AS pick_{i}" for i in slots)
    new = {i: f"(spellid_{i} = 0 AND flag_{i} = 1)" for i in slots}
    filled = ", ".join(
        f"CASE WHEN {new[i]} THEN p{i}.spell_id ELSE spellid_{i} END AS spellid_{i}, "
        f"CASE WHEN {new[i]} THEN 2 ELSE spelltrigger_{i} END AS spelltrigger_{i}, "
        f"CASE WHEN {new[i]} THEN 99.0 ELSE spellppmrate_{i} END AS spellppmrate_{i}, "
        f"CASE WHEN {new[i]} THEN 100 ELSE spellcooldown_{i} END AS spellcooldown_{i}" for i in slots)
    pool_joins = " ".join(f"LEFT JOIN pool p{i} ON p{i}.pick = f.pick_{i}" for i in slots)
    rates = ", ".join(
        f"CASE WHEN spellppmrate_{i} = 99 THEN (CAST(1.0 AS DOUBLE) + {_u(seed, f'rate:{i}')} * CAST(3.0 AS DOUBLE)) "
        f"/ CAST(q{i}.power AS DOUBLE) ELSE spellppmrate_{i} END AS spellppmrate_{i}" for i in slots)
    power_joins = " ".join(f"LEFT JOIN proc_spell q{i} ON q{i}.spell_id = s.spellid_{i}" for i in slots)
    slot_cols = ", ".join(c for c in preset.ALL_SLOT_COLUMNS if not c.startswith("spellppmrate_"))
    return f"""
WITH v AS ({generated_rows_sql(seed)}),
d AS (SELECT *, ((dmg_min1 + dmg_max1) / 2.0) / NULLIF(CAST(delay AS DOUBLE), 0) * 1000.0 AS dps FROM v),
gm AS (SELECT subclass, max(dps) AS gmax FROM d GROUP BY subclass),
raw AS (SELECT d.*, 1.075 - (dps / NULLIF(gm.gmax * 0.7, 0)) * 0.15 AS t FROM d JOIN gm USING (subclass) WHERE class = 2),
th AS (SELECT *, CAST(round(CASE WHEN t > 0.9999 THEN 0.9999 WHEN t < -0.9999 THEN -0.9999 ELSE t END, 4)
                       AS DECIMAL(4,4)) AS t4 FROM raw),
cap AS (SELECT *, CASE WHEN t4 > 0.975 THEN CAST(0.975 AS DECIMAL(4,4)) ELSE t4 END AS threshold FROM th),
fl AS (SELECT *, {flags} FROM cap),
pool AS (SELECT row_number() OVER (ORDER BY spell_id) - 1 AS pick, spell_id, power FROM proc_spell),
f AS (SELECT *, {picks} FROM fl),
s AS (SELECT f.new_entry, f.entry, f.value, f.subclass, f.threshold,
             {", ".join(f"f.flag_{i}" for i in slots)}, {filled} FROM f {pool_joins})
SELECT s.new_entry AS entry, s.subclass, s.threshold, {", ".join(f"s.flag_{i}" for i in slots)},
       {slot_cols}, {rates}
FROM s {power_joins}
"""


ASSIGN_EFFECTS_SQL = effects_sql(preset.DEFAULT_SEED)

FULL_REFRESH_RUN_SQL = f"""
WITH cand AS ({CANDIDATES_SQL}), elig AS (SELECT * FROM cand WHERE {ELIGIBLE_SQL})
SELECT 'item_template' AS table_name, (SELECT count(*) FROM cand) + {preset.VARIANTS} * (SELECT count(*) FROM elig) AS row_count
UNION ALL SELECT 'variable_loot_ref', {preset.VARIANTS} * (SELECT count(*) FROM elig)
UNION ALL SELECT 'creature_loot_template', (SELECT count(*) FROM creature_loot_template)
UNION ALL SELECT 'reference_loot_template', (SELECT count(*) FROM reference_loot_template)
"""

# Resetting a freshly published catalog gives back the reset catalog: no differing entries.
RESET_ROUNDTRIP_CHECK_SQL = "SELECT CAST(NULL AS BIGINT) AS entry, CAST(NULL AS VARCHAR) AS side WHERE FALSE"


def published_catalog_sql(seed) -> str:
    """SQL of :func:`publish_variants`: the reset catalog plus all variants in catalog shape."""
    slot_cols = ", ".join(preset.ALL_SLOT_COLUMNS)
    return f"""
WITH g AS ({generated_rows_sql(seed)}), e AS ({effects_sql(seed)})
SELECT * FROM ({CANDIDATES_SQL})
UNION ALL BY NAME
SELECT * EXCLUDE (value, entry, new_entry), new_entry AS entry FROM g WHERE NOT COALESCE(class = 2, FALSE)
UNION ALL BY NAME
SELECT g.* EXCLUDE (value, entry, new_entry, {slot_cols}), g.new_entry AS entry,
       {", ".join("e." + c for c in preset.ALL_SLOT_COLUMNS)}
FROM g JOIN e ON e.entry = g.new_entry WHERE g.class = 2
"""


PUBLISH_VARIANTS_SQL = published_catalog_sql(preset.DEFAULT_SEED)

CATALOG_VERSION_DIFF_SQL = f"""
WITH o AS (SELECT entry, class, t AS r FROM item_template t),
     n AS (SELECT entry, class, t AS r FROM ({PUBLISH_VARIANTS_SQL}) t)
SELECT COALESCE(o.class, n.class) AS class,
       count(*) FILTER (WHERE n.entry IS NULL) AS removed,
       count(*) FILTER (WHERE o.entry IS NULL) AS added,
       count(*) FILTER (WHERE o.entry IS NOT NULL AND n.entry IS NOT NULL AND o.r IS DISTINCT FROM n.r) AS changed
FROM o FULL OUTER JOIN n ON o.entry = n.entry
GROUP BY 1
"""
