"""Scope rule: which catalog rows are turned into variants.

A rule is a set of named boolean columns. A row is eligible when every part is
true; a test on a NULL value counts as false, so a NULL never makes a row
eligible. Old variants already in the catalog satisfy the rule like their
originals, so candidates exclude every key listed in the lineage first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.text import contains_ci, starts_with_ci
from varforge.operators.joins import delete_matching


def _true(c: Column) -> Column:
    """Three-valued test folded to two values: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


@dataclass(frozen=True)
class ScopeRule:
    """Parameters of the preset's four-part scope rule."""

    weapon_class: int = preset.CLASS_WEAPON
    armor_class: int = preset.CLASS_ARMOR
    min_weapon_damage: float = preset.MIN_WEAPON_DAMAGE
    excluded_substrings: tuple = field(default=preset.EXCLUDED_NAME_SUBSTRINGS)
    excluded_prefix: str = preset.EXCLUDED_NAME_PREFIX

    def kind_ok(self) -> Column:
        """Armor, or a weapon with minimum damage above the threshold."""
        return _true((F.col("class") == self.armor_class)
                     | ((F.col("class") == self.weapon_class) & (F.col("dmg_min1") > self.min_weapon_damage)))

    def level_ok(self) -> Column:
        """Item level above 199, or a bind-on-pickup level-70 epic or heroic rare."""
        tier = (F.col("quality") == 4) | ((F.col("quality") == 3) & (F.col("itemlevel") == 115))
        return _true((F.col("itemlevel") > 199)
                     | (tier & (F.col("bonding") == 1) & (F.col("requiredlevel") == 70)))

    def name_hits(self) -> list[tuple[str, Column]]:
        """Name patterns in rule order, each as (label, matched)."""
        name = F.col("name")
        hits = [("null", name.isNull())]
        hits += [(s, _true(contains_ci(name, s))) for s in self.excluded_substrings]
        hits.append(("chancellor_prefix", _true(starts_with_ci(name, self.excluded_prefix))))
        return hits

    def name_ok(self) -> Column:
        """Name present and free of every excluded pattern (case-blind, untrimmed, accents kept)."""
        ok = F.lit(True)
        for _, hit in self.name_hits():
            ok = ok & ~hit
        return ok

    def faction_ok(self) -> Column:
        """No reputation requirement."""
        return _true(F.col("requiredreputationfaction") == 0)

    def eligible(self) -> Column:
        return self.kind_ok() & self.level_ok() & self.name_ok() & self.faction_ok()

    def first_name_hit(self) -> Column:
        """Label of the first name pattern that applies, else NULL."""
        expr = None
        for label, hit in self.name_hits():
            expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
        return expr


PRESET_RULE = ScopeRule()


def candidates(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """Catalog rows that are not variants of an earlier run (anti join on the lineage keys)."""
    old = lineage.select(F.col("new_entry").alias("entry"))
    return delete_matching(catalog, old, "entry")


def scope_filter(df: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Rows that satisfy every part of ``rule``."""
    return df.filter(rule.eligible())


def with_reasons(df: DataFrame, rule: ScopeRule = PRESET_RULE) -> DataFrame:
    """Add the four part flags and their conjunction ``eligible``."""
    return df.withColumns({
        "kind_ok": rule.kind_ok(), "level_ok": rule.level_ok(),
        "name_ok": rule.name_ok(), "faction_ok": rule.faction_ok(),
    }).withColumn("eligible", F.col("kind_ok") & F.col("level_ok") & F.col("name_ok") & F.col("faction_ok"))


# The preset scope rule in SQL, for oracle queries over the same tables.
CANDIDATES_SQL = ("SELECT * FROM item_template c WHERE NOT EXISTS "
                  "(SELECT 1 FROM variable_loot_ref l WHERE l.new_entry = c.entry)")
KIND_OK_SQL = "COALESCE(class = 4 OR (class = 2 AND dmg_min1 > 5), FALSE)"
LEVEL_OK_SQL = ("COALESCE(itemlevel > 199 OR ((quality = 4 OR (quality = 3 AND itemlevel = 115)) "
                "AND bonding = 1 AND requiredlevel = 70), FALSE)")
NAME_OK_SQL = ("(name IS NOT NULL AND NOT COALESCE(contains(lower(name), 'gladiator'), FALSE) "
               "AND NOT COALESCE(contains(lower(name), 'high warlord'), FALSE) "
               "AND NOT COALESCE(contains(lower(name), 'grand marshal'), FALSE) "
               "AND NOT COALESCE(starts_with(lower(name), 'chancellor''s'), FALSE))")
FACTION_OK_SQL = "COALESCE(requiredreputationfaction = 0, FALSE)"
ELIGIBLE_SQL = f"({KIND_OK_SQL} AND {LEVEL_OK_SQL} AND {NAME_OK_SQL} AND {FACTION_OK_SQL})"
