"""Remapping foreign keys of loot rows to random variants.

Two forms are offered.

:func:`reroll` is the daily re-roll. The daily job repeats a literal pass
``passes`` times; in each pass every pair of a loot row and one of its item's
variants 1..K matches with chance 1/K, so a row stays unmatched after all
passes with chance ``(1 - 1/K) ** (K * passes)``, and the variant it ends on is
uniform on 1..K by symmetry. The re-roll therefore draws once for the hit and
once for the variant number and looks the variant up with one equi-join on
``(item, value)``. The join key includes the drawn variant number, which
spreads the rows of a popular item over K join keys; there is no K-fold
expansion and no repeated pass.

:func:`literal_passes` keeps the pass structure: per pass and pair one keyed
draw, a uniform choice among the pairs that matched, and rows that were
remapped are never touched again. The K pair draws of a row are evaluated
inside the row with higher-order functions, so the passes add no shuffle
either; only the first pass that matches is evaluated further.

All draws are keyed by (seed, loot table, entry, item, epoch), so rows equal
in (entry, item) get the same result in one table and epoch. The eligibility
test (is the item an original in the lineage?) is a salted join, because one
item can appear in a large share of all loot rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.draws import keyed_uniform, uniform_int
from varforge.operators.joins import salted_join

ROW_KEY = ("loot_table", "entry", "item")


def hit_probability(passes: int = preset.REROLL_PASSES, lo: int = preset.REROLL_VALUE_LO,
                    hi: int = preset.REROLL_VALUE_HI) -> float:
    """Chance that ``passes`` literal passes remap an eligible row."""
    k = hi - lo + 1
    return 1.0 - ((k - 1) / k) ** (k * passes)


def lineage_lookup(lineage: DataFrame) -> DataFrame:
    """(item, _value) -> _new: one variant key per original and variant number."""
    return (lineage.groupBy(F.col("entry").alias("item"), F.col("value").alias("_value"))
            .agg(F.min("new_entry").alias("_new")))


def lookup_value(value, salt_from, buckets: int = 16):
    """Join value for the lineage lookup: the drawn variant number, or a spread non-match.

    Rows that need no lookup get a negative value (never a variant number)
    derived from a hash of ``salt_from``, so they do not all hash to the
    partition of their item, however popular the item is.
    """
    spread = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)).cast("int")
    return F.coalesce(value, spread)


def lineage_entries(lineage: DataFrame) -> DataFrame:
    """Distinct originals of the lineage, as ``item`` with a marker column ``_eligible``."""
    return lineage.select(F.col("entry").alias("item")).distinct().withColumn("_eligible", F.lit(True))


def _row_key(epoch: Column) -> list[Column]:
    return [F.col(c) for c in ROW_KEY] + [epoch]


def _epoch_col(epoch) -> Column:
    return epoch if isinstance(epoch, Column) else F.lit(int(epoch))


def draw_value(seed, epoch, passes: int = preset.REROLL_PASSES, lo: int = preset.REROLL_VALUE_LO,
               hi: int = preset.REROLL_VALUE_HI) -> Column:
    """Variant number that a loot row draws for an epoch; NULL for a row that all passes would miss."""
    key = _row_key(_epoch_col(epoch))
    hit = keyed_uniform(seed, "reroll:hit", *key) < F.lit(hit_probability(passes, lo, hi))
    return F.when(hit, uniform_int(keyed_uniform(seed, "reroll:value", *key), lo, hi))


def reroll(loot: DataFrame, lineage: DataFrame, seed, epoch, passes: int = preset.REROLL_PASSES,
           lo: int = preset.REROLL_VALUE_LO, hi: int = preset.REROLL_VALUE_HI,
           with_detail: bool = False) -> DataFrame:
    """Point eligible loot rows at a random variant for one epoch.

    ``loot`` needs ``loot_table``, ``entry`` and ``item``; ``epoch`` is an int or
    a Column (for several epochs at once). Adds ``original_item``; ``item``
    becomes the chosen variant's key for remapped rows. With ``with_detail``
    the chosen ``value`` (NULL when not remapped) and ``eligible`` are kept.
    """
    drawn = loot.withColumn("_value", lookup_value(draw_value(seed, epoch, passes, lo, hi), ["loot_table", "entry"]))
    out = drawn.join(lineage_lookup(lineage), ["item", "_value"], "left")
    out = out.withColumn("original_item", F.col("item")).withColumn("item", F.coalesce(F.col("_new"), F.col("item")))
    if with_detail:
        out = out.withColumn("value", F.when(F.col("_new").isNotNull(), F.col("_value")))
        out = out.withColumn("_orig", F.col("original_item"))
        elig = lineage_entries(lineage).withColumnRenamed("item", "_orig")
        out = salted_join(out, elig, "_orig", "left", salt_from=["loot_table", "entry"])
        out = out.withColumn("eligible", F.coalesce(F.col("_eligible"), F.lit(False)))
        out = out.drop("_orig", "_eligible")
    return out.drop("_value", "_new")


def _pass_choice(seed, key: list[Column], pass_no: Column, lo: int, hi: int) -> Column:
    """Variant number chosen in one literal pass, NULL when no pair matched.

    Each pair (row, variant v) matches when its own draw, scaled to lo..hi,
    equals v; one match is then chosen uniformly.
    """
    values = F.sequence(F.lit(lo), F.lit(hi))
    matches = F.filter(values, lambda v: uniform_int(
        keyed_uniform(seed, "pass:pair", *key, pass_no, v), lo, hi) == v)
    pick = F.floor(keyed_uniform(seed, "pass:choice", *key, pass_no) * F.size(matches)).cast("int") + F.lit(1)
    return F.try_element_at(matches, pick)


def literal_passes(loot: DataFrame, lineage: DataFrame, seed, epoch, passes: int,
                   first_pass: int = 1, lo: int = preset.REROLL_VALUE_LO,
                   hi: int = preset.REROLL_VALUE_HI) -> DataFrame:
    """Apply passes ``first_pass .. first_pass + passes - 1`` to rows that still hold their item.

    Adds ``original_item`` (when absent), ``eligible``, ``pass_no`` (the pass
    that remapped the row, NULL if none) and updates ``item``. Ineligible rows
    are never matched and draw nothing.
    """
    e = _epoch_col(epoch)
    if "original_item" not in loot.columns:
        loot = loot.withColumn("original_item", F.col("item"))
    elig = lineage_entries(lineage).withColumnRenamed("item", "_orig")
    rows = salted_join(loot.withColumn("_orig", F.col("original_item")), elig, "_orig", "left",
                       salt_from=["loot_table", "entry"])
    rows = rows.withColumn("eligible", F.coalesce(F.col("_eligible"), F.lit(False))).drop("_orig", "_eligible")
    if "pass_no" not in rows.columns:
        rows = rows.withColumn("pass_no", F.lit(None).cast("int"))
    key = [F.col("loot_table"), F.col("entry"), F.col("original_item"), e]
    numbers = F.sequence(F.lit(first_pass), F.lit(first_pass + passes - 1))
    empty = F.array().cast("array<int>")

    def step(acc, j):
        settled = (F.size(acc) > 0) & F.element_at(acc, -1).isNotNull()
        return F.when(settled, acc).otherwise(F.concat(acc, F.array(_pass_choice(seed, key, j, lo, hi))))

    trail = F.aggregate(numbers, empty, step)
    pending = F.col("eligible") & F.col("pass_no").isNull()
    rows = rows.withColumn("_trail", F.when(pending, trail))
    rows = rows.withColumn("_value", F.element_at(F.col("_trail"), -1))
    rows = rows.withColumn("_found_pass", F.when(F.col("_value").isNotNull(),
                                                 F.size("_trail") + F.lit(first_pass - 1)))
    rows = rows.withColumn("_value", lookup_value(F.col("_value"), ["loot_table", "entry"]))
    look = lineage_lookup(lineage).withColumnRenamed("item", "_orig")
    rows = rows.withColumn("_orig", F.col("original_item")).join(look, ["_orig", "_value"], "left")
    done = F.col("_new").isNotNull()
    rows = rows.withColumns({
        "item": F.when(done, F.col("_new")).otherwise(F.col("item")),
        "pass_no": F.when(done, F.col("_found_pass")).otherwise(F.col("pass_no")).cast("int"),
    })
    return rows.drop("_trail", "_value", "_found_pass", "_orig", "_new")
