"""Where items can be found: creatures, their own loot, and the shared loot lists they refer to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge import preset
from varforge.plans.reroll import reroll_sql


def reachable_lists(starts: DataFrame, references: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(start, list, hops)``: the lists that can be reached from each list of ``starts``, with the fewest references to follow.

    A breadth-first search: each round follows one more reference from the pairs found last, and
    only pairs that no earlier round has found go on. Circles therefore end, and the first round to find a pair has
    the shortest way. ``references`` holds ``(entry, reference)``. ``store`` writes a round's result down,
    which keeps plans short and lost tasks cheap.
    """
    edges = store(references.select(F.col("entry").alias("list"), "reference").distinct())
    found = frontier = store(starts.select("start", F.col("start").alias("list"), F.lit(0).alias("hops")).distinct())
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        further = frontier.join(edges, "list").select("start", F.col("reference").alias("list")).distinct()
        frontier = store(further.join(found, ["start", "list"], "left_anti").select("start", "list", F.lit(hops).alias("hops")))
        found = found.unionByName(frontier)
    return found


def drop_directory(loot: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(creature, original_item, item, hops)`` for every item that a creature can drop, directly or through lists.

    ``loot`` holds both re-rolled loot tables. The lists are closed first, and what each one leads to is
    reduced to its distinct items, before the creatures that use it are joined: a popular list is then searched once.
    """
    creatures, lists = (loot.filter(F.col("loot_table") == label) for label in ("creature", "reference"))
    direct = creatures.filter("reference = 0").select(F.col("entry").alias("creature"), "original_item", "item", F.lit(0).alias("hops"))
    uses = creatures.filter("reference <> 0").select(F.col("entry").alias("creature"), F.col("reference").alias("start")).distinct()
    reached = reachable_lists(uses.select("start"), lists.filter("reference <> 0"), store)
    own = lists.filter("reference = 0").select(F.col("entry").alias("list"), "original_item", "item").distinct()
    leads_to = store(reached.join(own, "list").groupBy("start", "original_item", "item").agg((F.min("hops") + 1).alias("hops")))
    through = uses.join(leads_to, "start").select("creature", "original_item", "item", "hops")
    return direct.unionByName(through).groupBy("creature", "original_item", "item").agg(F.min("hops").alias("hops"))


DAILY_DROP_DIRECTORY_SQL = f"""
WITH RECURSIVE loot AS MATERIALIZED ({reroll_sql(preset.DEFAULT_SEED, str(preset.DEFAULT_EPOCH))}),
walk(creature, list, hops) AS (
  SELECT entry, reference, 1 FROM loot WHERE loot_table = 'creature' AND reference <> 0
  UNION SELECT w.creature, l.reference, w.hops + 1 FROM walk w JOIN loot l ON l.loot_table = 'reference' AND l.entry = w.list
  WHERE l.reference <> 0 AND w.hops < 40)
SELECT creature, original_item, item, min(hops) AS hops FROM (
  SELECT entry AS creature, original_item, item, 0 AS hops FROM loot WHERE loot_table = 'creature' AND reference = 0
  UNION ALL SELECT w.creature, l.original_item, l.item, w.hops FROM walk w
  JOIN loot l ON l.loot_table = 'reference' AND l.entry = w.list AND l.reference = 0)
GROUP BY ALL
"""
