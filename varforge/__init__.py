"""varforge: rule-driven item variant generation and loot remapping on Spark.

The library selects eligible rows of an item catalog, expands each into a fixed
number of perturbed variants with fresh dense keys and recorded lineage, gives
weapon variants random effects from a pool, publishes the variants into a new
catalog version, and remaps the foreign keys of loot tables and loot-drop
streams to a different variant each day.

Every random value is a pure function of a seed, a tag and the row's key
(see :mod:`varforge.functions.draws`), so results do not depend on
partitioning, survive task retries unchanged, and can be checked row by row
against SQL written for another engine.
"""

__version__ = "0.1.0"
