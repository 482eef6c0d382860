"""Constants of the gear-randomising preset.

These values define the preset rule set: which catalog rows are in scope, which
columns are perturbed and how, and how loot is re-rolled. Operators take them as
parameters, so another rule set can be passed in their place.
"""

from __future__ import annotations

import datetime as _dt

DEFAULT_SEED = 42
DEFAULT_EPOCH = 30

# Number of variants made per eligible item; values run from 0 to VARIANTS - 1.
VARIANTS = 50
# The daily re-roll picks a variant number uniformly from this inclusive range.
REROLL_VALUE_LO = 1
REROLL_VALUE_HI = 49
# Number of literal remap passes the daily job repeats on each loot table.
REROLL_PASSES = 10

# Catalog class codes.
CLASS_WEAPON = 2
CLASS_ARMOR = 4

# Scope rule: weapons need a minimum damage above this value.
MIN_WEAPON_DAMAGE = 5
# Scope rule: name patterns that exclude an item, matched without regard to case.
EXCLUDED_NAME_SUBSTRINGS = ("gladiator", "high warlord", "grand marshal")
EXCLUDED_NAME_PREFIX = "chancellor's"

# Perturbation: each jittered column is multiplied by a factor uniform on
# [JITTER_LO, JITTER_LO + JITTER_WIDTH).
JITTER_LO = 0.9
JITTER_WIDTH = 0.3
JITTER_COLUMNS = (
    "dmg_min1", "dmg_max1", "armor", "block",
    "stat_value1", "stat_value2", "stat_value3", "stat_value4", "stat_value5",
    "stat_value6", "stat_value7", "stat_value8", "stat_value9", "stat_value10",
)

# Socket fill: an empty socket gets the slot's colour with this chance.
SOCKET_FILL_CHANCE = 0.2
# Socket colour written into empty slots 1, 2 and 3 (blue, yellow, red bits).
SOCKET_FILLS = {"socketcolor_1": 8, "socketcolor_2": 4, "socketcolor_3": 2}

# Effect chance: threshold = BASE - SLOPE * dps / (SCALE * group max dps),
# stored as DECIMAL(4,4) and capped at CAP; a slot flag is set when a draw
# exceeds the threshold.
THRESHOLD_BASE = 1.075
THRESHOLD_SLOPE = 0.15
THRESHOLD_SCALE = 0.7
THRESHOLD_CAP = 0.975
THRESHOLD_LIMIT = 0.9999
EFFECT_SLOTS = 5
# A newly filled effect slot gets this trigger (chance per minute on hit) and cooldown.
NEW_EFFECT_TRIGGER = 2
NEW_EFFECT_COOLDOWN = 100
# In-band marker for a rate that is still to be drawn.
RATE_MARKER = 99.0
# Rate numerator uniform on [RATE_LO, RATE_LO + RATE_WIDTH), divided by the effect power.
RATE_LO = 1.0
RATE_WIDTH = 3.0
# Largest effect pool that is broadcast to every task.
BROADCAST_POOL_ROWS = 100_000

# Daily schedule: the first re-roll runs at 03:45:00 UTC on 9 November 2023,
# then every 24 hours.
SCHEDULE_START = _dt.datetime(2023, 11, 9, 3, 45, 0, tzinfo=_dt.timezone.utc)
SCHEDULE_START_TEXT = "09-11-2023 034500"
SCHEDULE_START_FORMAT = "dd-MM-yyyy HHmmss"
EPOCH_SECONDS = 86_400
# A day's drops are final this long after the day ends.
DAY_CLOSE_DELAY_SECONDS = 48 * 3600

# Loot-drop source kinds after trimming and lower-casing.
DROP_SOURCES = ("creature", "gameobject", "reference", "item")

# The two referencing tables, by the label used in combined outputs.
LOOT_TABLES = {"creature": "creature_loot_template", "reference": "reference_loot_template"}


def slot_columns(i: int) -> tuple[str, str, str, str]:
    """Spell id, trigger, rate and cooldown column names of effect slot ``i``."""
    return (f"spellid_{i}", f"spelltrigger_{i}", f"spellppmrate_{i}", f"spellcooldown_{i}")


ALL_SLOT_COLUMNS = tuple(
    [f"spellid_{i}" for i in range(1, EFFECT_SLOTS + 1)]
    + [f"spelltrigger_{i}" for i in range(1, EFFECT_SLOTS + 1)]
    + [f"spellppmrate_{i}" for i in range(1, EFFECT_SLOTS + 1)]
    + [f"spellcooldown_{i}" for i in range(1, EFFECT_SLOTS + 1)]
)
