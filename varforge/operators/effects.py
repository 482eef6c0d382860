"""Random effects for weapon variants.

A weapon's chance of gaining an effect in each empty slot grows with its damage
per second relative to the strongest weapon of its subclass. The per-subclass
maximum is a grouped aggregate with map-side partial aggregation; its result
has one row per subclass and is broadcast, so a popular subclass never
concentrates in one task.

Effects are picked from a pool that is checked for unique ids. Its size decides
whether it is broadcast or joined with salt. The pick for a slot is a keyed draw mapped to a
pool index, so it is evaluated per row and slot, uniform and with replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.draws import keyed_uniform, uniform_between
from varforge.functions.numeric import cap_value, chance_threshold, clamp_decimal, rate_metric
from varforge.operators.checks import failing_rows
from varforge.operators.joins import broadcast_or_salted_join, salted_join
from varforge.operators.keys import global_rank
from varforge.session import ensure_checkpoint_dir
from varforge.sources.pool_file import PoolError


def with_dps(df: DataFrame, out: str = "dps") -> DataFrame:
    """Damage per second; NULL when the delay is 0 or a damage value is NULL."""
    return df.withColumn(out, rate_metric(F.col("dmg_min1"), F.col("dmg_max1"), F.col("delay")))


def group_max(df: DataFrame, group: str, metric: str, out: str) -> DataFrame:
    """Maximum of ``metric`` per ``group``, ignoring NULLs."""
    return df.groupBy(group).agg(F.max(metric).alias(out))


def ratio_to_group_max(df: DataFrame, group: str, metric: str, out: str = "group_max", among: DataFrame | None = None) -> DataFrame:
    """Attach each row's group maximum of ``metric``; the maximum covers all rows of ``among``, by default ``df``.

    The maxima are stored first, so their number is known and they are broadcast: wide rows are
    not shuffled by group. Only with very many groups does a salted join take over.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return broadcast_or_salted_join(df, group_max(df if among is None else among, group, metric, out).checkpoint(), group, "left")


def with_threshold(df: DataFrame, metric: str = "dps", gmax: str = "group_max",
                   out: str = "threshold") -> DataFrame:
    """Effect threshold, stored as DECIMAL(4,4) and capped; NULL with the metric."""
    raw = chance_threshold(F.col(metric), F.col(gmax))
    stored = clamp_decimal(raw, 4, 4)
    return df.withColumn(out, cap_value(stored, F.lit(preset.THRESHOLD_CAP).cast("decimal(4,4)")))


def bernoulli_flags(df: DataFrame, seed, keys, threshold: str = "threshold",
                    n: int = preset.EFFECT_SLOTS, tag: str = "flag") -> DataFrame:
    """Flags ``flag_1..flag_n``: 1 when an independent draw exceeds the threshold, else 0."""
    t = F.col(threshold).cast("double")
    return df.withColumns({
        f"flag_{i}": F.when(keyed_uniform(seed, f"{tag}:{i}", *keys) > t, F.lit(1)).otherwise(F.lit(0))
        for i in range(1, n + 1)
    })


def pool_failures(pool: DataFrame) -> DataFrame:
    """Pool rows that fail a check, with the first failure as ``reason``.

    Checks in order: a NULL field, a power outside 1..5, a spell id held by
    another row, a name (trimmed, ignoring case) held by another row.
    """
    by_id = pool.groupBy(F.col("spell_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_ids"))
    norm = F.lower(F.trim(F.col("name")))
    by_name = pool.groupBy(norm.alias("_norm")).agg(F.count(F.lit(1)).alias("_names"))
    rows = (pool.join(by_id, pool["spell_id"].eqNullSafe(by_id["_sid"]), "left").drop("_sid")
            .withColumn("_norm", norm).join(by_name, "_norm", "left"))
    rules = [
        ("null_field", F.col("name").isNull() | F.col("spell_id").isNull() | F.col("power").isNull()),
        ("bad_power", ~F.col("power").between(1, 5)),
        ("repeated_id", F.col("_ids") > 1),
        ("repeated_name", F.col("_names") > 1),
    ]
    return failing_rows(rows, rules).select("name", "spell_id", "power", "reason")


def require_usable_pool(pool: DataFrame) -> None:
    """Stop with :class:`PoolError` when any pool row fails :func:`pool_failures`."""
    bad = pool_failures(pool).limit(1).collect()
    if bad:
        row = bad[0]
        raise PoolError(f"effect pool row {row['name']!r} ({row['spell_id']}) fails: {row['reason']}")


def indexed_pool(pool: DataFrame) -> tuple[DataFrame, int]:
    """Validate the pool and number it 0..K-1 by spell id.

    Returns the numbered pool and K. Any failing pool row stops the job (a
    repeated id would make the rate lookup ambiguous). A pool of more than
    ``preset.BROADCAST_POOL_ROWS`` rows is numbered range by range instead of in one task.
    """
    require_usable_pool(pool)
    size = pool.count()
    if size == 0:
        raise PoolError("effect pool is empty")
    if size > preset.BROADCAST_POOL_ROWS:
        ranked = global_rank(pool.select("spell_id", "power"), "spell_id", "pick")
        return ranked.select((F.col("pick") - 1).alias("pick"), "spell_id", "power"), size
    numbered = pool.select(
        (F.row_number().over(Window.orderBy("spell_id")) - 1).alias("pick"),
        "spell_id", "power")
    return numbered, size


def join_pool(df: DataFrame, side: DataFrame, size: int, on: str) -> DataFrame:
    """Look up ``on`` in a side of the pool: broadcast up to the size limit, a salted join beyond it."""
    if size <= preset.BROADCAST_POOL_ROWS:
        return df.join(F.broadcast(side), on, "left")
    return salted_join(df, side, on, "left")


def random_pick(size: int, seed, keys, tag: str) -> Column:
    """Index 0..size-1 of a pool effect per row, uniform and with replacement."""
    return F.floor(keyed_uniform(seed, tag, *keys) * F.lit(size)).cast("long")


def pool_lookup(numbered_pool: DataFrame) -> DataFrame:
    """The pool listed twice, ``(_look, _spell, _power)``: under odd keys by pool index, under even ones by spell id."""
    by_index = numbered_pool.select((F.col("pick") * 2 + 1).cast("long").alias("_look"), F.col("spell_id").alias("_spell"), F.col("power").alias("_power"))
    return by_index.unionByName(by_index.withColumn("_look", F.col("_spell").cast("long") * 2))


def fill_empty_slots(df: DataFrame, slot: int, new_col: str, spell_col: str) -> DataFrame:
    """Where ``new_col`` is true, set the slot's id, trigger 2, marker rate 99 and cooldown 100 together."""
    sid, trig, rate, cool = preset.slot_columns(slot)
    new = F.col(new_col)
    return df.withColumns({
        sid: F.when(new, F.col(spell_col)).otherwise(F.col(sid)),
        trig: F.when(new, F.lit(preset.NEW_EFFECT_TRIGGER)).otherwise(F.col(trig)),
        rate: F.when(new, F.lit(preset.RATE_MARKER)).otherwise(F.col(rate)),
        cool: F.when(new, F.lit(preset.NEW_EFFECT_COOLDOWN)).otherwise(F.col(cool)),
    })


def resolve_rates(df: DataFrame, slot: int, power_col: str, seed, keys) -> DataFrame:
    """Replace a marker rate 99 by u / power of the slot's spell, u uniform on [1, 4); NULL without a power."""
    rate = preset.slot_columns(slot)[2]
    u = uniform_between(keyed_uniform(seed, f"rate:{slot}", *keys), preset.RATE_LO, preset.RATE_WIDTH)
    return df.withColumn(rate, F.when(F.col(rate) == F.lit(preset.RATE_MARKER), F.try_divide(u, F.col(power_col).cast("double")))
                         .otherwise(F.col(rate)))


def assign_slot_effects(weapons: DataFrame, pool: DataFrame, seed, keys,
                        n: int = preset.EFFECT_SLOTS, indexed: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Fill flagged empty slots with random pool effects and resolve marker rates.

    A slot whose id is 0 and whose flag is 1 gets a uniformly drawn pool effect,
    trigger 2, cooldown 100 and rate u / power with u uniform on [1, 4). Any
    other slot keeps its four fields, except that a rate equal to the marker 99
    becomes u / power of its spell, NULL when the spell is not in the pool.
    One join per slot serves both: a new effect is looked up by its drawn pool
    index, a marked slot by its spell id, and all other slots match nothing.
    ``indexed`` passes the result of :func:`indexed_pool` when the pool was
    already checked.
    """
    numbered, size = indexed or indexed_pool(pool)
    lookup = pool_lookup(numbered)
    out = weapons
    for i in range(1, n + 1):
        sid, _, rate, _ = preset.slot_columns(i)
        out = out.withColumn("_new", F.coalesce((F.col(sid) == 0) & (F.col(f"flag_{i}") == 1), F.lit(False)))
        out = out.withColumn("_look", F.when(F.col("_new"), random_pick(size, seed, keys, f"pick:{i}") * 2 + 1)
                             .when(F.col(rate) == F.lit(preset.RATE_MARKER), F.col(sid).cast("long") * 2))
        out = join_pool(out, lookup, size, "_look")
        out = resolve_rates(fill_empty_slots(out, i, "_new", "_spell"), i, "_power", seed, keys)
        out = out.drop("_new", "_look", "_spell", "_power")
    return out


def update_from(target: DataFrame, changes: DataFrame, key, cols) -> DataFrame:
    """Left-join update: matched rows take the change's columns, a matched NULL included.

    Unmatched rows keep their values. ``changes`` must hold at most one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    marked = changes.select(*keys, *[F.col(c).alias(f"_upd_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = target.join(marked, keys, "left")
    return joined.withColumns({
        c: F.when(F.col("_matched"), F.col(f"_upd_{c}")).otherwise(F.col(c)) for c in cols
    }).drop("_matched", *[f"_upd_{c}" for c in cols]).select(*target.columns)
