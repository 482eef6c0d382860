"""Perturbation of variant attributes by keyed draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from varforge import preset
from varforge.functions.draws import keyed_uniform, uniform_between
from varforge.functions.numeric import store_as


def jitter_columns(df: DataFrame, cols, seed, keys, lo: float = preset.JITTER_LO,
                   width: float = preset.JITTER_WIDTH, tag: str = "jitter") -> DataFrame:
    """Multiply each column by its own factor uniform on [lo, lo + width).

    Each column has an independent draw keyed by ``keys``. The product is
    stored in the column's own type: integers round half to even. NULL stays NULL.
    """
    types = dict(df.dtypes)
    assignments = {}
    for c in cols:
        factor = uniform_between(keyed_uniform(seed, f"{tag}:{c}", *keys), lo, width)
        assignments[c] = store_as(F.col(c).cast("double") * factor, types[c])
    return df.withColumns(assignments)


def fill_with_probability(df: DataFrame, fills: dict, seed, keys, p: float = preset.SOCKET_FILL_CHANCE,
                          tag: str = "fill") -> DataFrame:
    """Give each empty column (not above 0, or NULL) its fill value with chance ``p``.

    Mirrors ``CASE WHEN c > 0 OR u > p THEN c ELSE fill END``: a value above 0
    never changes, and a NULL that is not filled stays NULL.
    """
    assignments = {}
    for c, fill in fills.items():
        u = keyed_uniform(seed, f"{tag}:{c}", *keys)
        keep = F.coalesce(F.col(c) > 0, F.lit(False)) | (u > F.lit(p))
        assignments[c] = F.when(keep, F.col(c)).otherwise(F.lit(fill).cast(dict(df.dtypes)[c]))
    return df.withColumns(assignments)


def scale_columns(df: DataFrame, factors: dict) -> DataFrame:
    """Set each column to ``column * by / over``, with ``factors`` as ``{column: (by, over)}``; NULL over 0.

    Floating columns are multiplied before they are divided. Whole numbers become BIGINT, rounded half to
    even in whole-number arithmetic, since a product of two has more digits than a double. The steps are
    projections of their own: written as one expression, they would repeat each other many times over.
    """
    whole = [c for c in factors if isinstance(df.schema[c].dataType, IntegralType)]
    columns = df.columns
    out = df.withColumns({c: F.try_divide(F.col(c) * by, over) for c, (by, over) in factors.items() if c not in whole})
    if not whole:
        return out
    out = out.withColumns({f"_product_{c}": F.col(c).cast("bigint") * factors[c][0] for c in whole}
                          | {f"_over_{c}": F.when(factors[c][1] != 0, factors[c][1]).cast("bigint") for c in whole})
    out = out.withColumns({f"_quotient_{c}": F.call_function("div", F.col(f"_product_{c}"), F.col(f"_over_{c}")) for c in whole}
                          | {f"_twice_{c}": F.abs(F.col(f"_product_{c}") % F.col(f"_over_{c}")) * 2 for c in whole})

    def rounded(c: str):
        twice, over, quotient = F.col(f"_twice_{c}"), F.abs(F.col(f"_over_{c}")), F.col(f"_quotient_{c}")
        away = (twice > over) | ((twice == over) & (quotient % 2 != 0))
        return quotient + F.when(away, F.signum(F.col(f"_product_{c}")) * F.signum(F.col(f"_over_{c}"))).otherwise(0).cast("bigint")

    return out.withColumns({c: rounded(c) for c in whole}).select(*columns)


def split_by(df: DataFrame, cond) -> tuple[DataFrame, DataFrame]:
    """Rows where ``cond`` holds, and all other rows (including those where it is NULL)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.filter(hit), df.filter(~hit)
