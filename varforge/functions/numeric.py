"""Numeric rules: damage per second, effect thresholds and storage casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType, NumericType

from varforge import preset


def rate_metric(lo: Column, hi: Column, period_ms: Column) -> Column:
    """Mean of ``lo`` and ``hi`` per second of ``period_ms``; NULL for a zero period."""
    mean = (lo + hi) / F.lit(2.0)
    return F.try_divide(mean, period_ms.cast("double")) * F.lit(1000.0)


def chance_threshold(metric: Column, group_max: Column,
                     base: float = preset.THRESHOLD_BASE,
                     slope: float = preset.THRESHOLD_SLOPE,
                     scale: float = preset.THRESHOLD_SCALE) -> Column:
    """``base - (metric / (group_max * scale)) * slope`` in that order of operations."""
    ratio = F.try_divide(metric, group_max * F.lit(scale))
    return F.lit(base) - ratio * F.lit(slope)


def clamp_decimal(c: Column, precision: int = 4, scale: int = 4) -> Column:
    """Clamp to the range of DECIMAL(precision, scale), round half up, then cast.

    A lenient insert into a narrow decimal column stores the nearest bound for
    an out-of-range value instead of failing; NULL stays NULL.
    """
    limit = float(10 ** (precision - scale)) - 10.0 ** (-scale)
    clamped = F.when(c > F.lit(limit), F.lit(limit)).when(c < F.lit(-limit), F.lit(-limit)).otherwise(c)
    return F.round(clamped, scale).cast(f"decimal({precision},{scale})")


def cap_value(c: Column, cap) -> Column:
    """Lower values above ``cap`` to ``cap``; NULL stays NULL."""
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


_INT_RANGES = {
    "tinyint": (-(2 ** 7), 2 ** 7 - 1), "byte": (-(2 ** 7), 2 ** 7 - 1),
    "smallint": (-(2 ** 15), 2 ** 15 - 1), "short": (-(2 ** 15), 2 ** 15 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1), "integer": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1), "long": (-(2 ** 63), 2 ** 63 - 1),
}


def store_as(c: Column, dtype: str) -> Column:
    """Store a double in a column of ``dtype``.

    Integral types round half to even (Spark's cast would truncate and bias
    values down) and clamp to the type's range; other types cast directly.
    """
    key = dtype.lower()
    if key in _INT_RANGES:
        lo, hi = _INT_RANGES[key]
        r = F.bround(c, 0)
        r = F.when(r > F.lit(float(hi)), F.lit(float(hi))).when(r < F.lit(float(lo)), F.lit(float(lo))).otherwise(r)
        return r.cast(key)
    return c.cast(dtype)


def store_lenient(c: Column, source: DataType, target: DataType) -> Column:
    """Store a number of type ``source`` in a column of type ``target``; one out of range takes the nearest bound.

    Whole-number targets round half to even, decimal ones half up. Whole numbers and decimals keep all
    their digits on the way. NaN has no nearest bound and becomes NULL. Types that are not numbers are cast as they are.
    """
    if isinstance(target, DecimalType):
        digits = "9" * target.precision
        high = digits[:target.precision - target.scale] + "." + digits[target.precision - target.scale:]
    elif isinstance(target, IntegralType):
        high = str(_INT_RANGES[target.simpleString()][1])
        c = F.bround(c, 0) if not isinstance(source, IntegralType) else c
    if not isinstance(target, (DecimalType, IntegralType)) or not isinstance(source, NumericType):
        return c.cast(target)
    low = f"-{high}" if isinstance(target, DecimalType) else str(_INT_RANGES[target.simpleString()][0])
    number = F.when(~F.isnan(c), c) if isinstance(source, (FloatType, DoubleType)) else c
    return F.coalesce(number.try_cast(target), F.when(number > 0, F.lit(high).cast(target)).when(number < 0, F.lit(low).cast(target)))
