"""Row checks with the first broken rule as the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules) -> Column:
    """Name of the first rule in ``rules`` [(name, failed)] whose condition is true, else NULL.

    A rule whose condition evaluates to NULL does not fail.
    """
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def failing_rows(df: DataFrame, rules, reason: str = "reason") -> DataFrame:
    """Rows that break a rule, with the first broken rule's name."""
    return df.withColumn(reason, first_failure(rules)).filter(F.col(reason).isNotNull())
