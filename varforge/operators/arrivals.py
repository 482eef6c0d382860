"""First arrivals of redelivered events.

A stream of events can hold the same event several times: redeliveries with a
later arrival time and exact repeats. The first arrival of an event is its row
with the smallest ``ingest_ts``. It is found with a grouped ``min_by``, which
Spark aggregates partially on the map side, so repeats collapse before the
shuffle and no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(df: DataFrame, key: str = "event_id", order: str = "ingest_ts", columns=None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``; NULL keys are one group.

    ``columns`` limits the carried columns (default: all) to keep the shuffle narrow.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    payload = F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])
    first = df.groupBy(key).agg(F.min_by(payload, F.col(order)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order] + cols])
