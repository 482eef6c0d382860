"""Refresh periods ("epochs") of the daily schedule.

Epoch ``e`` covers ``[start + e days, start + (e + 1) days)``. Times before the
schedule start have no epoch (NULL). Epochs are computed from microseconds since
the Unix epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from varforge import preset


def start_micros(start: _dt.datetime = preset.SCHEDULE_START) -> int:
    """Microseconds since the Unix epoch of an aware ``datetime``."""
    return int(round(start.timestamp() * 1_000_000))


def epoch_of(ts: Column, start: _dt.datetime = preset.SCHEDULE_START,
             every_seconds: int = preset.EPOCH_SECONDS) -> Column:
    """Number of the refresh period that ``ts`` falls in; NULL before ``start``."""
    s = start_micros(start)
    period = every_seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.when(us >= F.lit(s), F.floor((us - F.lit(s)) / F.lit(period))).cast("int")


def epoch_end_micros(epoch: Column, start: _dt.datetime = preset.SCHEDULE_START,
                     every_seconds: int = preset.EPOCH_SECONDS) -> Column:
    """Microseconds since the Unix epoch at which ``epoch`` ends."""
    return F.lit(start_micros(start)) + (epoch.cast("long") + F.lit(1)) * F.lit(every_seconds * 1_000_000)


def close_time(epoch: Column, delay_seconds: int = preset.DAY_CLOSE_DELAY_SECONDS,
               start: _dt.datetime = preset.SCHEDULE_START,
               every_seconds: int = preset.EPOCH_SECONDS) -> Column:
    """Timestamp at which an epoch is closed: its end plus ``delay_seconds``."""
    return F.timestamp_micros(epoch_end_micros(epoch, start, every_seconds) + F.lit(delay_seconds * 1_000_000))


def arrived_before_close(ingest_ts: Column, epoch: Column,
                         delay_seconds: int = preset.DAY_CLOSE_DELAY_SECONDS) -> Column:
    """True when a row of ``epoch`` arrived before the epoch closed."""
    return F.unix_micros(ingest_ts) < epoch_end_micros(epoch) + F.lit(delay_seconds * 1_000_000)


def parse_start(text: Column, fmt: str = preset.SCHEDULE_START_FORMAT) -> Column:
    """Parse a schedule start written as day-month-year and hour-minute-second."""
    return F.to_timestamp(text, fmt)


def lag_seconds(ts: Column, ingest_ts: Column) -> Column:
    """Arrival delay in seconds, fractional and possibly negative."""
    return (F.unix_micros(ingest_ts) - F.unix_micros(ts)) / F.lit(1_000_000.0)


def whole_lag_seconds(ts: Column, ingest_ts: Column) -> Column:
    """Arrival delay in whole seconds, rounded down."""
    return F.floor((F.unix_micros(ingest_ts) - F.unix_micros(ts)) / F.lit(1_000_000)).cast("long")
