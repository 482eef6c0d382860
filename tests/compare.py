"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(got, expected, label=""):
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{label}: {len(g)} rows vs {len(e)} expected; "
                             f"only in result {sorted(gs - es, key=repr)[:3]}; "
                             f"only expected {sorted(es - gs, key=repr)[:3]}")
