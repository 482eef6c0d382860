"""Approximate drop reports against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck
from varforge.jobs import drops
from varforge.plans.drop_reports import EPOCH_SQL, FIRST_WITH_EPOCH_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def test_distinct_characters_per_item(spark, folder):
    con = duck(folder)
    exact = dict(con.execute("SELECT item, count(DISTINCT character_guid) FROM loot_drops "
                             "WHERE item IS NOT NULL AND character_guid IS NOT NULL GROUP BY item").fetchall())
    got = {r.item: r.characters_est for r in drops.approx_distinct_characters_per_item(spark, folder).collect()}
    assert set(got) == set(exact)
    for item, n in exact.items():
        if n < 100:
            assert got[item] == n
        else:
            assert abs(got[item] - n) <= 0.05 * n


def test_daily_active_characters(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(
        f"SELECT epoch, count(DISTINCT character_guid) FROM (SELECT *, {EPOCH_SQL} AS epoch FROM loot_drops) "
        "WHERE epoch IS NOT NULL AND character_guid IS NOT NULL GROUP BY epoch").fetchall())
    got = {r.epoch: r.characters_est for r in drops.approx_daily_active_characters(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[e] - n) <= 0.03 * n for e, n in exact.items())


def test_top_dropped_items(spark, folder):
    con = duck(folder)
    rows = con.execute(f"SELECT item, count(*) FROM ({FIRST_WITH_EPOCH_SQL}) WHERE item IS NOT NULL GROUP BY item").fetchall()
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r.item: r for r in drops.approx_top_dropped_items(spark, folder).collect()}
    assert {i for i, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[i] >= 0.005 * total for i in got)
    for i, r in got.items():
        assert abs(r.drops_est - exact[i]) <= 0.001 * total
        assert math.isclose(r.share_est, r.drops_est / total, rel_tol=1e-9)


def test_lag_quantiles_rank_error(spark, folder):
    con = duck(folder)
    lags = {}
    for e, lag in con.execute(f"SELECT epoch, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 FROM ({FIRST_WITH_EPOCH_SQL}) "
                              "WHERE epoch IS NOT NULL").fetchall():
        lags.setdefault(e, []).append(lag)
    got = {r.epoch: r for r in drops.drop_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for e, values in lags.items():
        values.sort()
        n = len(values)
        assert got[e].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            est = getattr(got[e], name)
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
