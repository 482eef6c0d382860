"""Plan shapes: no Python in the hot path, no single-task window over variant-sized data."""

from __future__ import annotations

from varforge.plans import reroll as RR
from varforge.plans import variants as V
from varforge.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    plans = [
        _plan(V.assign_effects(V.generate_variants(T.catalog(spark, sf001), T.lineage(spark, sf001), 1),
                               T.effect_pool(spark, sf001), 1)),
        _plan(RR.daily_reroll(T.loot_tables(spark, sf001), T.lineage(spark, sf001), 1, 3)),
        _plan(RR.iterative_remap_passes(T.loot_tables(spark, sf001), T.lineage(spark, sf001), 1, 3)),
    ]
    for p in plans:
        assert "PythonUDF" not in p and "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_variant_expansion_is_narrow(spark, sf001):
    plan = _plan(V.generate_variants(T.catalog(spark, sf001), T.lineage(spark, sf001), 1))
    head = plan.split("Generate")[0]
    assert "Exchange" not in head
    assert "Scan ExistingRDD" in plan
    assert "Window [row_number()" not in plan


def test_pushdown_into_scan(spark, sf001):
    df = T.drops(spark, sf001).filter("item = 20004").select("event_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item), EqualTo(item,20004)]" in plan
    assert "ReadSchema: struct<event_id:bigint,item:bigint>" in plan
