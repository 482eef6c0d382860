"""Streaming jobs resume from their checkpoints without losing or doubling rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from varforge.jobs import streams
from varforge.plans.drop_reports import dedup_drops
from varforge.sources.tables import drops


def _split_source(spark, data_dir, parts=4):
    """Write the drop table as ``parts`` files in arrival order; return (folder, file paths)."""
    staging = tempfile.mkdtemp(prefix="drops-split-")
    rows = drops(spark, data_dir).withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingest_ts", "event_id")))
    rows.write.partitionBy("_part").parquet(os.path.join(staging, "all"))
    files = []
    for p in range(1, parts + 1):
        d = os.path.join(staging, "all", f"_part={p}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return staging, files


def _land(files, target):
    os.makedirs(target, exist_ok=True)
    start = len(os.listdir(target))
    for i, f in enumerate(files, start=start):
        os.link(f, os.path.join(target, f"drops-{i:04d}.parquet"))


def test_dedup_resumes_exactly_once(spark, sf0001):
    staging, files = _split_source(spark, sf0001)
    landing = os.path.join(staging, "landing")
    run = os.path.join(staging, "run")
    half = len(files) // 2
    _land(files[:half], landing)
    first = streams.stream_dedup_drops(spark, sf0001, run_dir=run, source=landing, max_files_per_trigger=1).count()
    assert first > 0
    _land(files[half:], landing)
    out = streams.stream_dedup_drops(spark, sf0001, run_dir=run, source=landing, max_files_per_trigger=1)
    again = streams.stream_dedup_drops(spark, sf0001, run_dir=run, source=landing)
    expected = sorted(tuple(r) for r in dedup_drops(drops(spark, sf0001)).collect())
    assert sorted(tuple(r) for r in out.collect()) == expected
    assert again.count() == len(expected)


def test_archive_resumes_exactly_once(spark, sf0001):
    staging, files = _split_source(spark, sf0001, parts=3)
    landing = os.path.join(staging, "landing")
    run = os.path.join(staging, "run")
    _land(files[:1], landing)
    streams.stream_drop_archive(spark, sf0001, run_dir=run, source=landing)
    _land(files[1:], landing)
    out = streams.stream_drop_archive(spark, sf0001, run_dir=run, source=landing)
    assert out.count() == drops(spark, sf0001).count()
    assert out.select(*drops(spark, sf0001).columns).exceptAll(drops(spark, sf0001)).count() == 0


def test_daily_counts_in_many_batches_equal_one_batch(spark, sf0001):
    staging, files = _split_source(spark, sf0001, parts=5)
    landing = os.path.join(staging, "landing")
    _land(files, landing)
    many = streams.stream_daily_drop_counts(spark, sf0001, run_dir=os.path.join(staging, "many"),
                                            source=landing, max_files_per_trigger=1)
    one = streams.stream_daily_drop_counts(spark, sf0001, run_dir=os.path.join(staging, "one"), source=landing)
    a = sorted(tuple(r) for r in many.collect())
    b = sorted(tuple(r) for r in one.collect())
    assert a == b and len(a) > 0


def test_remap_stream_equals_batch(spark, sf0001):
    from varforge.sources.tables import lineage, loot_tables
    from varforge.streaming.drops import remap_drops
    out = streams.remap_drop_stream(spark, sf0001)
    batch = remap_drops(drops(spark, sf0001), loot_tables(spark, sf0001), lineage(spark, sf0001), 42)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())


def test_validation_resumes_exactly_once(spark, sf0001):
    staging, files = _split_source(spark, sf0001, parts=3)
    landing = os.path.join(staging, "landing")
    run = os.path.join(staging, "run")
    _land(files[:1], landing)
    streams.stream_drop_validation(spark, sf0001, run_dir=run, source=landing)
    _land(files[1:], landing)
    out = streams.stream_drop_validation(spark, sf0001, run_dir=run, source=landing, max_files_per_trigger=1)
    assert out.count() == drops(spark, sf0001).count()
    assert out.select("event_id", "ingest_ts").distinct().count() == \
        drops(spark, sf0001).select("event_id", "ingest_ts").distinct().count()


def test_remap_same_with_broadcast_or_salt(spark, sf0001):
    from varforge.sources.tables import lineage, loot_tables
    from varforge.streaming.drops import remap_drops
    args = (drops(spark, sf0001), loot_tables(spark, sf0001), lineage(spark, sf0001), 42)
    small = sorted(tuple(r) for r in remap_drops(*args).collect())
    salted = sorted(tuple(r) for r in remap_drops(*args, broadcast_limit=0).collect())
    assert small == salted


def test_wrong_arrival_times_close_no_day(spark, sf0001):
    """Made-up rows dated far in the future, in the first of three runs, change no count of another day."""
    staging, files = _split_source(spark, sf0001, parts=3)
    landing, clean = os.path.join(staging, "landing"), os.path.join(staging, "clean")
    row = spark.read.parquet(files[0]).where("item IS NOT NULL").limit(1)
    future = F.lit("2090-01-01").cast("timestamp")
    bad = (row.withColumn("ingest_ts", future).withColumn("event_id", F.lit(-1).cast("long"))
           .union(row.withColumn("ingest_ts", future).withColumn("ts", future).withColumn("event_id", F.lit(-2).cast("long")))
           .union(row.withColumn("ts", future).withColumn("event_id", F.lit(-3).cast("long"))))
    bad.select(*drops(spark, sf0001).columns).coalesce(1).write.parquet(os.path.join(staging, "bad"))
    made = [os.path.join(staging, "bad", f) for f in os.listdir(os.path.join(staging, "bad")) if f.endswith(".parquet")]
    for step in ([files[0], *made], [files[1]], [files[2]]):
        _land(step, landing)
        got = streams.stream_daily_drop_counts(spark, sf0001, run_dir=os.path.join(staging, "run"), source=landing)
    _land(files, clean)
    expected = streams.stream_daily_drop_counts(spark, sf0001, run_dir=os.path.join(staging, "one"), source=clean)
    rows = sorted(tuple(r) for r in expected.collect())
    assert len(rows) > 0 and sorted(tuple(r) for r in got.collect()) == rows


def test_upgrade_alerts_resume_with_each_characters_best(spark, sf0001):
    staging, files = _split_source(spark, sf0001)
    landing, run = os.path.join(staging, "landing"), os.path.join(staging, "run")
    _land(files[:2], landing)
    first = streams.stream_upgrade_alerts(spark, sf0001, run_dir=run, source=landing, max_files_per_trigger=1).collect()
    _land(files[2:], landing)
    out = streams.stream_upgrade_alerts(spark, sf0001, run_dir=run, source=landing, max_files_per_trigger=1).collect()
    again = streams.stream_upgrade_alerts(spark, sf0001, run_dir=run, source=landing).collect()
    whole = streams.stream_upgrade_alerts(spark, sf0001).collect()
    assert 0 < len(first) < len(out) and set(first) <= set(out)
    assert sorted(out, key=repr) == sorted(whole, key=repr) == sorted(again, key=repr)


def _few_variants(spark):
    """Made-up drops, loot rows of 101 items and a lineage of which only item 1 has variants."""
    rows = [(i, "creature" if i % 5 else "item", i % 4, 1 if i % 2 else i) for i in range(1, 101)]
    dropped = (spark.createDataFrame(rows, "event_id long, source_type string, source_entry long, item long")
               .selectExpr("event_id", "timestamp'2023-12-01 12:00:00' AS ts", "timestamp'2023-12-01 12:05:00' AS ingest_ts",
                           "event_id AS character_guid", "1 AS map_id", "source_type", "source_entry", "item", "2 AS item_count"))
    loot = spark.range(1, 102).selectExpr("'creature' AS loot_table", "1L AS entry", "id AS item")
    lineage = spark.range(50).selectExpr("CAST(id AS INT) AS value", "1000 + id AS new_entry", "1L AS entry")
    return dropped, loot, lineage


def test_remap_moves_no_drops_for_items_without_variants(spark, tmp_path):
    from varforge.streaming.drops import remap_drops
    dropped, loot, lineage = _few_variants(spark)
    out = remap_drops(dropped, loot, lineage, 42, broadcast_limit=60, store=str(tmp_path / "static"))
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    rows = out.collect()
    listed = {r.event_id for r in rows if r.source_type == "creature" and r.source_entry == 1 and r.original_item == 1}
    assert len(rows) == 100 and len(listed) > 0
    assert {r.event_id for r in rows if r.item != r.original_item} == listed


def test_variant_counts_remap_drops_once(spark, tmp_path):
    """The clock that closes days reads the arriving drops, not the remapped ones."""
    from varforge.streaming.drops import daily_variant_counts, remap_drops
    dropped, loot, lineage = _few_variants(spark)
    remapped = remap_drops(dropped, loot, lineage, 42, store=str(tmp_path / "static"))
    counts = daily_variant_counts(remapped, arrivals=dropped)
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") for df in (remapped, counts)]
    assert joins[0] == joins[1] == 2
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, daily_variant_counts(remapped).collect()))
