"""Streaming jobs over arriving loot drops.

Every job reads the drop files with a declared schema, keeps its progress in a
checkpoint folder and writes to a file sink, whose commit log makes the output
exactly-once across restarts. Jobs with state bound it by a watermark, except
the deduplication that must remember every event id (its state lives in the
session's state store, RocksDB on a cluster). No job runs Python per row.

Day-closing jobs drive the watermark by arrival time (see :func:`counted_drops`),
so each day is emitted once arrivals pass its close, and its state is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge import preset
from varforge.functions.draws import keyed_uniform, uniform_int
from varforge.functions.epochs import arrived_before_close, epoch_end_micros, epoch_of, whole_lag_seconds
from varforge.functions.text import normalise_label
from varforge.operators.joins import bounded_rows, broadcast_or_salted_join, salted_join
from varforge.operators.remap import hit_probability, lineage_lookup, lookup_value
from varforge.plans.drop_reports import CLOSE_US_SQL, DEDUP_DROPS_SQL, EPOCH_SQL, FIRST_WITH_EPOCH_SQL
from varforge.plans.reroll import LOOKUP_SQL
from varforge.sources.store import exists, is_file, materialize, rename
from varforge.sources.tables import DROP_COLUMNS, DROPS_SCHEMA

WATERMARK_DELAY = f"{(preset.DAY_CLOSE_DELAY_SECONDS + preset.EPOCH_SECONDS) // 3600} hours"
# The longest delay of an arrival that may move the day-closing clock.
CLOCK_MAX_LAG = "7 days"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def read_drop_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop files at ``path`` as a stream with the declared drop schema."""
    reader = spark.readStream.schema(DROPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def run_available(df: DataFrame, sink: str, checkpoint: str, partition_by=None, output_mode: str = "append"):
    """Process everything available now into a Parquet sink and wait for it."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", sink)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def with_drop_date(drops: DataFrame) -> DataFrame:
    """Add ``drop_date``, the UTC calendar date of ``ts``."""
    day = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")
    return drops.withColumn("drop_date", F.date_from_unix_date(day))


def drop_rules():
    """Validation rules of a drop in check order, as (reason, failed)."""
    source = normalise_label(F.col("source_type"))
    return [
        ("null_item", F.col("item").isNull()),
        ("bad_count", F.col("item_count") < 1),
        ("bad_source", ~source.isin(*preset.DROP_SOURCES) | source.isNull()),
        ("skewed_clock", F.col("ingest_ts") < F.col("ts")),
    ]


def validate_drops(drops: DataFrame) -> DataFrame:
    """Each drop with its source type normalised, ``valid`` and the first failed rule."""
    from varforge.operators.checks import first_failure
    reason = first_failure(drop_rules())
    return (drops.withColumn("reason", reason)
            .withColumn("source_type", normalise_label(F.col("source_type")))
            .withColumn("valid", F.col("reason").isNull())
            .select(*DROP_COLUMNS, "valid", "reason"))


def late_quarantine(drops: DataFrame) -> DataFrame:
    """Drops before the schedule start, or arriving after their day closed, with the reason."""
    rows = drops.withColumn("epoch", epoch_of(F.col("ts")))
    late = ~arrived_before_close(F.col("ingest_ts"), F.col("epoch"))
    reason = F.when(F.col("epoch").isNull(), F.lit("before_start")).when(late, F.lit("late"))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .withColumn("lag_seconds", whole_lag_seconds(F.col("ts"), F.col("ingest_ts")))
            .select(*DROP_COLUMNS, "epoch", "reason", "lag_seconds"))


def counted_drops(drops: DataFrame, *columns: str, arrivals: DataFrame | None = None) -> DataFrame:
    """The first arrival of each event that counts for its day: ``(event_time, epoch, *columns)``.

    A drop counts when it has an epoch and an item and arrived before its day
    closed. Copies of an event carry the same ``ts``, so they are compared within
    their day, and a day's events leave the state when the day closes.

    Arrivals drive the watermark: a day closes once the clock passes its end plus
    the close delay. An arrival moves the clock if it is at most
    :data:`CLOCK_MAX_LAG` later than its drop and not in the future, so a wrong
    time stamp cannot close days early; its drop counts all the same. Clock rows
    go through the aggregation as groups without a drop. Drops have a watermark of
    their own that runs ahead, because Spark follows the lowest one: a drop dated in
    the future waits for its day and moves nothing.

    When ``drops`` are derived from a stream at some cost, ``arrivals`` names that
    stream: the clock needs only its time stamps, so the derivation runs once.
    """
    arrivals = drops if arrivals is None else arrivals
    rows = drops.withColumn("epoch", epoch_of(F.col("ts")))
    on_time = rows.filter(F.col("epoch").isNotNull() & arrived_before_close(F.col("ingest_ts"), F.col("epoch")))
    day_start = F.timestamp_micros(epoch_end_micros(F.col("epoch")) - F.lit(preset.EPOCH_SECONDS * 1_000_000))
    data = on_time.select(day_start.alias("event_time"), "epoch", "event_id", "ingest_ts", F.struct(*columns).alias("drop"))
    clock = (arrivals.filter((F.col("ingest_ts") <= F.current_timestamp())
                          & (F.col("ingest_ts") <= F.col("ts") + F.expr(f"INTERVAL {CLOCK_MAX_LAG}")))
             .select(F.date_trunc("hour", F.col("ingest_ts")).alias("event_time"),
                     *[F.lit(None).cast(f.dataType).alias(f.name) for f in data.schema.fields[1:]]))
    marked = (data.unionByName(clock).withWatermark("event_time", "0 seconds")
              .unionByName(clock.withWatermark("event_time", WATERMARK_DELAY)))
    return (marked.groupBy("event_time", "epoch", "event_id").agg(F.min_by("drop", "ingest_ts").alias("drop"))
            .filter(F.col("drop.item").isNotNull()).select("event_time", "epoch", "drop.*"))


def daily_item_counts(drops: DataFrame) -> DataFrame:
    """Per closed day and item: events, units and distinct characters; append mode on a stream.

    The distinct count is a second aggregation over (day, item, character), so
    no group holds a set of characters. Days still open at the last arrival are held back.
    """
    per_char = (counted_drops(drops, "item", "item_count", "character_guid")
                .groupBy("event_time", "epoch", "item", "character_guid")
                .agg(F.count(F.lit(1)).alias("_drops"), F.sum("item_count").alias("_units")))
    per_item = per_char.groupBy("event_time", "epoch", "item").agg(
        F.sum("_drops").cast("long").alias("drops"), F.sum("_units").cast("long").alias("units"),
        F.count("character_guid").alias("characters"))
    return per_item.select("epoch", "item", "drops", "units", "characters")


def daily_variant_counts(remapped: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Per closed day, item and original item: events and units of remapped drops.

    ``arrivals`` are the drops before the remap, whose arrival closes the days.
    Days still open at the last arrival are held back.
    """
    out = (counted_drops(remapped, "item", "original_item", "item_count", arrivals=arrivals)
           .groupBy("event_time", "epoch", "item", "original_item")
           .agg(F.count(F.lit(1)).alias("drops"), F.sum("item_count").cast("long").alias("units")))
    return out.select("epoch", "item", "original_item", "drops", "units")


def first_arrival_state(drops: DataFrame) -> DataFrame:
    """Streaming aggregate per event: its earliest copy and the first and last batch it was seen in.

    Run in update mode, each micro-batch outputs the events that received rows
    in that batch. ``_first_batch == _last_batch`` marks events seen for the
    first time, whose ``_first`` is the copy with the smallest ``ingest_ts``
    among everything seen, because within the batch all copies are compared.
    The aggregate runs in the JVM with partial aggregation; its state keeps one
    row per event id.
    """
    cols = [c for c in DROP_COLUMNS if c not in ("event_id",)]
    payload = F.struct(*[F.col(c) for c in cols])
    stamped = drops.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy("event_id").agg(
        F.min_by(payload, F.col("ingest_ts")).alias("_first"),
        F.min("_batch_ts").alias("_first_batch"), F.max("_batch_ts").alias("_last_batch"))


def new_first_arrivals(updates: DataFrame) -> DataFrame:
    """From one batch of :func:`first_arrival_state` updates, the events seen for the first time."""
    fresh = updates.filter(F.col("_first_batch") == F.col("_last_batch"))
    return fresh.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in DROP_COLUMNS if c != "event_id"])


def run_dedup(drops: DataFrame, sink: str, checkpoint: str):
    """Emit each event once, on its first arrival, into ``sink``: one folder per micro-batch.

    A batch's rows are written to a fresh staging folder and then renamed into
    ``sink/batch_id=<n>`` in one step, so a downstream stream over
    :func:`first_arrivals_path` never sees a partial batch. A replayed batch
    whose folder is already published is skipped; its rows would be the same,
    because they depend only on the batch's offsets and the checkpointed state.
    An attempt that failed before its rename leaves its staging folder unused.
    """
    def write_batch(updates: DataFrame, batch_id: int) -> None:
        publish_batch(new_first_arrivals(updates), sink, batch_id)

    q = (first_arrival_state(drops).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def publish_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``sink/batch_id=<n>`` once: staged, then renamed in one step.

    A replayed batch whose folder is already published is skipped.
    """
    spark = df.sparkSession
    final = f"{sink}/batch_id={batch_id}"
    if exists(spark, final):
        return
    staging = f"{sink}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(staging)
    rename(spark, staging, final)


def run_split(df: DataFrame, sinks: dict, checkpoint: str):
    """Process everything available now, writing each micro-batch to several sinks by filter.

    ``sinks`` maps a sink folder to a boolean Column. The stream is read once;
    each sink gets its rows of every batch through :func:`publish_batch`, so a
    restart neither loses nor doubles rows in any sink.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for sink, cond in sinks.items():
            publish_batch(batch.filter(cond), sink, batch_id)

    q = (df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_files(sink: str) -> str:
    """Glob of the published batch files of a sink written by :func:`publish_batch`."""
    return f"{sink}/batch_id=*/*.parquet"


def first_arrivals_path(sink: str) -> str:
    """Glob of the published batch files of a :func:`run_dedup` sink."""
    return f"{sink}/batch_id=*/*.parquet"


def remap_drops(drops: DataFrame, loot: DataFrame, lineage: DataFrame, seed,
                passes: int = preset.REROLL_PASSES, broadcast_limit: int = 2_000_000,
                store: str | None = None) -> DataFrame:
    """Rewrite each drop's item to the variant the day's re-rolled loot table gives its source.

    Works on a stream or a batch with the same result. The draw of a drop is
    the re-roll's draw of its loot row (table, source entry, item, epoch), so
    no state is kept; the lineage and the loot keys are static join sides.

    The variant is looked up first. Only a drop that found one can change, so only
    loot keys of items with variants are kept to check its source. Each side is
    broadcast when a bounded count shows it is small. Otherwise the lineage is joined
    on the drawn value, which spreads popular items, and the loot keys with salt;
    drops without a variant take no part in that join.
    A stream passes a new folder as ``store``: both static sides are computed
    into it once, not in every micro-batch.
    """
    label = normalise_label(F.col("source_type"))
    table = F.when(label.isin(*preset.LOOT_TABLES), label)
    rows = drops.withColumn("epoch", epoch_of(F.col("ts"))).withColumn("_table", table)
    variants = lineage_lookup(lineage)
    if store:
        variants = materialize(variants, f"{store}/lineage")
    keys = loot.select(F.col("loot_table").alias("_table"), F.col("entry").alias("source_entry"), "item")
    keys = broadcast_or_salted_join(keys, variants.select("item").distinct(), "item", "left_semi",
                                    limit=broadcast_limit, salt_from=["_table", "source_entry"])
    keys = keys.distinct().withColumn("_has_row", F.lit(True))
    if store:
        keys = materialize(keys, f"{store}/loot_keys")
    key = [F.col("_table"), F.col("source_entry"), F.col("item"), F.col("epoch")]
    hit = keyed_uniform(seed, "reroll:hit", *key) < F.lit(hit_probability(passes))
    value = uniform_int(keyed_uniform(seed, "reroll:value", *key), preset.REROLL_VALUE_LO, preset.REROLL_VALUE_HI)
    usable = F.col("_table").isNotNull() & F.col("epoch").isNotNull()
    rows = rows.withColumn("_value", lookup_value(F.when(usable & hit, value), ["event_id", "ingest_ts"]))
    if bounded_rows(variants, broadcast_limit):
        variants = F.broadcast(variants)
    rows = rows.join(variants, ["item", "_value"], "left")
    source = ["_table", "source_entry", "item"]
    if bounded_rows(keys, broadcast_limit):
        rows = rows.join(F.broadcast(keys), source, "left")
    else:
        found = salted_join(rows.filter(F.col("_new").isNotNull()), keys, source, "left", salt_from=["event_id", "ingest_ts"])
        rows = found.unionByName(rows.filter(F.col("_new").isNull()), allowMissingColumns=True)
    return rows.select(*[c for c in DROP_COLUMNS if c != "item"],
                       F.coalesce(F.when(F.col("_has_row"), F.col("_new")), F.col("item")).alias("item"), "epoch",
                       F.col("item").alias("original_item")).select(*DROP_COLUMNS, "epoch", "original_item")


# Oracle SQL (DuckDB, tables registered as views under their names): the batch
# result each stream must end with, for the default seed.
_COLS = ", ".join(DROP_COLUMNS)

STREAM_DEDUP_DROPS_SQL = DEDUP_DROPS_SQL

STREAM_DROP_ARCHIVE_SQL = f"SELECT {_COLS}, CAST(timezone('UTC', ts) AS DATE) AS drop_date FROM loot_drops"

STREAM_DROP_VALIDATION_SQL = f"""
SELECT event_id, ts, ingest_ts, character_guid, map_id, src AS source_type, source_entry, item, item_count,
       reason IS NULL AS valid, reason FROM (
  SELECT *, lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g')) AS src,
    CASE WHEN item IS NULL THEN 'null_item'
         WHEN item_count < 1 THEN 'bad_count'
         WHEN lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g'))
              NOT IN ('creature', 'gameobject', 'reference', 'item') THEN 'bad_source'
         WHEN ingest_ts < ts THEN 'skewed_clock' END AS reason
  FROM loot_drops)
"""

STREAM_LATE_DROP_QUARANTINE_SQL = f"""
SELECT {_COLS}, epoch, CASE WHEN epoch IS NULL THEN 'before_start' ELSE 'late' END AS reason,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, {EPOCH_SQL} AS epoch FROM loot_drops)
WHERE epoch IS NULL OR epoch_us(ingest_ts) >= {CLOSE_US_SQL}
"""

STREAM_DAILY_DROP_COUNTS_SQL = f"""
SELECT epoch, item, count(*) AS drops, sum(item_count) AS units, count(DISTINCT character_guid) AS characters
FROM ({FIRST_WITH_EPOCH_SQL})
WHERE epoch IS NOT NULL AND item IS NOT NULL AND epoch_us(ingest_ts) < {CLOSE_US_SQL}
GROUP BY epoch, item
"""


def remap_drops_sql(seed, passes: int = preset.REROLL_PASSES) -> str:
    """SQL of :func:`remap_drops` over the whole drop table."""
    from varforge.functions.draws import keyed_uniform_sql
    from varforge.operators.remap import hit_probability as _p
    key = ("r.tbl", "r.source_entry", "r.item", "r.epoch")
    hit = keyed_uniform_sql(seed, "reroll:hit", *key)
    val = keyed_uniform_sql(seed, "reroll:value", *key)
    label = "lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g'))"
    keys = ("SELECT DISTINCT 'creature' AS tbl, entry, item FROM creature_loot_template UNION "
            "SELECT DISTINCT 'reference' AS tbl, entry, item FROM reference_loot_template")
    return f"""
SELECT event_id, ts, ingest_ts, character_guid, map_id, source_type, source_entry,
       COALESCE(k.new_entry, d.item) AS item, item_count, epoch, d.item AS original_item
FROM (SELECT r.*, CASE WHEN lk.tbl IS NOT NULL AND r.epoch IS NOT NULL AND {hit} < CAST({repr(_p(passes))} AS DOUBLE)
                       THEN CAST(floor({val} * 49) AS INTEGER) + 1 END AS v
      FROM (SELECT *, {EPOCH_SQL} AS epoch,
                   CASE WHEN {label} IN ('creature', 'reference') THEN {label} END AS tbl FROM loot_drops) r
      LEFT JOIN ({keys}) lk ON lk.tbl = r.tbl AND lk.entry = r.source_entry AND lk.item = r.item) d
LEFT JOIN ({LOOKUP_SQL}) k ON k.item = d.item AND k.value = d.v
"""


REMAP_DROP_STREAM_SQL = remap_drops_sql(preset.DEFAULT_SEED)

STREAM_VARIANT_DROP_COUNTS_SQL = f"""
SELECT epoch, item, original_item, count(*) AS drops, sum(item_count) AS units FROM (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn
                             FROM ({REMAP_DROP_STREAM_SQL})) WHERE rn = 1)
WHERE epoch IS NOT NULL AND item IS NOT NULL AND epoch_us(ingest_ts) < {CLOSE_US_SQL}
GROUP BY epoch, item, original_item
"""
