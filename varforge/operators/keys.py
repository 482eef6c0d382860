"""Dense keys, fan-out and lineage of variants.

New keys follow the catalog: ``new_entry = M + 1 + value * N + rank`` where M
is the largest candidate key, N the number of eligible rows and ``rank`` the
1-based rank of the original's key among them. This equals a row number over
``(value, entry)`` added to ``M + 1`` without ranking the 50-fold expansion:
only the N base rows are ranked, and they are ranked without a single-partition
window. The base rows are range-partitioned by key; each range is numbered on
its own and shifted by the row count of all lower ranges. Every range is a
contiguous key interval, so the result is the global rank whatever the range
bounds are, and it does not depend on partitioning. The ranges also set the
partitioning of the expanded variants: ``buckets`` partitions, each holding
50 times its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varforge import preset
from varforge.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, key: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add the 1-based rank of unique ``key`` over all rows, computed range by range.

    Rows are range-partitioned by ``key`` into ``buckets`` partitions (default:
    the shuffle partition count) and sorted within each. The id from
    ``monotonically_increasing_id`` then holds the range number in its upper
    bits and the row's position within the range in its lower 33 bits; both
    are deterministic because the keys are unique and sorted. The numbered
    rows are checkpointed to the shared checkpoint folder: range bounds come
    from a sample, and the range sizes must describe the same ranges the rows
    were numbered in, which two separate exchanges would not guarantee. The
    checkpoint also cuts the lineage for retried tasks. The only global step
    is a running sum over one row per range. The range partitioning has an
    explicit partition count, so adaptive execution keeps it, and later
    fan-outs inherit ``buckets`` partitions of even size.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
    ident = F.monotonically_increasing_id()
    numbered = (ranged.withColumn("_id", ident)
                .withColumn("_range", F.shiftright(F.col("_id"), 33))
                .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_range"), 33) + F.lit(1)))
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_offset", "_local", "_id"))


def fan_out(df: DataFrame, n: int = preset.VARIANTS, value_col: str = "value") -> DataFrame:
    """Repeat every row ``n`` times with ``value`` 0..n-1; a narrow explode, no shuffle."""
    return df.withColumn(value_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def max_key(df: DataFrame, key: str = "entry") -> DataFrame:
    """One row: the largest ``key`` (NULL for no rows), for use as a broadcast scalar."""
    return df.agg(F.max(key).alias("max_key"))


def key_stats(candidate_rows: DataFrame, eligible: DataFrame, key: str = "entry") -> DataFrame:
    """One row: ``max_key`` over candidates and ``base_count`` of eligible rows."""
    m = max_key(candidate_rows, key)
    c = eligible.agg(F.count(F.lit(1)).alias("base_count"))
    return m.crossJoin(c)


def variant_partitions(base_rows: int, n: int, default: int, rows_per_partition: int = 1_000_000) -> int:
    """Ranges for ranking ``base_rows`` rows that each fan out to ``n`` variants.

    Enough ranges that a range's variants stay near ``rows_per_partition``
    rows, at least the shuffle default, and never more ranges than base rows.
    """
    needed = -(-base_rows * n // rows_per_partition)
    return max(1, needed, min(default, base_rows))


def variant_key() -> Column:
    """New key of variant number ``value``, from the columns ``max_key``, ``base_count`` and ``_rank``."""
    return (F.col("max_key") + F.lit(1) + F.col("value").cast("long") * F.col("base_count") + F.col("_rank")).cast("long")


def assign_variant_keys(eligible: DataFrame, candidate_rows: DataFrame, n: int = preset.VARIANTS,
                        key: str = "entry", new_key: str = "new_entry",
                        buckets: int | None = None, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Fan eligible rows out to ``n`` variants and give each a dense new key.

    ``stats`` is a single aggregated row, so its broadcast has a fixed size.
    Unless ``buckets`` is given, the eligible rows are counted first and the
    ranking ranges are sized by :func:`variant_partitions`, because each range
    becomes one partition of the expanded variants.
    """
    stats = key_stats(candidate_rows, eligible, key)
    if buckets is None:
        default = int(eligible.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = variant_partitions(eligible.count(), n, default, rows_per_partition)
    ranked = global_rank(eligible, key, "_rank", buckets)
    expanded = fan_out(ranked.crossJoin(F.broadcast(stats)), n)
    return (expanded
            .withColumn(new_key, variant_key())
            .drop("_rank", "max_key", "base_count"))


def lineage_of(variants: DataFrame, key: str = "entry", new_key: str = "new_entry") -> DataFrame:
    """The lineage (value, new_entry, entry) of keyed variants."""
    return variants.select(F.col("value").cast("int").alias("value"),
                           F.col(new_key).cast("long").alias("new_entry"),
                           F.col(key).cast("long").alias("entry"))


def rekey(variants: DataFrame, key: str = "entry", new_key: str = "new_entry", drop=("value",)) -> DataFrame:
    """Catalog shape: drop the helper columns and the old key, and rename the new key to the old name."""
    out = variants.drop(*drop).drop(key).withColumnRenamed(new_key, key)
    return out
