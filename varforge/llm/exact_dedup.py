"""Exact duplicates by an extendible-hash index in the shared folder.

1. Every task collapses the equal texts of a slice of its input to one *entry* and
   writes the entries, with their texts, to the index: Parquet files in the folder
   that all executors share. A text that a third of all rows repeat is thus stored
   once per slice, and no later step sees its rows together.
2. A directory maps the leading bits of a text's hash to a bucket. It starts with
   one bucket. A bucket with too many bytes is split by its next bit, and the
   directory doubles when no bit is left for that.
3. Owner tasks read the buckets, each a range of hashes, in hash order. Entries with
   equal hashes are chained, and a text joins a link of the chain only if its bytes
   are the same.

Only the sizes of at most 2**16 hash ranges reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType)

from varforge.llm.texts import slices
from varforge.session import new_run_dir

# Leading hash bits that a directory can use.
MAX_DEPTH = 16
BUCKET_BYTES = 16 << 20


def build_directory(sizes: np.ndarray, bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """The bucket of every hash prefix, for the bytes ``sizes`` under each of the ``2**k`` longest prefixes.

    The result has ``2**depth`` items, as few as its deepest bucket needs. A bucket
    that is still too large at the last bit stays whole; owner tasks read it as a
    stream, so it costs time, not memory.
    """
    depth_limit = len(sizes).bit_length() - 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    directory, depths, todo = np.zeros(1, np.int32), [0], [0]
    while todo:
        bucket = todo.pop()
        slots = np.flatnonzero(directory == bucket)
        width = len(sizes) // len(directory)
        held = ends[(slots[-1] + 1) * width] - ends[slots[0] * width]
        if held <= bucket_bytes or depths[bucket] == depth_limit:
            continue
        if len(slots) == 1:
            directory = np.repeat(directory, 2)
            slots = np.array([2 * slots[0], 2 * slots[0] + 1])
        depths[bucket] += 1
        depths.append(depths[bucket])
        directory[slots[len(slots) // 2:]] = len(depths) - 1
        todo += [bucket, len(depths) - 1]
    return directory


def _rank(doc_id):
    return doc_id is not None, doc_id


def _write_index(docs: DataFrame, id_col: str, text_col: str) -> str:
    """Write one row per document: its entry, and for the entry's best document also the hash and the row."""
    source = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                         F.col(text_col).cast("string").alias("text"))
    schema = StructType([
        StructField("entry", LongType()), StructField("doc_id", source.schema["doc_id"].dataType),
        StructField("best", BooleanType()), StructField("copies", LongType()), StructField("hash", LongType()),
        StructField("text_sha256", StringType()), StructField("row", source.schema["row"].dataType)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                members: dict[str, list[int]] = {}
                for i, text in enumerate(texts):
                    members.setdefault(text, []).append(i)
                made = {name: [None] * len(texts) for name in ("entry", "copies", "hash", "text_sha256", "take")}
                best = [False] * len(texts)
                for text, rows in members.items():
                    raw, entry = text.encode(), next(numbers)
                    digest = sha256(raw).hexdigest()
                    for i in rows:
                        made["entry"][i], made["text_sha256"][i] = entry, digest
                    top = max(rows, key=lambda i: _rank(ids[i]))
                    best[top], made["copies"][top], made["take"][top] = True, len(rows), top
                    made["hash"][top] = xxhash.xxh64_intdigest(raw) - (1 << 63)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made["entry"], pa.int64()), part.column("doc_id").cast(arrow.field("doc_id").type),
                     pa.array(best), pa.array(made["copies"], pa.int64()), pa.array(made["hash"], pa.int64()),
                     pa.array(made["text_sha256"], pa.string()),
                     part.column("row").take(pa.array(made["take"], pa.int64())).cast(arrow.field("row").type)],
                    schema=arrow)

    path = f"{new_run_dir(docs.sparkSession, 'exact_dedup')}/index"
    source.mapInArrow(run, schema).write.parquet(path)
    return path


def _own(entries: DataFrame) -> DataFrame:
    """Resolve entries that arrive in hash order: ``(entry, keep_id, group_size, wins)``."""
    id_type = entries.schema["doc_id"].dataType
    schema = StructType([StructField("entry", LongType()), StructField("keep_id", id_type),
                         StructField("group_size", LongType()), StructField("wins", BooleanType())])
    arrow = to_arrow_schema(schema)

    def settle(chain: list[tuple[str, list]]) -> Iterator[tuple]:
        for _, same in chain:
            keep = max(same, key=lambda e: (_rank(e[1]), -e[0]))
            size = sum(e[2] for e in same)
            for entry, _, _ in same:
                yield entry, keep[1], size, entry == keep[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, chain = None, []
        for batch in batches:
            out = []
            for key, text, *entry in zip(*(batch.column(c).to_pylist() for c in ("hash", "text", "entry", "doc_id", "copies"))):
                if key != last:
                    out += settle(chain)
                    last, chain = key, []
                for link, same in chain:
                    if link == text:
                        same.append(entry)
                        break
                else:
                    chain.append((text, [entry]))
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in out], schema=arrow)
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in settle(chain)], schema=arrow)

    return entries.mapInArrow(run, schema)


def _resolve(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    index = spark.read.parquet(_write_index(docs, id_col, text_col))
    text = F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit(""))
    entries = index.where("best").select("hash", text.alias("text"), "entry", "doc_id", "copies")
    prefix = F.shiftright("hash", 64 - MAX_DEPTH) + (1 << (MAX_DEPTH - 1))
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in entries.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text") + 64).alias("n")).collect():
        sizes[row["prefix"]] = row["n"]
    directory = build_directory(sizes, bucket_bytes)
    by_prefix = F.broadcast(spark.createDataFrame(
        [(i, int(b)) for i, b in enumerate(directory)],
        StructType([StructField("slot", IntegerType()), StructField("bucket", IntegerType())])))
    slot = F.floor(prefix / (len(sizes) // len(directory))).cast("int")
    owned = (entries.withColumn("slot", slot).join(by_prefix, "slot")
             .repartitionById(int(directory.max()) + 1, "bucket").sortWithinPartitions("hash"))
    return index, _own(owned.select(*entries.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per document.

    Texts are equal when all their bytes are; null counts as empty. The row with the
    largest id stays. Where rows repeat an id and a text, exactly one of them stays. A
    null id ranks below all others.
    """
    index, resolved = _resolve(docs.select(id_col, text_col), id_col, text_col, bucket_bytes)
    return index.select("doc_id", "entry", "best", "text_sha256").join(resolved, "entry").select(
        "doc_id", "keep_id", "group_size", (F.col("best") & F.col("wins")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The whole rows of ``docs`` that :func:`exact_duplicates` keeps."""
    index, resolved = _resolve(docs, id_col, text_col, bucket_bytes)
    return index.where("best").select("entry", "row").join(resolved.where("wins").select("entry"), "entry").select("row.*")
