"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set. Fingerprints that differ in few bits are linked, and
linked documents form a group.

All different fingerprints are compared, not only those that share a band. They
are packed into tiles by their number of set bits. Two fingerprints whose numbers
of set bits differ by more than the radius cannot be linked, so such pairs of
tiles are skipped. The remaining pairs are spread over the cluster, and each is
compared with exclusive-or and bit counts. A pair of tiles returns a forest that
joins the same fingerprints as all its links do: the output stays below the number
of its fingerprints, however large a group of near copies is.

The comparisons grow with the square of the number of different fingerprints
(about a quarter of all pairs are compared); texts and shuffles grow in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from varforge.llm.components import component_roots
from varforge.llm.texts import map_texts
from varforge.session import ensure_checkpoint_dir, new_run_dir

SEED = 42
# Fingerprints in a tile: 256 KB, compared with another tile in about a second.
TILE_ROWS = 32_768
# Shingle hashes whose bits are counted at a time, and fingerprint pairs compared at a time.
HASH_BLOCK = 65_536
CELL_BLOCK = 1 << 22


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number. A text without words has fingerprint 0; one with fewer
    words than a shingle is hashed whole."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASH_BLOCK):
        ones += np.unpackbits(hashes[i:i + HASH_BLOCK], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[Column, ...] = ()) -> DataFrame:
    """``(doc_id, *carry, fp)``: the fingerprint of every whole text."""

    def start():
        return lambda texts: {"fp": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs, StructType([StructField("fp", LongType())]), start, id_col, text_col, carry)


def link_forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``radius`` bits do.

    Pairs are taken between ``left`` and ``right``, or within ``left`` if ``right``
    is None. Both sides are ordered by the set bits of their upper half, so that a
    run of equal counts meets only one stretch of the other side.
    """
    left = left[np.argsort(np.bitwise_count(left >> np.uint64(32)), kind="stable")]
    within = right is None
    right = left if within else right[np.argsort(np.bitwise_count(right >> np.uint64(32)), kind="stable")]
    upper, other = (np.bitwise_count(x >> np.uint64(32)).astype(np.int64) for x in (left, right))
    shift = 0 if within else len(left)
    nodes = left if within else np.concatenate([left, right])
    group = np.arange(len(nodes))
    pairs: list[tuple[int, int]] = []

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for count in np.unique(upper):
        a0, a1 = np.searchsorted(upper, [count, count + 1])
        b0, b1 = np.searchsorted(other, [count - radius, count + radius + 1])
        if b0 == b1:
            continue
        step = max(1, CELL_BLOCK // (b1 - b0))
        for i in range(a0, a1, step):
            rows = slice(i, min(i + step, a1))
            close = np.bitwise_count(left[rows, None] ^ right[None, b0:b1]) <= radius
            while close.any():
                close &= group[rows, None] != group[None, shift + b0:shift + b1]
                found = np.flatnonzero(close.any(axis=1))
                for r, c in zip((found + i).tolist(), (close[found].argmax(axis=1) + shift + b0).tolist()):
                    x, y = top(r), top(c)
                    if x != y:
                        group[max(x, y)] = min(x, y)
                        pairs.append((r, c))
                while (group[group] != group).any():
                    group = group[group]
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return nodes[ends[:, 0]], nodes[ends[:, 1]]


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Forest links ``(u, v)`` between the different fingerprints of ``prints (fp)``."""
    prints = prints.withColumn("bits", F.bit_count("fp").cast("int"))
    held = {r["bits"]: r["n"] for r in prints.groupBy("bits").agg(F.count("*").alias("n")).collect()}  # 65 rows at most
    chunks = F.array(*(F.lit(-(-held.get(b, 0) // TILE_ROWS)) for b in range(65)))
    tile = F.struct("bits", F.pmod(F.xxhash64("fp"), F.get(chunks, F.col("bits"))).cast("int").alias("chunk"))
    tiles = prints.groupBy(tile.alias("tile")).agg(F.collect_list("fp").alias("fps"))
    near = F.sequence(F.greatest(F.lit(0), F.col("tile.bits") - radius), F.least(F.lit(64), F.col("tile.bits") + radius))
    others = F.flatten(F.transform(near, lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), F.get(chunks, b)), lambda c: c < F.get(chunks, b)),
        lambda c: F.struct(b.alias("bits"), c.cast("int").alias("chunk")))))
    sent = tiles.withColumn("other", F.explode(others))
    meetings = (sent.groupBy(F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
                .agg(F.collect_list("fps").alias("sides")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides = [np.asarray(s.values.to_numpy(zero_copy_only=False)).view(np.uint64)
                         for s in batch.column("sides")[k].values]
                same = batch.column("a")[k] == batch.column("b")[k]
                if same or len(sides) == 2:
                    u, v = link_forest(sides[0], None if same else sides[1], radius)
                    yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return meetings.mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest id
    that links of at most ``radius`` differing bits reach, the document's own
    included. Null and empty texts have fingerprint zero and are linked like others.
    A repeated id gives one row for each of its rows. A null id is never a component's
    id unless no member has another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    return marked.join(_groups(marked, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _groups(marked: DataFrame, radius: int, key: str = "doc_id") -> DataFrame:
    """``(fp, component_id)`` for each fingerprint of ``marked``: the smallest ``key`` in its component."""
    prints = marked.groupBy("fp").agg(F.min(key).alias("first"))
    roots = component_roots(_links(prints.select("fp"), radius))
    rooted = (prints.join(roots, prints.fp == roots.node, "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` for each component of :func:`near_duplicates`: a row with the ``component_id`` as its id.

    Rows are told apart by a stored number, not by their ids. A row thus stays or goes by
    its own text, also where its id is null or repeated.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'simhash')}/marked"
    marked = fingerprints(docs, shingle_words, id_col, text_col, (F.struct("*").alias("_document"),))
    marked.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    marked = spark.read.parquet(path)
    # Null ids come last.
    keyed = marked.select("fp", "row", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row").alias("key"))
    copies = keyed.join(_groups(keyed, radius, "key"), "fp").where("row != component_id.row").select("row")
    return marked.join(copies, "row", "left_anti").select("_document.*")
