"""Bounded, repeatable samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: splits documents into folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")),
                  F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, use: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents for each of the labels 0 and 1.

    The documents with the lowest id hashes are taken, so a rerun takes the same ones.
    ``use`` restricts the labels' rows, for instance to training folds. Rows with a null
    id or label are left out; of repeated ids one label row and one text count.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").where(F.lit(True) if use is None else use)
    order = F.xxhash64("doc_id")
    chosen = labels.where("label = 0").orderBy(order, "doc_id").limit(rows).union(
        labels.where("label = 1").orderBy(order, "doc_id").limit(rows)).dropDuplicates(["doc_id"])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def label_share(labels: DataFrame, label: str, use: Column | None = None) -> float:
    """Share of label 1 among the labelled rows, kept between 0.05 and 0.95; a half without labels."""
    known = labels.where(F.lit(True) if use is None else use).where(F.col(label).isin(0, 1))
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if share is None else min(0.95, max(0.05, share))
