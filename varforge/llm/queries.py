"""The operators with production parameters, each over the whole ``documents`` table of a folder.

The tokenizer files are read from ``tokenizer_dir``, by default the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge.llm import (exact_dedup, line_dedup, line_rules, packing, periodic_runs, pieces, quality, secrets, simhash,
                          token_counts, toxicity, warc, whitening)
from varforge.llm.labels import id_remainder
from varforge.session import new_run_dir

# Scores from here on predict label 1.
PREDICT = 0.3


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _with_folds(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document; a fifth of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), id_remainder("doc_id", 5) == 0
    model = quality.fit_quality(docs, _read(spark, folder, "labels"), use=~held_out)
    return _with_folds(quality.score_quality(docs, model), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document; a quarter of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), id_remainder("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, _read(spark, folder, "labels"), use=~held_out)
    return _with_folds(toxicity.score_toxicity(docs, model), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group per document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), shingle_words=3, radius=3)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and the verdict on content lines per document."""
    docs = _read(spark, folder, "documents")
    return line_rules.judge_documents(docs, line_rules.fit_lines(docs, _read(spark, folder, "labels")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document. A document's source is its owner."""
    return secrets.find_secrets(_read(spark, folder, "documents"), owner="source")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count per document, and whether it exceeds 512."""
    return token_counts.token_counts(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), limit=512)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of each document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), capacity=4096)


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of each document's pieces, and whether they decode to its text."""
    return pieces.encode_documents(_read(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir)).drop("ids")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped per document, and the hash of the text that stays."""
    cleaned = line_dedup.drop_repeated_lines(_read(spark, folder, "documents"), min_chars=40, min_docs=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document's text."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest, and hashes of all runs and of the text without repetitions."""
    found = periodic_runs.periodic_runs(docs, min_words=6, min_repeats=4)
    longest = periodic_runs.longest_run(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whitening.whiten(_read(spark, folder, "embeddings"), components=32)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the web pages, read the archives back, and give size, digest and kind of each page's record."""
    pages, path = _read(spark, folder, "pages"), f"{new_run_dir(spark, 'archives')}/warc"
    warc.write_archives(pages, path, min_revisit_bytes=0)
    kind = pages.schema["page_id"].dataType
    return warc.read_pages(spark, path).select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                               F.col("refers_to").cast(kind).alias("refers_to"))
