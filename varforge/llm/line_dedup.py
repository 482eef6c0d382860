"""Removal of lines that many documents repeat, with DataFrame functions only.

Long enough lines are exploded with their positions and hashed. Documents are
counted per hash; a line found in too many of them stays only in the document with
the largest id. The positions to drop are gathered per document, and the text is put
together again from the others. Only hashes, ids and positions are grouped and
joined by line, so a line that every document repeats never brings texts together.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varforge.llm.texts import narrow
from varforge.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Stands for a null id: the lowest 64-bit integer.
NO_ID = -(1 << 63)


def fold(line: Column) -> Column:
    """The line with ASCII capitals in lower case. For pure ASCII, lower() does that in half the time."""
    return (F.when(F.octet_length(line) == F.char_length(line), F.lower(line))
            .otherwise(F.translate(line, ascii_uppercase, ascii_lowercase)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``, one row per document, without widely repeated lines.

    A line's key is the line without outer white space, with ASCII capitals in lower case. Keys of at least ``min_chars`` characters found in
    at least ``min_docs`` documents lose all their lines, except in the document with
    the largest id that holds them. Other lines stay in their order. A null or empty
    text is one empty line; a text that loses all its lines becomes empty. Rows that
    share an id count as one document. Ids are integers; a null id counts as the lowest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = narrow(docs, id_col, text_col)
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("text"))  # tells rows with the same id apart
    lines = (docs.select("owner", "mark", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
             .select("owner", "mark", "pos", fold(F.col("line")).alias("key"))
             .select("owner", "mark", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
             .checkpoint())
    common = (lines.groupBy("h1", "h2", "owner").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("owner").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"))
    dropped = (lines.join(common, ["h1", "h2"]).where("owner != keeper")
               .groupBy("owner", "mark").agg(F.collect_set("pos").alias("dropped")))
    # The texts cross the join as lines, so that they are split once and not for each line that stays.
    parts = docs.select("doc_id", "owner", "mark", F.split("text", "\n").alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return parts.join(dropped, ["owner", "mark"], "left").select(
        "doc_id",
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines"))
                     .otherwise(F.transform(stay, lambda i: F.get("lines", i))), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
