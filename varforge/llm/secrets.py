"""Credentials in texts, judged by who else holds them.

Patterns find candidates. A value that many owners or repositories hold is an example
that people copy; one that stays with its owner looks live. The corpus is counted per
value, with the owners made distinct before the counts, so an example that every
repository holds does not gather its rows in one task.
"""

from __future__ import annotations

import re
from functools import reduce
from hashlib import sha256
from operator import and_

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType)

from varforge.llm.texts import map_texts
from varforge.session import new_run_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
# Always reported. The value is the last group, or the whole match.
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
# Reported where they look live: formats of public services and protocols, with a string that each match holds.
FORMATS = {
    "githost": ("gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    "chat": ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}")),
    "webtoken": ("eyJ", re.compile(r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.ASCII)),
    "bearer": ("earer ", re.compile(r"[Bb]earer ([A-Za-z0-9+/_.=-]{16,})")),
    "url": ("://", re.compile(r"://[^\s:/@]+:([^\s:/@]{6,})@")),
    "key": ("PRIVATE KEY", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})")),
}
KINDS = ("assign", "access", "hex", *FORMATS)

CANDIDATE = StructType([StructField("start", IntegerType()), StructField("kind", IntegerType()),
                        StructField("end", IntegerType()), StructField("value", LongType())])
SCHEMA = StructType([*(StructField(n, LongType()) for n in ("n_assign", "n_access", "n_hex")),
                     StructField("base_sha256", StringType()), StructField("found", ArrayType(CANDIDATE))])


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of every candidate, in order; positions count characters."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    for kind, (part, pattern) in enumerate(FORMATS.values(), 3):
        if part in text:
            found += [(m.start(), kind, m.end(), m[m.lastindex or 0]) for m in pattern.finditer(text)]
    return sorted(found)


def _scan(texts: list[str]) -> dict:
    made = {name: [] for name in SCHEMA.names}
    for text in texts:
        found = find_candidates(text)
        base = [f for f in found if f[1] < 3]
        for kind, name in enumerate(("n_assign", "n_access", "n_hex")):
            made[name].append(sum(f[1] == kind for f in base))
        spans = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in base)
        made["base_sha256"].append(sha256(spans.encode()).hexdigest())
        made["found"].append([{"start": s, "kind": k, "end": e, "value": xxhash.xxh64_intdigest(v.encode()) - (1 << 63)}
                              for s, k, e, v in found])
    return made


def _judge(docs: DataFrame, owner: Column | str, repository: Column | str | None, max_owners: int, max_repositories: int,
           id_col: str, text_col: str, carry: tuple[Column, ...]) -> tuple[DataFrame, DataFrame]:
    """The scanned documents, and for those with candidates ``(row, spans, n_live, n_shared)``."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'secrets')}/scanned"
    limits = {"_owner": (owner, max_owners)} | ({} if repository is None else {"_repository": (repository, max_repositories)})
    holder = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, (c, _) in limits.items()]
    scanned = map_texts(docs, SCHEMA, lambda: _scan, id_col, text_col, (*holder, *carry))
    scanned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    scanned = spark.read.parquet(path)
    found = scanned.where(F.size("found") > 0).select("_row", *limits, F.inline("found"))
    few = [F.count_distinct(name) <= most for name, (_, most) in limits.items()]
    holders = found.groupBy("value").agg(reduce(and_, few).alias("live"))
    spans = (found.join(holders, "value")
             .groupBy("_row").agg(
                 F.array_sort(F.collect_list(F.when(F.col("live") | (F.col("kind") < 3), F.struct("start", "kind", "end")))).alias("spans"),
                 F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_shared")))
    return scanned, spans


def find_secrets(docs: DataFrame, owner: Column | str = "source", repository: Column | str | None = None,
                 max_owners: int = 2, max_repositories: int = 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_shared)``, one row per document.

    ``spans`` lists ``kind:start:end`` of the secrets in order, joined by commas: every
    assigned password or key, access key and long hexadecimal string, and those of
    :data:`FORMATS` whose value looks live. A value looks live if at most ``max_owners``
    owners hold it, in however many documents. Where the table names repositories, at most
    ``max_repositories`` of them may hold it, too. ``n_live`` and ``n_shared`` count both
    sorts. ``base_sha256`` is the hash of the list without :data:`FORMATS`. Null and empty
    texts hold none. A null owner or repository counts for no one.
    """
    scanned, spans = _judge(docs, owner, repository, max_owners, max_repositories, id_col, text_col, ())
    kinds = F.array(*map(F.lit, KINDS))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    return scanned.join(spans, "_row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(listed, F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_shared")))


def mask(text: str, spans: list, mark: str) -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    out, end = [], 0
    for span in spans:
        if span["start"] >= end:
            out += [text[end:span["start"]], mark]
        end = max(end, span["end"])
    return "".join([*out, text[end:]])


def mask_secrets(docs: DataFrame, owner: Column | str = "source", repository: Column | str | None = None,
                 max_owners: int = 2, max_repositories: int = 20, mark: str = "[secret]",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with the secrets that :func:`find_secrets` lists replaced by ``mark``."""
    scanned, spans = _judge(docs, owner, repository, max_owners, max_repositories, id_col, text_col,
                            (F.struct("*").alias("_document"),))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([mask(t, f, mark) for t, f in zip(texts, found)], dtype=object)

    clean = scanned.where(F.size("found") == 0).select("_document.*")
    held = scanned.where(F.size("found") > 0).join(spans, "_row")
    return clean.union(held.select(*(
        (masked(F.col("_document")[c], "spans") if c == text_col else F.col("_document")[c]).alias(c) for c in docs.columns)))
