"""Versioned tables on a shared file system.

Parquet folders cannot be updated in place, and a table that is truncated and
refilled is briefly empty to its readers. A :class:`VersionedTable` therefore
writes every new state of a table to a new folder and only then publishes it
by creating a small pointer file with an atomic rename. Readers follow the
newest pointer and always see a complete version. Nothing in this module
deletes or replaces existing files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varforge.functions.numeric import store_lenient


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a plain file rather than a folder."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all; ``path`` must not exist.

    The text goes to a hidden temporary file beside ``path``, which is then
    renamed to ``path``. Nothing is deleted or replaced.
    """
    fs, jpath, jvm = _fs(spark, path)
    parent = jpath.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise IOError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (none when it does not exist), hidden ones excluded."""
    fs, jpath, _ = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath)
                  if not str(st.getPath().getName()).startswith("."))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder to ``dst`` in one file-system rename; ``dst`` must not exist."""
    fs, jsrc, jvm = _fs(spark, src)
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise IOError(f"could not move {src} to {dst}")


class VersionedTable:
    """A table whose states are immutable folders, published through append-only pointers.

    Every write goes to a new folder ``v=<version>-<attempt>`` and is then
    published by creating a new pointer file under ``_pointers`` (an atomic
    rename to a fresh name). Readers take the newest pointer. Nothing is ever
    deleted or overwritten, so a failed attempt leaves an unpublished folder
    behind and readers keep seeing the previous complete state.
    """

    POINTERS = "_pointers"

    def __init__(self, base: str):
        self.base = base.rstrip("/")

    def _pointer(self, spark: SparkSession, name: str) -> tuple[str, str]:
        version, _, folder = (read_text(spark, f"{self.base}/{self.POINTERS}/{name}") or "").strip().partition("\t")
        return version, folder

    def _newest(self, spark: SparkSession):
        """Version and folder of each pointer, the newest first, read one by one as they are asked for."""
        for name in reversed(list_names(spark, f"{self.base}/{self.POINTERS}")):
            yield self._pointer(spark, name)

    def current_version(self, spark: SparkSession) -> str | None:
        return next(self._newest(spark), (None, None))[0]

    def write(self, df: DataFrame, version: str, partition_by=None) -> str:
        """Write ``df`` as ``version`` and make it the current state; returns its folder."""
        spark = df.sparkSession
        folder = f"v={version}-{uuid.uuid4().hex[:8]}"
        path = f"{self.base}/{folder}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        create_text_atomic(spark, f"{self.base}/{self.POINTERS}/{stamp}", f"{version}\t{folder}")
        return path

    def read(self, spark: SparkSession) -> DataFrame:
        """The current state; an error when no version was published yet."""
        for _, folder in self._newest(spark):
            return spark.read.parquet(f"{self.base}/{folder}")
        raise FileNotFoundError(f"no published version under {self.base}")

    def read_version(self, spark: SparkSession, version: str) -> DataFrame:
        """The newest published state named ``version``."""
        for name, folder in self._newest(spark):
            if name == version:
                return spark.read.parquet(f"{self.base}/{folder}")
        raise FileNotFoundError(f"version {version} was never published under {self.base}")


def materialize(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Store a query result at a new ``path`` and return it read back.

    Reading the stored copy cuts the lineage, so later stages and retried tasks
    do not recompute the query. An existing ``path`` is an error, never replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Take a one-time backup; fails when a backup already exists at ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def restore(snapshot_df: DataFrame, table: VersionedTable, version: str) -> DataFrame:
    """Replace a table's content by its backup, published as a new version."""
    table.write(snapshot_df, version)
    return table.read(snapshot_df.sparkSession)


def insert_lenient(df: DataFrame, schema) -> DataFrame:
    """Fit rows to ``schema`` as a lenient insert does: a number out of range takes the nearest bound.

    Columns are aligned by name and stored by :func:`varforge.functions.numeric.store_lenient`. NULL stays NULL.
    """
    return df.select(*[store_lenient(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema])
