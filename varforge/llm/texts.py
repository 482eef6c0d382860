"""Per-document work on Arrow batches inside Spark tasks.

Every operator of this package reads an id column and a text column under names
that the caller gives. It looks at no other column, so extra columns, whatever
their names, cannot clash with its own. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Bytes of text that a task turns into Python strings at a time. A longer text is taken alone.
SLICE_BYTES = 8 << 20

Work = Callable[[list[str]], dict]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch where its texts fill :data:`SLICE_BYTES`; give each part with its texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def narrow(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The id and text columns as ``doc_id`` and ``text``, then ``more``."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *more)


def map_texts(docs: DataFrame, schema: StructType, start: Callable[[], Work],
              id_col: str = "doc_id", text_col: str = "text", carry: tuple[Column, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, the columns ``carry``, and those of ``schema``, which ``start()`` computes.

    ``start`` runs once per task and returns a function from a list of texts to a
    dict of equally long columns.
    """
    source = narrow(docs, id_col, text_col, *carry)
    passed = [StructField(f.name, f.dataType) for f in source.schema if f.name != "text"]
    full = StructType([*passed, *schema.fields])
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part, texts in slices(batch, "text"):
                made = work(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name).cast(arrow.field(f.name).type) for f in passed),
                     *(pa.array(made[f.name], type=arrow.field(f.name).type) for f in schema)], schema=arrow)

    return source.mapInArrow(run, full)


def filter_texts(docs: DataFrame, start: Callable[[], Work], keep: str, text_col: str = "text") -> DataFrame:
    """The whole rows of ``docs`` for which the column ``keep`` of the work is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part, texts in slices(batch, text_col):
                yield part.filter(pa.array(work(texts)[keep], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
