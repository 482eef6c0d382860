"""Whitening of embeddings: projection on the principal components, each scaled to variance 1.

Spark sums the covariance. Its matrix is as large as the vectors are long, whatever their number, so
the eigenvectors are found on the driver: in single precision first, then refined by the matrix
products of Ogita and Aishima's iteration, which doubles the number of right digits each time.
Eigenvectors of eigenvalues that lie too close together for it are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

# Rounds of refinement. Single precision needs three; each cluster of eigenvalues may need one more.
MAX_ROUNDS = 20


def to_grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole 64ths above an offset that keeps them positive. Far values take the nearest one that stays exact."""
    return np.clip(np.floor(vectors * 64), -2.0 ** 40, 2.0 ** 40).astype(np.int64) + 1_000_000


def read_vectors(column: pa.Array, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column as rows of doubles, and their places: those of ``dims`` finite entries."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    dims = dims or int(sizes.max(initial=0))
    right = np.flatnonzero(sizes == dims) if dims else np.empty(0, np.int64)
    values = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, max(dims, 1))
    usable = np.isfinite(values).all(axis=1)
    return values[usable], right[usable]


def sum_arrays(df: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray | None:
    """The sum of the equally shaped matrices that ``parts`` gives for the tasks of ``df``; None without any.

    The matrices are added up row by row, so no task takes more than one row of each.
    """
    schema = "row INT, sums ARRAY<DOUBLE>"
    arrow = pa.schema([("row", pa.int32()), ("sums", pa.list_(pa.float64()))])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(matrix)), pa.int32()), pa.array(list(matrix), arrow.field(1).type)], schema=arrow)

    def add(rows: pa.Table) -> pa.Table:
        each = rows.column("sums").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return pa.table([rows.column("row")[:1], pa.array([each.sum(axis=0)], arrow.field(1).type)], schema=arrow)

    rows = df.mapInArrow(emit, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r["sums"] for r in sorted(rows)]) if rows else None


def split_clusters(values: np.ndarray, near: float) -> list[np.ndarray]:
    """Places of neighbouring eigenvalues, sorted by value, that are less than ``near`` apart."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1)
    return [g for g in groups if len(g) > 1]


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix to double precision, from approximate vectors.

    Products are taken in extended precision. Eigenvalues closer than the error of the current vectors
    form a cluster: its vectors span the right space but are mixed, and the eigenvectors of the matrix
    restricted to that space, with the cluster's mean taken off first, unmix them.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, one = float(np.linalg.norm(matrix, 2)), np.eye(len(matrix), dtype=np.longdouble)
    for _ in range(MAX_ROUNDS):
        off, seen = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(seen) / (1 - np.diag(off))
        error = 2 * float(np.linalg.norm((seen - np.diag(values)).astype(float), 2) + size * np.linalg.norm(off.astype(float), 2))
        apart = values[None, :] - values[:, None]
        mixed = np.abs(apart) <= error
        step = np.where(mixed, off / 2, (seen + values * off) / np.where(mixed, 1, apart))
        x = x + x @ step
        if error <= 4 * np.finfo(float).eps * size:
            break
        for group in split_clusters(values.astype(float), error):
            own, mean = x[:, group], values[group].mean()
            inner = own.T @ (a @ own - mean * own)
            x[:, group] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
    for _ in range(2):  # the last step may have left vectors of near eigenvalues a little askew
        x = x + x @ (one - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``sums`` are exact; column ``i`` of ``components`` belongs to ``variances[i]``."""

    rows: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Distances from the mean. They are taken from whole numbers near the mean, so nothing cancels."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        return (grid - whole) - np.array([s % self.rows / self.rows for s in self.sums])

    def project(self, grid: np.ndarray, count: int | None = None) -> np.ndarray:
        """Whitened coordinates. Components without variance give NaN."""
        kept = self.variances[:count]
        none = kept <= len(self.sums) * np.finfo(float).eps * max(self.variances.max(initial=0), 0)
        return self.centred(grid) @ (self.components[:, :count] / np.where(none, np.nan, np.sqrt(np.where(none, 1, kept))))

    def deviation(self, grid: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of ``(rows * x - sum) ** 2``, exact; None where 64 bits can't hold it."""
        whole, rest = np.array([divmod(s, self.rows) for s in self.sums], np.int64).T
        near = grid - whole
        if float(self.rows + 1) * (np.abs(near).max(initial=0) + 1) * len(self.sums) ** 0.5 < 3e9:
            return ((self.rows * near - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.rows * int(v) - int(r)) ** 2 for v, r in zip(row, rest)) for row in near]
        return [v if v < 2 ** 63 else None for v in exact]


def vector_length(df: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the larger one among equals; 0 without vectors."""
    sizes = df.select(F.size(vector_col).alias("size")).where("size > 0").groupBy("size").count()
    most = sizes.agg(F.max(F.struct("count", "size"))["size"].alias("size")).first()
    return most["size"] or 0


def each_grid(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield to_grid(read_vectors(batch.column(0), dims)[0])


def fit_whitening(df: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Fit on all usable vectors of ``df``; None if there are none.

    The first pass sums the vectors, the second the products of their distances from the mean.
    """
    dims = vector_length(df, vector_col)
    if not dims:
        return None
    vectors = df.select(vector_col)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for grid in each_grid(batches, dims):  # in two halves, which doubles add exactly
            rows, high, low = rows + len(grid), high + (grid >> 20).sum(axis=0), low + (grid & 0xFFFFF).sum(axis=0)
        yield np.stack([np.full(dims, rows), high, low]).astype(float)

    counted = sum_arrays(vectors, add_up)
    if counted is None or not counted[0, 0]:
        return None
    rows, sums = int(counted[0, 0]), tuple((int(h) << 20) + int(w) for h, w in counted[1:].T)
    mean = Whitening(rows, sums, np.empty(0), np.empty((dims, 0)), 0.0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        products = (c.T @ c for c in map(mean.centred, each_grid(batches, dims)))
        yield reduce(np.add, products, np.zeros((dims, dims)))

    covariance = sum_arrays(vectors, multiply) / rows
    covariance = (covariance + covariance.T) / 2
    scale = float(np.abs(covariance).max()) or 1.0
    start = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    variances, components = refine_eigenvectors(covariance / scale, start)
    return Whitening(rows, sums, variances * scale, components, float(np.trace(covariance)))


def identity_error(df: DataFrame, model: Whitening, count: int, vector_col: str = "embedding") -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity; None without any variance."""
    dims = len(model.sums)
    use = np.flatnonzero(np.isfinite(model.project(np.zeros((1, dims), np.int64), count)[0]))
    if not len(use):
        return None

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        total = np.zeros((len(use) + 1, len(use)))  # products, then sums
        for grid in each_grid(batches, dims):
            white = model.project(grid, count)[:, use]
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield total

    found = sum_arrays(df.select(vector_col), multiply) / model.rows
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(use))).max())


def whiten(df: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    Entries are first set on a grid of 64ths, so that sums are exact. ``component`` counts from 1, by
    falling variance, up to ``components`` or the vectors' length; ``explained`` is its share of all
    variance and ``whitened`` the vector's coordinate on it. ``n`` is the number of vectors used,
    ``deviation`` a vector's squared distance from the mean, times ``n`` squared, and null beyond 64
    bits. ``identity_error`` tells how far the result is from white.

    Vectors that are null, hold a null or a value that is not finite, or are not as long as most
    others are left out. Repeated rows count as often as they occur. Components without variance, as
    with a single vector, have a null ``whitened``. Other columns are ignored. No usable vector gives no rows.
    """
    source = df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = StructType([source.schema["vec_id"], StructField("component", IntegerType()), StructField("n", LongType()),
                         StructField("deviation", LongType()), *(StructField(c, DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    model = fit_whitening(source, "vector")
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    count, error, arrow = min(components, len(model.sums)), identity_error(source, model, components, "vector"), to_arrow_schema(schema)
    shares = model.variances[:count] / model.total if model.total else np.full(count, np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, places = read_vectors(batch.column("vector"), len(model.sums))
            grid = to_grid(vectors)
            white = model.project(grid, count).ravel()
            each = np.repeat(np.arange(len(grid)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(places[each])).cast(arrow.field(0).type),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(len(each), model.rows)),
                pa.array(model.deviation(grid), pa.int64()).take(pa.array(each)),
                pa.array(white, from_pandas=True), pa.array(np.tile(shares, len(grid)), from_pandas=True),
                pa.array([error] * len(each), pa.float64())], schema=arrow)

    return source.mapInArrow(run, schema)
