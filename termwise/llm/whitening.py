"""Whitening of embeddings on exact principal components.

Entries are rounded down to whole steps of 1/256, so sums, the scatter matrix and its characteristic polynomial are exact
integers, whatever the order in which tasks finish. Copies of a vector count once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.characteristic import Components, principal_components
from termwise.llm.exact_sums import from_digits, packed, sum_arrays, to_digits
from termwise.session import work_path

STEPS = 256
#: Digits that hold any sum of products of two 64-bit integers.
PRODUCT_DIGITS = 5


def whole_steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a batch are usable, and floor(256 * entry) of those as 64-bit integers, one row each.

    Vectors that are null or hold a null or non-finite entry are not usable. Shorter vectors are filled up with zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null entry becomes NaN
    row = np.repeat(np.arange(len(column)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(entries)], minlength=len(column)) == 0)
    grid = np.zeros((len(column), int(lengths.max(initial=0))), dtype=np.int64)
    steps = np.floor(np.where(np.isfinite(entries), entries, 0.0) * STEPS)
    limits = np.iinfo(np.int64)
    whole = np.clip(steps, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    whole[steps >= 2.0**63] = limits.max
    grid[row, np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = whole
    return usable, grid[usable]


def _as_points(grid: np.ndarray) -> pa.RecordBatch:
    """Rows as bytes without closing zeros, in two bytes an entry where they suffice; equal rows give equal bytes."""
    sizes = ((grid != 0) * np.arange(1, grid.shape[1] + 1)).max(axis=1, initial=0)
    narrow = (np.abs(np.clip(grid, -(1 << 15), 1 << 15)) < (1 << 15)).all(axis=1)
    short = grid.astype("<i2")
    rows = [(b"2" + short[i, :n].tobytes()) if narrow[i] else (b"8" + grid[i, :n].tobytes()) for i, n in enumerate(sizes.tolist())]
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(sizes, pa.int32())], ["point", "size"])


def _from_points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    grid = np.zeros((batch.num_rows, size), dtype=np.int64)
    for i, point in enumerate(batch.column(0).to_pylist()):
        entries = np.frombuffer(point, dtype=f"<i{point[:1].decode()}", offset=1)
        grid[i, : len(entries)] = entries
    return grid


def distinct_points(embeddings: DataFrame, vector_col: str) -> DataFrame:
    """Each different usable vector once, packed."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _as_points(whole_steps(batch.column(0))[1])

    return embeddings.select(vector_col).mapInArrow(points, "point binary, size int").distinct()


def _products(grid: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns, as Python integers."""
    largest = max(abs(int(grid.min(initial=0))), abs(int(grid.max(initial=0))))
    if largest * largest * len(grid) < 1 << 53:
        values = grid.astype(np.float64)
        return (values.T @ values).astype(np.int64).astype(object)
    values = grid.astype(object)
    return values.T @ values


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: number of points, their sums, the components and the scatter's trace."""

    n: int
    sums: np.ndarray
    components: Components
    trace: int

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly; as Python integers where 64 bits could overflow."""
        if grid.shape[1] < len(self.sums):
            grid = np.pad(grid, ((0, 0), (0, len(self.sums) - grid.shape[1])))
        grid = grid[:, : len(self.sums)]
        reach = max(abs(int(grid.min(initial=0))), abs(int(grid.max(initial=0)))) * self.n + int(np.abs(self.sums).max(initial=0))
        if reach * reach * max(len(self.sums), 1) < 1 << 63:
            return grid * self.n - self.sums.astype(np.int64)
        return grid.astype(object) * self.n - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates on the components, each divided by its standard deviation."""
        return centred.astype(np.float64) @ self.components.vectors.T / np.sqrt(self.components.values)


def fit_whitening(points: DataFrame, count: int) -> Whitening:
    """Fit on a table of ``distinct_points``, which is read twice."""
    size = points.agg(F.max("size")).first()[0] or 0
    upper = np.triu_indices(size)
    cells = 1 + size + len(upper[0])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=object)
        for batch in batches:
            grid = _from_points(batch, size)
            column_sums = grid.sum(axis=0, dtype=object) if len(grid) else np.zeros(size, dtype=object)
            total += np.concatenate(([len(grid)], column_sums, _products(grid)[upper])).astype(object)
        yield packed(to_digits(total, PRODUCT_DIGITS).ravel())

    total = from_digits(sum_arrays(points.mapInArrow(moments, "total binary"), cells * PRODUCT_DIGITS).reshape(PRODUCT_DIGITS, cells))
    n, sums = int(total[0]), total[1 : 1 + size]
    products = np.zeros((size, size), dtype=object)
    products[upper] = products.T[upper] = total[1 + size :]
    scatter = n * products - np.outer(sums, sums)
    if not size or not np.trace(scatter):
        return Whitening(n, sums, Components(np.empty(0), np.empty((0, size))), 0)
    return Whitening(n, sums, principal_components(points.sparkSession, scatter, count), int(np.trace(scatter)))


def identity_error(points: DataFrame, fitted: Whitening) -> float:
    """Largest difference between an entry of the whitened points' covariance and the identity matrix; measured anew."""
    k, size = len(fitted.components.values), len(fitted.sums)
    names = [f"w{i}" for i in range(k)]

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.project(fitted.centred(_from_points(batch, size)))
            yield pa.RecordBatch.from_arrays([pa.array(white[:, i]) for i in range(k)], names)

    white = points.mapInArrow(coordinates, ", ".join(f"{c} double" for c in names))
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    found = white.agg(*[F.covar_pop(names[a], names[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for (a, b), value in zip(pairs, found))


def whiten(embeddings: DataFrame, count: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of every vector on the ``count`` strongest principal components, each with unit variance.

    One row per vector and component: ``vec_id``, ``component`` (from 1), ``n`` (different vectors in the fit),
    ``deviation`` (squared distance of n * x from the sums, null beyond 64 bits), ``whitened``, ``explained`` (share of all
    variance) and ``identity_error`` (one value for the table).

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors count as if they ended in
    zeros. Repeated rows and rows without an id each get their rows, but equal vectors count once in the fit. Components
    without variance do not exist, so a table that is empty or holds one vector alone gives no rows. Other columns are
    not read.
    """
    spark = embeddings.sparkSession
    path = work_path(spark, "distinct-vectors")
    distinct_points(embeddings, vector_col).write.parquet(path)
    points = spark.read.parquet(path)
    fitted = fit_whitening(points, count)
    k = len(fitted.components.values)
    error = identity_error(points, fitted) if k else 0.0
    explained = fitted.components.values / float(fitted.trace or 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, grid = whole_steps(batch.column(1))
            centred = fitted.centred(grid)
            white = fitted.project(centred)
            squares = (centred * centred).sum(axis=1).tolist()
            size = len(grid)
            columns = [
                pc.take(batch.column(0), pa.array(np.repeat(np.flatnonzero(usable), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, fitted.n, dtype=np.int64)),
                pa.array([s if s < 1 << 63 else None for s in squares for _ in range(k)], pa.int64()),
                pa.array(white.ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return embeddings.select(F.col(id_col).cast("long").alias("vec_id"), vector_col).mapInArrow(rows, schema)
