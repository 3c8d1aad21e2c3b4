"""Whitening of embedding vectors: uncorrelated components of unit variance, largest first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType


def finite_vectors(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """The rows whose vector is there and has only finite entries, at least one."""
    known = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    column = F.col(vector_col).cast("array<double>")
    return vectors.where(F.coalesce((F.size(column) > 0) & F.forall(column, known), F.lit(False)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the rows and totals of each key; keys come in order."""
    key, rows, total = None, 0, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key]), pa.array([rows]), pa.array([total])], names=["key", "rows", "total"])
    for batch in batches:
        for k, (at, n) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            part = batch.column(2)[k].values.to_numpy()
            if at != key:
                if key is not None:
                    yield done()
                key, rows, total = at, 0, np.zeros(len(part))
            rows, total = rows + n, total + part
    if key is not None:
        yield done()


def _added_up(parts: DataFrame) -> list:
    merged = parts.repartition("key").sortWithinPartitions("key").mapInArrow(_merge, "key long, rows long, total array<double>")
    return sorted(merged.collect())


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the task's vectors, by length."""
    held: dict[int, list] = {}
    for batch in batches:
        column = batch.column(0)
        length = column.value_lengths().to_numpy()
        for dims in np.unique(length).tolist():
            part = _matrix(column.filter(pa.array(length == dims)))
            rows, total = held.get(dims, (0, np.zeros(dims)))
            held[dims] = rows + len(part), total + part.sum(axis=0)
    for dims, (rows, total) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([dims]), pa.array([rows]), pa.array([total])], names=["key", "rows", "total"])


def _products(mean: np.ndarray):
    """Sums of products of the task's centred vectors, a row of the matrix at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros((len(mean), len(mean)))
        for batch in batches:
            part = _matrix(batch.column(0)) - mean
            rows, total = rows + len(part), total + part.T @ part
        for k, row in enumerate(total if rows else []):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([rows]), pa.array([row])], names=["key", "rows", "total"])

    return run


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    Eigenvectors found in single precision are corrected in double precision by
    Ogita and Aishima's iteration, which consists of matrix products and roughly doubles
    the right digits each time.  It can't part eigenvalues that lie closer together than
    its error bound.  Their vectors span the right space, so the small matrix
    that remains of ``matrix`` there is solved by itself, less their mean, which
    leaves all digits to their differences.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(rounds):
        excess = np.eye(len(a)) - x.T @ x
        image = x.T @ (a @ x)
        values = np.diag(image) / (1 - np.diag(excess))
        bound = 2 * (np.linalg.norm(image - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(excess, 2))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > bound
        change = np.where(apart, (image + values * excess) / np.where(apart, gap, 1.0), excess / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        begins = np.flatnonzero(np.concatenate([[True], values[:-1] - values[1:] > bound]))
        for first, end in zip(begins, [*begins[1:], len(values)], strict=True):
            if end - first > 1:
                cluster = x[:, first:end]
                centre = values[first:end].mean()
                rest = cluster.T @ (a @ cluster - centre * cluster)
                x[:, first:end] = cluster @ np.linalg.eigh((rest + rest.T) / 2)[1][:, ::-1]
        size = np.abs(change).max(initial=0.0)
        if size < 1e-15 or size >= last and size < 1e-12:
            break
        last = size
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # close eigenvalues leave vectors not quite at right angles
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: ``rows`` vectors, their ``sums``, and the kept components.

    ``directions`` holds unit eigenvectors as columns, ``variances`` their eigenvalues and
    ``explained`` the shares of the whole variance.  ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity matrix.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def factors(self) -> np.ndarray:
        """The matrix that whitens centred vectors, with NaN for components that don't vary."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.directions / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening | None:
    """Learn the whitening of all usable vectors; None if there are none.

    Vectors that are null, empty or have entries that aren't finite are left out, and so are
    those of another length than most.  Each task sends one sum and one matrix of the size of the
    dimensions squared, which are added up by row; the driver holds one such matrix.
    A component whose variance is no larger than rounding errors counts as constant.
    """
    column = F.col(vector_col).cast("array<double>").alias("vector")
    usable = finite_vectors(vectors.select(column))
    totals = _added_up(usable.mapInArrow(_sums, "key long, rows long, total array<double>"))
    if not totals:
        return None
    dims, rows, sums = max(totals, key=lambda t: (t["rows"], t["key"]))
    mean = np.array(sums) / rows
    products = _added_up(usable.where(F.size("vector") == dims).mapInArrow(_products(mean), "key long, rows long, total array<double>"))
    covariance = np.array([p["total"] for p in products]) / rows
    covariance = (covariance + covariance.T) / 2
    values, directions = refined_eigenvectors(covariance)
    trace = np.trace(covariance)
    values = np.where(values > dims * np.finfo(float).eps * max(values[0], 0.0), values, 0.0)[:components]
    directions = directions[:, :components]
    # The same sign on every run: the largest entry is positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(values))])
    found = Whitening(rows, np.array(sums), directions, values, values / trace if trace > 0 else np.zeros(len(values)), 0.0)
    factors = found.factors()[:, values > 0]
    error = np.abs(factors.T @ covariance @ factors - np.eye(factors.shape[1])).max(initial=0.0)
    return Whitening(found.rows, found.sums, directions, values, found.explained, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "vector", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns in ``keep``, then ``whitened``, an array with an entry per component, for every vector that can be whitened.

    Left out are the vectors that ``fit_whitening`` leaves out.  Entries of constant
    components are null.  Kept columns may hold anything; others are ignored.
    """
    mean, factors = fitted.sums / fitted.rows, fitted.factors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(0)) - mean) @ factors if batch.num_rows else np.empty((0, factors.shape[1]))
            upto = pa.array(np.arange(len(found) + 1, dtype=np.int32) * factors.shape[1])
            column = pa.ListArray.from_arrays(upto, pa.array(found.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], column], names=[*keep, "whitened"])

    usable = finite_vectors(vectors, vector_col).select(F.col(vector_col).cast("array<double>").alias("_vector"), *keep)
    usable = usable.where(F.size("_vector") == len(mean))
    return usable.mapInArrow(run, StructType(usable.schema.fields[1:]).add("whitened", ArrayType(DoubleType())))
