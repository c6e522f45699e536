"""Whitening of embeddings by the leading eigenvectors of their covariance.

Three passes over the vectors: the exact mean, the covariance of the centred vectors,
and the projections.  Tasks add up their own rows with matrix products and Spark adds up
the tasks' sums, so only one matrix of the vectors' width reaches the driver.

The eigenvectors are found in single precision and corrected in double precision by the
iteration of Ogita and Aishima, which needs matrix products only and doubles the number
of correct digits each time.  It can't separate eigenvectors whose eigenvalues lie close
together; each such cluster is settled by a small eigenproblem within its own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
MAX_STEPS = 30


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    step = np.inf
    for _ in range(MAX_STEPS):
        values, x = _corrected(a, x)
        last, step = step, _off_diagonal(a, x)
        # Rounding errors are all that is left once a step no longer helps.
        if step >= last / 2:
            break
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.linalg.norm(x[:, order], axis=0)


def _off_diagonal(a: np.ndarray, x: np.ndarray) -> float:
    """How far x is from orthonormal eigenvectors of a."""
    s = x.T @ a @ x
    return float(np.linalg.norm(s - np.diag(np.diag(s))) + np.linalg.norm(np.eye(len(x)) - x.T @ x))


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step: eigenvalues and corrected eigenvectors."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    # Over a small gap even the rounding errors of an uneven pair would count.
    r, s = (r + r.T) / 2, (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    order = np.argsort(values, kind="stable")
    x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
    # Eigenvalues closer than this can't be told apart by the products above.
    close = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    gap = values[None, :] - values[:, None]
    cluster = np.cumsum(np.diff(values, prepend=values[0]) > close)
    together = cluster[:, None] == cluster[None, :]
    e = np.where(together, r / 2, (s + r * values[None, :]) / np.where(together, 1.0, gap))
    x = x + x @ e
    for c in np.flatnonzero(np.bincount(cluster) > 1):
        members = np.flatnonzero(cluster == c)
        basis = np.linalg.qr(x[:, members])[0]
        # Less their mean, the cluster's eigenvalues differ by much more than rounding errors.
        centre = values[members].mean()
        inner = basis.T @ (a @ basis - centre * basis)
        found, turned = np.linalg.eigh((inner + inner.T) / 2)
        x[:, members], values[members] = basis @ turned, centre + found
    return values, x


@dataclass(frozen=True)
class Whitening:
    """Mean and scaled eigenvectors of the vectors it was fitted on."""

    count: int
    sums: np.ndarray          # per dimension, exact
    eigenvalues: np.ndarray   # of the kept components, falling
    explained: np.ndarray     # their shares of the whole variance
    axes: np.ndarray          # a column per component: its unit eigenvector over its deviation

    def centred(self, x: np.ndarray) -> np.ndarray:
        # The whole part of the mean is taken off as an integer, which is exact.
        whole = self.sums // self.count
        return (x - whole) - (self.sums - whole * self.count) / self.count

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (count * x - sum) ** 2, exact."""
        apart = self.count * x - self.sums
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2 ** 63:
            return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
        wide = apart.astype(object)
        return pa.array([Decimal(v) for v in (wide * wide).sum(axis=1)], pa.decimal128(38, 0))


def _usable(vector: Column) -> Column:
    """The vector in double precision; null if it is null or has a null, infinite or NaN component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    return F.when(F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))), x)


def _integers(column: pa.Array, width: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(x * SCALE).astype(np.int64) + OFFSET


def _covariance(rows: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], size: int, count: int) -> np.ndarray:
    """Covariance of the centred rows that ``of`` makes of each record batch."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = of(batch)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["at", "line"])

    def add(tasks: pa.Table) -> pa.Table:
        lines = tasks.column("line").combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"at": tasks.column("at")[:1], "line": pa.array([lines.sum(axis=0)], pa.list_(pa.float64()))})

    kind = "at long, line array<double>"
    lines = rows.mapInArrow(multiply, kind).groupBy("at").applyInArrow(add, kind).orderBy("at").collect()
    return np.array([r["line"] for r in lines]) / count


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """Columns vec_id and x of the rows that take part, and their number of components."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), _usable(F.col(vector_col)).alias("x"))
    widths = rows.where("x IS NOT NULL").groupBy(F.size("x").alias("width")).count()
    common = widths.where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    return rows.where(F.size("x") == width) if width else rows.where(F.lit(False)), width


def fit(rows: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Mean, covariance and leading components of ``usable_vectors``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            x = _integers(batch.column(0), width)
            total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], names=["at", "part"])

    sums = (rows.select("x").mapInArrow(add, "at long, part long").groupBy("at").agg(F.sum("part").alias("part"))
            .orderBy("at").collect())
    *sums, count = [r["part"] for r in sums]
    none = np.zeros(0)
    centre = Whitening(count, np.array(sums, np.int64), none, none, none)
    matrix = _covariance(rows.select("x"), lambda b: centre.centred(_integers(b.column(0), width)), width, count)
    values, axes = refined_eigenvectors(matrix)
    # Directions without variance can't be scaled.
    kept = int(np.count_nonzero(values[:components] > values[0] * width * np.finfo(float).eps))
    return Whitening(count, centre.sums, values[:kept], values[:kept] / np.trace(matrix) if kept else none,
                     axes[:, :kept] / np.sqrt(values[:kept]))


WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS, *, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector's leading components, scaled to variance one.

    A component c counts as the integer floor(SCALE * c) + OFFSET.  Returns vec_id, n (the
    vectors fitted on, which are all that are returned), deviation (sum over dimensions of
    (n * x - sum of x) ** 2), ``whitened`` and ``explained`` (a component's share of the
    variance), both by falling variance, and identity_error: the largest difference
    between the covariance of ``whitened`` and the identity.

    Rows whose vector is null or has a null, infinite or NaN component are left out, and so
    are vectors of another length than most have (if tied, the longer length holds).  Rows
    that repeat or have no id count and are returned.  Components without variance are left
    out, so equal vectors have none.  No rows give no rows.
    """
    rows, width = usable_vectors(vectors, id_col, vector_col)
    if not width:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    model = fit(rows, width, components)

    def project(x: pa.Array) -> np.ndarray:
        return model.centred(_integers(x, width)) @ model.axes

    kept = len(model.eigenvalues)
    error = 0.0
    if kept:
        # The projections are centred, as the vectors are.
        error = float(np.abs(_covariance(rows.select("x"), lambda b: project(b.column(0)), kept, model.count)
                             - np.eye(kept)).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            whitened = project(batch.column(1)).ravel()
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * kept), pa.array(v))
                     for v in (whitened, np.tile(model.explained, n))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(n, model.count)), model.deviations(_integers(batch.column(1), width)),
                 *lists, pa.array(np.full(n, error))], names=[f.split()[0] for f in WHITENED.split(", ")])

    return rows.mapInArrow(run, WHITENED)
