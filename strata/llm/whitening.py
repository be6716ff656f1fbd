"""Whiten vectors along their leading principal components.

The covariance of the distinct vectors is summed over all tasks.  Its eigenvectors
come from a divide-and-conquer over the spectrum: the polar factor of the shifted
matrix is +1 on all directions with more variance than the shift and -1 on the
others, which splits the space in two invariant halves, and those are split again
until single components are left.  The factor itself comes from the dynamically
weighted Halley iteration with QR steps.  The resulting projection is small and goes
to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Largest size of an entry after scaling; larger ones are cut to it, so that sums stay exact.
LARGEST = 1 << 40
#: Partial covariances that reach the driver at most.
PARTIAL_SUMS = 8


class Whitening(NamedTuple):
    """How to whiten a vector, and how well it works on the vectors it was fitted to."""

    #: Distinct vectors of the fit, and their exact sums per dimension.
    n: int
    sums: list[int]
    #: Variance and unit direction (a column) of each component, the largest first.
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    Directions in which ``a`` is zero to working precision keep a factor between -1 and 1.
    """
    size, low = len(a), np.finfo(float).eps
    x = a / np.linalg.norm(a)
    one = np.eye(size)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        top, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))
        new = (q / r) * x + (p - q / r) / np.sqrt(r) * (top[:size] @ top[size:].T)
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        if low > 1 - 1e-15 and moved < 1e-10:
            break
    return x


def _halves(a: np.ndarray, dice: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the directions with more and with less variance than some shift; None if none separates them."""
    size = len(a)
    shifts = [np.median(np.diag(a)), np.mean(np.diag(a))]
    shifts += [v @ a @ v / (v @ v) for v in dice.normal(size=(20, size))]
    for shift in shifts:
        moved = a - shift * np.eye(size)
        if not moved.any():
            continue
        above = (polar_factor(moved) + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if 0 < rank < size and np.abs(above @ above - above).max() < 1e-9:
            basis = dice.normal(size=(size, rank))
            for _ in range(2):
                basis, _ = np.linalg.qr(above @ basis[:, :rank], mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    dice, least = np.random.default_rng(3), 4 * np.finfo(float).eps * np.linalg.norm(a)

    def parts(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        a = (a + a.T) / 2
        bases = None
        if len(a) > 1 and np.linalg.norm(a - np.mean(np.diag(a)) * np.eye(len(a))) > least:
            bases = _halves(a, dice)
        if bases is None:  # one component, or several that cannot be told apart
            order = np.argsort(-np.diag(a), kind="stable")[:count]
            return np.diag(a)[order], np.eye(len(a))[:, order]
        values, vectors = [], []
        for basis in bases:
            if count > 0:
                value, vector = parts(basis.T @ a @ basis, count)
                values.append(value)
                vectors.append(basis @ vector)
                count -= len(value)
        return np.concatenate(values), np.hstack(vectors)

    values, vectors = parts(a, min(count, len(a)))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def scaled(vector: str, scale: int) -> Column:
    """The entries times ``scale`` as whole numbers, rounded down; NULL for vectors that cannot be used."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when(fine & (F.size(vector) > 0), whole)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(x: DataFrame) -> list[int]:
    """The number of vectors, then their exact sum in each dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for k in range(0, batch.num_rows, 1 << 16):
                part = _rows(batch.column("x").slice(k, 1 << 16))
                part = np.concatenate([[len(part)], part.sum(0)]).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([str(t) for t in total])], ["total"]).append_column("at", pa.array(range(len(total)), pa.int32()))

    parts = x.mapInArrow(summed, "total string, at int").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in parts.orderBy("at").collect()]


def _covariance(x: DataFrame, n: int, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors, or of their projections, centred before they are multiplied."""
    width = len(mean) if project is None else project.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for k in range(0, batch.num_rows, 1 << 14):
                part = _rows(batch.column("x").slice(k, 1 << 14)) - mean
                part = part if project is None else part @ project
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for part in batch.column("total"):
                total += np.frombuffer(part.as_buffer(), np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = x.mapInArrow(products, "total binary").repartition(PARTIAL_SUMS).mapInArrow(added, "total binary").collect()
    return sum(np.frombuffer(row.total, np.float64) for row in parts).reshape(width, width) / n


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256) -> Whitening | None:
    """Fit to the distinct vectors of the column ``embedding``, entries rounded down to 1/``scale``.

    Vectors that are NULL or empty, or hold NULL, NaN or an infinity, are left
    out, and so are those whose length is not the most common one.  Entries
    beyond 2**40 / ``scale`` count as that.  No model without vectors.
    """
    distinct = stored(vectors.select(scaled("embedding", scale).alias("x")).where("x IS NOT NULL").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    x = distinct.where(F.size("x") == length.length)
    n, *sums = _sums(x)
    mean = np.array([total / n for total in sums])
    covariance = _covariance(x, n, mean)
    variances, directions = leading_components(covariance, components)
    total = float(np.trace(covariance))
    variances = np.where(variances > 1e-13 * total, variances, 0.0)
    seen = directions[:, variances > 0] / np.sqrt(variances[variances > 0])
    error = float(np.abs(_covariance(x, n, mean, seen) - np.eye(seen.shape[1])).max(initial=0.0))
    return Whitening(n, sums, variances, directions, total, error)


def whiten(vectors: DataFrame, model: Whitening | None, scale: int = 256) -> DataFrame:
    """Every usable vector in each component: ``vec_id, component, deviation, whitened, explained``.

    Components count from 1, the one with the most variance.  ``deviation`` is the
    exact sum of (n x - S)^2 over the dimensions, for the rounded entries x, and
    the number n and sums S of the fit; it is NULL beyond the range of BIGINT.
    ``explained`` is the component's share of all variance.  A component without
    variance has neither.  Vectors that cannot be used or have another length than
    the model's have no rows.
    """
    key = dict(vectors.dtypes)["vec_id"]
    names = f"vec_id {key}, component int, deviation long, whitened double, explained double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], names)
    count = len(model.variances)
    mean = np.array([total / model.n for total in model.sums])
    # Whole numbers that wrap around still differ by the right amount.
    sums = np.array([(total + (1 << 63)) % (1 << 64) - (1 << 63) for total in model.sums], np.int64)
    seen = model.variances > 0
    project = np.where(seen, model.directions / np.sqrt(np.where(seen, model.variances, 1.0)), np.nan)
    explained = np.where(seen, model.variances / (model.total_variance or 1.0), np.nan)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"))
            far = ((x - mean) ** 2).sum(1) * float(model.n) ** 2 >= 2.0**63
            deviation = ((np.int64(model.n) * x - sums) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.repeat(deviation, count), mask=np.repeat(far, count)),
                 pa.array(((x - mean) @ project).ravel(), from_pandas=True),
                 pa.array(np.tile(explained, len(x)), from_pandas=True)],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    x = vectors.select("vec_id", scaled("embedding", scale).alias("x")).where(F.size("x") == len(model.sums))
    return x.mapInArrow(whitened, names)
