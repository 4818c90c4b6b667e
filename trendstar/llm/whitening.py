"""Whitening of embeddings: their leading principal components at unit variance.

The covariance is added up over all tasks and is as small as the square of the
vectors' length.  Its eigenvectors come from a Householder reduction to
tridiagonal form, bisection on Sturm counts for the leading eigenvalues, and
inverse iteration, where vectors of close eigenvalues are kept at right angles.
The components then go to every task, which projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.tables import read_table

COMPONENTS = 32
#: Entries are rounded down to this share of one and shifted, so that sums over all vectors are exact.
STEPS = 64
SHIFT = 1_000_000
#: Eigenvalues closer than this share of the largest are one cluster.
CLUSTER = 1e-3
#: Variance below this share of the largest is rounding, not a component.
LEAST_VARIANCE = 1e-12


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, basis) of a symmetric matrix: basis.T @ matrix @ basis is tridiagonal."""
    work, basis = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if not length:
            continue
        mirror /= length
        rest = work[k + 1 :, k + 1 :]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        work[k + 1 :, k] -= 2 * mirror * (mirror @ work[k + 1 :, k])
        work[k, k + 1 :] = work[k + 1 :, k]
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def counts_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Eigenvalues below each limit, by the signs of a Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(limits), int), np.ones(len(limits))
    for k, value in enumerate(diagonal):
        pivot = value - limits - (off[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, falling, each bisected to double precision."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    for _ in range(110):
        middle = (low + high) / 2
        above = counts_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: list, off: list, right: list, least: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system, swapping rows where the pivot is the smaller one."""
    n = len(diagonal)
    rows = []  # of the upper triangle: pivot, the next two entries, right side
    own = [diagonal[0], off[0] if n > 1 else 0.0, 0.0, right[0]]
    for k in range(1, n):
        below = [off[k - 1], diagonal[k], off[k] if k < n - 1 else 0.0, right[k]]
        if abs(below[0]) > abs(own[0]):
            own, below = below, own
        factor = below[0] / (own[0] or least)
        rows.append(own)
        own = [below[1] - factor * own[1], below[2] - factor * own[2], 0.0, below[3] - factor * own[3]]
    rows.append(own)
    out = [0.0] * (n + 2)
    for k in range(n - 1, -1, -1):
        pivot, first, second, value = rows[k]
        pivot = pivot if abs(pivot) > least else least
        out[k] = (value - first * out[k + 1] - second * out[k + 2]) / pivot
    return np.array(out[:n])


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) for falling eigenvalues, by inverse iteration."""
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    least, random = np.finfo(float).eps * size, np.random.default_rng(0)
    found = np.zeros((len(diagonal), len(values)))
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * size:
            start = k
        close, vector = found[:, start:k], random.standard_normal(len(diagonal))
        for _ in range(4):
            vector = _solve((diagonal - value).tolist(), off.tolist(), vector.tolist(), least)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close @ (close.T @ vector)
                vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows), falling; directions without variance are left out."""
    scale = np.abs(covariance).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((0, len(covariance)))
    diagonal, off, basis = tridiagonalise(covariance / scale)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    values = values[values > LEAST_VARIANCE * values[0]]
    return values * scale, (basis @ tridiagonal_vectors(diagonal, off, values)).T


def _steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of shifted whole steps."""
    entries = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(STEPS * entries), -(2.0**40), 2.0**40).astype(np.int64) + SHIFT


def _square_sums(rows: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null beyond 64 bits."""
    if rows.size and np.abs(rows).max() < 2**31 / rows.shape[1] ** 0.5:
        return pa.array((rows * rows).sum(1))
    sums = [sum(x * x for x in row) for row in rows.tolist()]
    return pa.array([s if s < 2**63 else None for s in sums], pa.int64())


def second_moments(vectors: DataFrame, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``centred`` vectors of length ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(batch["embedding"])
            total += rows.T @ rows
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((width, width))
    for i, j, value in vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value
    return out


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Vectors that are null,
    empty or hold null or non-finite entries are left out, and so are those of
    another length than most (of two equally common lengths, the greater one
    stays).  Fewer components come out where vectors are shorter or do not vary
    in so many directions.  Repeated rows count each.  ``deviation`` is null
    beyond 64 bits.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double, explained double"
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>")).where(
        (F.size("embedding") > 0) & F.forall("embedding", finite)
    )
    common = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (common["width"], common["count"]) if common else (0, 0)
    vectors = vectors.where(F.size("embedding") == width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _steps(batch["embedding"], width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "total"])

    sums = np.zeros(width, np.int64)
    for i, total in vectors.mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    deviations = lambda entries: n * _steps(entries, width) - sums
    covariance = second_moments(vectors, width, lambda x: deviations(x) / n) / max(n, 1)
    values, axes = leading_components(covariance, components)
    shares = values / np.trace(covariance) if len(values) else values
    projection = (axes / np.sqrt(values)[:, None]).T
    whitened = lambda entries: deviations(entries) / n @ projection
    found = len(values)
    error = np.abs(second_moments(vectors, found, whitened) / max(n, 1) - np.eye(found)).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), found)
            columns = [
                batch["vec_id"].take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows)),
                _square_sums(deviations(batch["embedding"])).take(pa.array(rows)),
                pa.array(whitened(batch["embedding"]).ravel()),
                pa.array(np.tile(shares, batch.num_rows)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
