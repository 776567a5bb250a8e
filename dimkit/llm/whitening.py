"""Whiten embeddings: their leading principal components, each scaled to variance 1.

Spark sums the covariance; each task adds up its own rows, and the sums meet cell
by cell. What the driver holds depends on the number of dimensions
alone. There each leading eigenvalue is found by slicing the spectrum: an LDLᵀ
factorisation of the covariance minus a shift has as many positive pivots as
there are eigenvalues above the shift. Such counts halve an interval until it
holds one eigenvalue. Rayleigh quotient iteration then converges to it
cubically, and the interval proves which eigenvalue it is.

Entries are rounded down to a grid of ``1 / GRID``, so that sums are exact
integers in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
LARGEST = 2.0**18  # entries of this size or more are damage, not measurements; below it no sum overflows
COMPONENTS = 32
EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """``projection`` turns a centred grid vector into its whitened components; ``variances`` fall."""

    rows: int
    sums: np.ndarray
    projection: np.ndarray
    variances: np.ndarray
    total_variance: float


def matrix_sum(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows x width array)`` over all batches of the one column of ``vectors``."""
    kind = part(np.zeros((0, width))).dtype

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part(np.zeros((0, width)))
        for batch in batches:
            total = total + part(_array(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["row", "cells"])

    parts = vectors.mapInArrow(run, f"row long, cells array<{'long' if kind.kind == 'i' else 'double'}>")
    cells = parts.select("row", F.posexplode("cells").alias("column", "cell"))
    sums = cells.groupBy("row", "column").agg(F.sum("cell").alias("cell")).toPandas()
    out = part(np.zeros((0, width)))
    out[sums["row"], sums["column"]] = sums["cell"]
    return out


def _array(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def whole_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector isn't NULL and has no entry that is NULL, not finite, or ``LARGEST`` or more."""
    return vectors.filter(F.forall(vector_column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))


def _on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(GRID * vectors).astype(np.int64)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of symmetric ``matrix`` at every shift."""
    rest, off = matrix.copy(), []
    diagonal = []
    while len(rest):
        diagonal.append(rest[0, 0])
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:].copy()
        if not len(rest):
            break
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        off.append(-length)
        mirror[0] += length
        if size := np.linalg.norm(mirror):
            mirror /= size
            image = rest @ mirror
            change = 2 * (image - (mirror @ image) * mirror)
            rest -= np.outer(mirror, change) + np.outer(change, mirror)
    return np.array(diagonal), np.array(off)


def eigenvalues_above(shift: float, diagonal: np.ndarray, off: np.ndarray) -> int:
    """How many pivots of the LDLᵀ factorisation of a shifted tridiagonal matrix are positive."""
    tiny = max(EPSILON**2 * float(np.abs(diagonal).max()), 1e-200)  # stands for a pivot of zero
    count, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *(off * off).tolist()], strict=True):
        pivot = entry - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, steps: int = 12) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to the rows of ``found``."""
    unit = np.eye(len(matrix))
    size = np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value = shift
    for step in range(steps):
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 4 * EPSILON * size) * unit, vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step:  # the first two solutions share the shift, so that it decides which eigenvalue is near
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) < 16 * EPSILON * size:
                break
    return value, vector


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; directions without variance are left out."""
    width = len(covariance)
    values, vectors = [], np.zeros((0, width))
    diagonal, off = tridiagonal(covariance)
    reach = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    margin = 64 * EPSILON * reach
    for number in range(1, min(count, width) + 1):
        low, high = 1e-10 * reach, reach + margin  # between them lies eigenvalue ``number``, counted from the largest
        if eigenvalues_above(low, diagonal, off) < number:
            break
        above = {low: eigenvalues_above(low, diagonal, off), high: 0}
        while True:
            alone = above[low] == number and above[high] == number - 1
            if alone or high - low <= margin:  # equal eigenvalues can't be told apart; any basis of them will do
                value, vector = rayleigh_iteration(covariance, (low + high) / 2, vectors)
                if low - margin <= value <= high + margin or high - low <= margin:
                    break
            middle = (low + high) / 2
            above[middle] = eigenvalues_above(middle, diagonal, off)
            low, high = (middle, high) if above[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of all whole vectors (see :func:`whole_vectors`).

    Where lengths differ, the most frequent one counts (of equals the largest).
    Without vectors, or without any variance, the model has no components.
    """
    whole = whole_vectors(vectors, vector_column).withColumn("width", F.size(vector_column)).filter("width > 0")
    most = whole.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if not most:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = most["width"]
    column = whole.filter(F.col("width") == width).select(vector_column)

    def totals(rows: np.ndarray) -> np.ndarray:
        return np.append(_on_grid(rows).sum(axis=0), len(rows)).astype(np.int64)[None]

    *sums, n = matrix_sum(column, width, totals)[0].tolist()
    mean = np.array([s / n for s in sums])

    def products(rows: np.ndarray) -> np.ndarray:
        centred = _on_grid(rows) - mean
        return centred.T @ centred

    covariance = matrix_sum(column, width, products) / n
    covariance = (covariance + covariance.T) / 2
    variances, axes = leading_components(covariance, components)
    projection = axes.T / np.sqrt(variances)
    return Whitening(n, np.array(sums), projection, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per whole vector of the model's length: id, ``whitened`` components, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, on the grid and
    times the square of the number of vectors that the model was fitted on.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    width = len(model.sums)
    mean = model.sums / max(1, model.rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _on_grid(_array(batch.column(1), width))
            whitened = (grid - mean) @ model.projection
            # Python integers, as the squares outgrow 64 bits with some million vectors.
            deviation = ((grid.astype(object) * model.rows - model.sums.astype(object)) ** 2).sum(axis=1)
            columns = [batch.column(0), pa.array(list(whitened), pa.list_(pa.float64())), pa.array(deviation.tolist(), pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whitened", "deviation"])

    whole = whole_vectors(vectors, vector_column).filter((F.size(vector_column) == width) & (F.size(vector_column) > 0))
    rows = whole.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    return rows.mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the ``whitened`` column and the identity matrix."""
    if not components:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        ones = np.column_stack([rows, np.ones(len(rows))])
        return ones.T @ ones

    sums = matrix_sum(whitened.select("whitened"), components, products)
    n, mean = sums[-1, -1], sums[-1, :-1] / sums[-1, -1]  # whitened vectors are centred already: the mean is a rounding error
    return float(np.abs(sums[:-1, :-1] / n - np.outer(mean, mean) - np.eye(components)).max())
