"""Whitens embeddings along their leading principal components.

The components come from the covariance matrix by spectrum slicing. The factorization LDLᵀ of the
matrix less a shift has as many positive entries in D as there are eigenvalues above the shift, so counts
at several shifts enclose each leading eigenvalue in an interval of its own. (The matrix is turned into
tridiagonal form first, where a count takes one pass over the diagonal.) Rayleigh quotient iteration
then converges within it in a few steps, and counts just above and below the result prove its number.

Only sums over all vectors reach the driver: their number, a vector and a matrix of their dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a matrix QᵀMQ, which has the eigenvalues of the symmetric M."""
    rest, diagonal, beside = matrix.copy(), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        column = rest[1:, 0].copy()
        length = np.linalg.norm(column)
        beside.append(length)
        rest = rest[1:, 1:]
        column[0] += np.copysign(length, column[0])
        if norm := column @ column:
            turned = 2 / norm * (rest @ column)
            turned -= column * (turned @ column) / norm
            rest = rest - np.outer(column, turned) - np.outer(turned, column)
    return np.array([*diagonal, *rest.ravel()]), np.array(beside)


def above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as D has positive entries in LDLᵀ = T - shift * I."""
    diagonal, beside = form
    found, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - square / pivot or -1e-290
        found += pivot > 0
    return found


def _refine(matrix: np.ndarray, value: float, known: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the ``known`` vectors (as rows)."""
    vector, size = np.random.default_rng(seed).standard_normal(len(matrix)), np.abs(matrix).sum(axis=1).max()
    for step in range(50):
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps only turn the vector towards the eigenvalue of the interval
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= 8 * _EPS * size:
                break
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + _EPS * size * np.eye(len(matrix)), vector)
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Eigenvalues that are zero to within rounding are left out. Equal ones have any vectors at right angles.
    """
    size, form = np.abs(matrix).sum(axis=1).max(), tridiagonal(matrix)
    margin = 4 * len(matrix) * _EPS * size
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    for number in range(1, min(count, above(form, margin)) + 1):
        low, high, value = margin, size + margin, None
        while value is None:
            alone = above(form, high) == number - 1 and above(form, low) == number
            if alone or high - low <= margin:
                value, vector = _refine(matrix, (low + high) / 2, vectors, number)
                if not above(form, value + margin) < number <= above(form, value - margin):
                    value = None  # it ran to another eigenvalue: start closer
                    if high - low <= margin:
                        raise ArithmeticError(f"no vector found for eigenvalue {number}")
            middle = (low + high) / 2
            low, high = (middle, high) if above(form, middle) >= number else (low, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _whole_numbers(vectors: pa.Array, dimension: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the usable rows, their entries as whole numbers), all of one dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    length = np.array(vectors.value_lengths().fill_null(-1))
    right = length == dimension
    flat = vectors.filter(pa.array(right)).flatten()
    entries = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimension)
    fine = np.isfinite(entries).all(axis=1)
    return np.flatnonzero(right)[fine], np.floor(SCALE * entries[fine]).astype(np.int64) + OFFSET


def _sum_rows(vectors: DataFrame, column: str, dimension: int, part, kind: str) -> np.ndarray:
    """Adds up, over all vectors, the matrix that ``part`` makes of each batch of them."""
    names = [f"c{i}" for i in range(dimension)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            now = part(_whole_numbers(batch.column(column), dimension)[1])
            total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["i", *names])

    sums = vectors.select(column).mapInArrow(add, ", ".join(["i long", *(f"{c} {kind}" for c in names)]))
    return np.array([list(r)[1:] for r in sums.groupBy("i").agg(*(F.sum(c).alias(c) for c in names)).orderBy("i").collect()])


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Projects each vector on the leading components, scaled to unit variance and no correlation.

    Entries are taken as whole numbers x = floor(1024 * entry) + 100000, which makes the sums exact. All
    usable vectors are fitted. Returns one row for each of them and each component, numbered from 1:
    ``vec_id``, ``component``, ``n`` (usable vectors), ``deviation`` (the sum of (n * x - sum of x)² over
    the dimensions; null if it exceeds a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all results is from the identity).

    A vector is left out if it is null or empty, holds a null or an entry that isn't finite, or has not the
    commonest length (the smallest such). Repeated rows count as often as they occur. There are fewer
    components if the vectors vary in fewer directions; if they are all equal or none is usable, no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    lengths = rows.where(usable & (F.size("embedding") > 0)).groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimension, n = lengths or (1, 0)
    total = _sum_rows(rows, "embedding", dimension, lambda x: x.sum(axis=0, keepdims=True), "long")[0] if n else np.zeros(1, np.int64)
    middle = np.round(total / max(n, 1)).astype(np.int64)
    rest = (total - n * middle) / max(n, 1)  # at most a half: the mean is middle + rest

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(float)  # small whole numbers, whose products add up exactly
        return near.T @ near

    covariance = _sum_rows(rows, "embedding", dimension, products, "double") / n - np.outer(rest, rest) if n else np.zeros((1, 1))
    values, directions = leading_components(covariance, components)
    k = len(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - rest) @ directions.T / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        y = project(x)
        return np.vstack([y.sum(axis=0), y.T @ y])

    error = 0.0
    if k:
        padded = lambda x: np.pad(moments(x), ((0, 0), (0, dimension - k)))
        found = _sum_rows(rows, "embedding", dimension, padded, "double")[:, :k] / n
        error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max())

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = _whole_numbers(batch.column("embedding"), dimension)
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(at)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(at)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))), pa.array(np.full(len(each), n)),
                deviation.take(each), pa.array(project(x).ravel()), pa.array(np.tile(values / max(np.trace(covariance), 1e-300), len(at))), pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(result, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
