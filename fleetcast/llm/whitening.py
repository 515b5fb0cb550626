"""Whitening of vectors: their leading principal components, each with unit variance.

Near copies would dominate the covariance, so it is taken over the distinct
vectors on a grid of 1/256. Executors add up the centred products of their
share of the rows; only one matrix of the vectors' dimension comes back. Its
leading eigenvectors are found in three steps:

1. Householder reflections turn the matrix into a tridiagonal one.
2. A Sturm count tells how many eigenvalues lie below a number. Halving
   intervals by that count gives the largest eigenvalues to full precision.
3. Inverse iteration gives the eigenvectors. Those of eigenvalues that lie close
   together are made orthogonal to each other in every step.

The components then go out with the projection of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table

GRID = 256
#: Eigenvalues nearer than this share of the matrix norm are treated as one cluster.
CLUSTER = 1e-3
#: Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections that lead there."""
    a, mirrors = matrix.astype(float), []
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        norm = np.linalg.norm(v)
        v = v / norm if norm else v
        block = a[i + 1:, i + 1:]
        p = block @ v
        w = p - (v @ p) * v
        block -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[i + 1, i] = a[i, i + 1] = a[i + 1, i] - 2 * v[0] * (v @ a[i + 1:, i])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of a tridiagonal matrix below each ``x``: the negative terms of its Sturm sequence."""
    smallest = np.finfo(float).eps ** 2 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-280)
    q, below = np.full(len(x), np.inf), np.zeros(len(x), int)
    for d, e in zip(diagonal, np.concatenate(([0], off))):
        q = d - x - e * e / q
        q = np.where(np.abs(q) < smallest, -smallest, q)
        below += q < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by halving intervals until they cannot shrink."""
    reach = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the one looked for
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        up = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(up, middle, low), np.where(up, high, middle)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = b by elimination with row exchanges; a zero pivot becomes a tiny one."""
    n, smallest = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    x = b.astype(float)
    rows = np.zeros((n, 3))  # each row from its pivot on
    here = np.array([diagonal[0] - shift, off[0] if n > 1 else 0, 0])
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0])
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[i], x[i + 1] = x[i + 1], x[i]
        here[0] = here[0] or smallest
        factor = below[0] / here[0]
        x[i + 1] -= factor * x[i]
        rows[i] = here
        here = np.array([below[1] - factor * here[1], below[2] - factor * here[2], 0])
    here[0] = here[0] if abs(here[0]) > smallest else smallest
    rows[n - 1] = here
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:][:n - 1 - i] @ x[i + 1:i + 3]) / rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    n, k = len(matrix), min(k, len(matrix))
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, k)
    close = CLUSTER * max(np.abs(values).max(initial=0), np.abs(diagonal).max(initial=0))
    vectors = np.random.default_rng(0).normal(size=(k, n))
    for i in range(k):
        first = i
        while first and values[first - 1] - values[first] <= close:
            first -= 1
        for _ in range(5):
            v = solve_tridiagonal(diagonal, off, values[i], vectors[i] / np.linalg.norm(vectors[i]))
            v /= np.abs(v).max()
            for _ in range(2):  # a second pass removes what rounding leaves
                v -= (vectors[first:i] @ v) @ vectors[first:i]
            vectors[i] = v / np.linalg.norm(v)
    for i in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, i + 1:]
        part -= 2 * np.outer(part @ mirrors[i], mirrors[i])
    return values, vectors


def on_grid(vector: Column) -> Column:
    """Each component as a whole number of 1/256, rounded down; null unless all are finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda c: F.floor(c * GRID)))


def rows_of(column: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(vectors: DataFrame, project, size: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``project(rows)`` with itself, added up on the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = project(rows_of(batch["x"]))
            total += part.T @ part
        yield pa.record_batch([pa.array(range(size)), pa.array(list(total))], ["row", "sums"])

    cells = vectors.select("x").mapInArrow(add, "row long, sums array<double>").select("row", F.posexplode("sums"))
    out = np.zeros((size, size))
    for row, column, total in cells.groupBy("row", "pos").agg(F.sum("col")).collect():
        out[row, column] = total
    return out


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Coordinates of every vector on the ``k`` leading components, scaled to unit variance.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns a row per vector
    and component: vec_id, component from 1, n (distinct vectors), deviation
    (the squared distance from the mean, times n squared, exact; null if it
    exceeds 64 bits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the result is from
    the identity).

    Null vectors and those with null or non-finite components are left out.
    So are vectors of another length than most, as they lie in another space.
    Components without variance are left out; a table of fewer than two
    different vectors therefore gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("size(x) > 0")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    d, n = lengths
    distinct = distinct.where(F.size("x") == d)
    sums = np.zeros(d, np.int64)
    for place, total in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    mean = sums / n
    covariance = products(distinct, lambda x: x - mean, d) / n
    if not np.trace(covariance):
        return spark.createDataFrame([], WHITENED)
    values, components = leading_components(covariance, k)
    with_variance = values > LEAST_VARIANCE * values[0]
    values, components = values[with_variance], components[with_variance]
    scaled = components.T / np.sqrt(values)
    m = len(values)
    error = float(np.abs(products(distinct, lambda x: (x - mean) @ scaled, m) / n - np.eye(m)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch["x"])
            if not len(x):
                continue
            fits = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2 < 2.0 ** 62
            deviation = pa.array(((n * x - sums) ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), m)
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, np.int64)), deviation.take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error))], names)

    names = [column.split()[0] for column in WHITENED.split(", ")]
    return (rows.where(F.size("x") == d).select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, WHITENED))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their four leading whitened components."""
    return whiten(table(spark, source_dir, "embeddings"))
