"""Whitening of embeddings: project them on their principal components and scale these to variance 1.

The components are eigenvectors of the covariance. They are found by spectral divide and conquer: the
orthogonal polar factor of the covariance less a shift tells eigenvalues above the shift from those
below it, which splits the space in two, and each part again. The polar factor comes from dynamically
weighted Halley iterations (QDWH). The covariance is a small matrix; sums over rows are left to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import cut, embeddings
from sessionflow.llm.vectors import is_complete, matrix, whole_numbers

COMPONENTS = 16
# The driver holds a few matrices of this width and height, and tasks one each.
MAX_DIMENSIONS = 2_048
# Components with a smaller share of the variance are rounding errors and cannot be scaled.
SMALLEST_SHARE = 1e-12
EPSILON = float(np.finfo(float).eps)


def polar_factor(symmetric: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor: eigenvalues become 1 where positive and -1 where negative.

    `smallest` is a lower bound of the eigenvalues' magnitudes; each step chooses weights that raise it most.
    """
    size = len(symmetric)
    factor, smallest = symmetric / np.linalg.norm(symmetric), EPSILON / size
    for _ in range(20):
        square = smallest * smallest
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        a = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        step = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step, before = (step + step.T) / 2, factor
        factor, smallest = step, min(1.0, smallest * (a + b * square) / (1 + c * square))
        if smallest > 1 - 1e-12 and np.linalg.norm(factor - before) < np.cbrt(EPSILON):
            break
    return factor


def split_space(symmetric: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, the one with the larger eigenvalues first.

    The mean eigenvalue lies between the smallest and the largest, so it splits the space, unless it is
    an eigenvalue itself; then a value beside it is taken. The range of the projector is that of its
    products with random vectors, new ones for each value. The cleanest split found counts.
    """
    size = len(symmetric)
    mean = np.trace(symmetric) / size
    spread = np.linalg.norm(symmetric - mean * np.eye(size)) / size
    draw = np.random.default_rng(size)
    splits = []
    for aside in (0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75):
        projector = (polar_factor(symmetric - (mean + aside * spread) * np.eye(size)) + np.eye(size)) / 2
        above = min(max(round(np.trace(projector)), 1), size - 1)
        basis, _ = np.linalg.qr(projector @ draw.standard_normal((size, above)), mode="complete")
        upper, lower = basis[:, :above], basis[:, above:]
        splits.append((np.linalg.norm(lower.T @ symmetric @ upper), len(splits), upper, lower))
        if splits[-1][0] <= tolerance:
            break
    return min(splits)[2:]


def principal_axes(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    tolerance = EPSILON * np.linalg.norm(symmetric)
    values, axes, open_parts = [], [], [np.eye(len(symmetric))]
    while open_parts and len(values) < count:
        basis = open_parts.pop()
        part = basis.T @ symmetric @ basis
        part = (part + part.T) / 2
        size = len(part)
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= tolerance:
            values += list(np.diag(part))
            axes += list(basis.T)
        else:
            upper, lower = split_space(part, tolerance * size)
            open_parts += [basis @ lower, basis @ upper]
    return np.array(values[:count]), np.array(axes[:count]).reshape(-1, len(symmetric)).T


def summed(rows: DataFrame, width: int, statistic: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a matrix that `statistic` computes from a block of them.

    Every task adds up its blocks, and Spark adds the tasks' matrices entry by entry.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = statistic(matrix(batch.column(0), width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("vector").mapInArrow(per_task, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("at").collect()])


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each row and component: id, component, n, deviation, whitened, explained, identity_error.

    `rows` has `id` and `vector` (array of long); other columns are ignored, and so are null vectors.
    Every distinct vector counts once when the components are fitted, so copies have no weight; `n` is
    their number. `deviation` is the exact sum of squares of n * vector less the sum of all, as decimal.
    `explained` is the component's share of the variance. `identity_error` is how far the covariance of the
    whitened vectors is from the identity at most. A shorter vector counts as filled up with zeros.
    Repeated rows give repeated results. Components without variance are left out, so equal vectors only,
    or none, give an empty table.
    """
    rows = rows.select("id", "vector").where(F.col("vector").isNotNull())
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {width} dimensions; whitening takes {MAX_DIMENSIONS} at most")
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", missing))
    fit = cut(rows.select("vector").distinct())
    n = fit.count()
    sums = summed(fit, width, lambda block: block.sum(axis=0), "long") if n else np.zeros(width, dtype=np.int64)

    # Vectors are taken less the whole number next to their mean first: small whole numbers, whose
    # products add up exactly in any order.
    near = np.array([round(int(s) / max(n, 1)) for s in sums], dtype=np.int64)
    rest = (sums - n * near) / max(n, 1)

    def products(block: np.ndarray) -> np.ndarray:
        centred = (block - near).astype(float)
        return centred.T @ centred

    covariance = np.zeros((width, width))
    if n:
        covariance = summed(fit, width, products, "double").reshape(width, width) / n - np.outer(rest, rest)
    variance = float(np.trace(covariance))
    values, axes = principal_axes(covariance, components) if variance > 0 else (np.zeros(0), np.zeros((width, 0)))
    kept = values > SMALLEST_SHARE * variance
    values, scaled = values[kept], axes[:, kept] / np.sqrt(values[kept])

    def projected(block: np.ndarray) -> np.ndarray:
        return ((block - near) - rest) @ scaled

    def spread(block: np.ndarray) -> np.ndarray:
        white = projected(block)
        return white.T @ white

    error = 0.0
    if len(values):
        spreads = summed(fit, width, spread, "double").reshape(len(values), len(values)) / n
        error = float(np.abs(spreads - np.eye(len(values))).max())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = matrix(batch.column(1), width)
            apart = n * block - sums
            if float(np.abs(apart).max(initial=0)) ** 2 * width >= 2.0**62:
                apart = apart.astype(object)
            white = projected(block)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch([
                batch.column(0),
                pa.array([str(total) for total in (apart * apart).sum(axis=1)], pa.string()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
            ], names=["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    white = rows.mapInArrow(transform, f"id {kind}, deviation string, whitened array<double>")
    explained = F.array(*[F.lit(float(value / variance)) for value in values]).cast("array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding in whitened coordinates."""
    rows = embeddings(spark, data_dir).where(is_complete("embedding")).select(
        F.col("vec_id").alias("id"), whole_numbers("embedding", 64, offset=1_000_000).alias("vector")
    )
    return whiten(rows).withColumn("deviation", F.col("deviation").cast("long")).withColumnRenamed("id", "vec_id")
