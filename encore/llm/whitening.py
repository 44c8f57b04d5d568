"""Whiten embedding vectors: uncorrelated components of equal spread, largest first.

The components come from the singular value decomposition of the centred vectors, found
by Golub-Kahan-Lanczos bidiagonalisation.  Each step multiplies the matrix X of centred
rows by a vector, and its transpose by the result; both products are made in one
distributed pass.  A left vector has an entry for every row, so it is never stored: it is
``X p`` for a short vector ``p``, and its products with earlier left vectors follow from
``p`` and ``X'Xp``.  All vectors are orthogonalised against all earlier ones.

Vectors are first rounded down to a grid.  Sums of grid points are exact, so the means
don't depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.session import read_table

COMPONENTS = 16
STEPS_PER_UNIT = 64
LARGEST_STEP = 2.0 ** 40
VECTORS_PER_BLOCK = 4096
SEED = 7

WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_points(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and the grid point ``x`` (long numbers of grid steps) of every usable vector.

    Null and empty vectors and those with null, non-finite or immense entries (from
    2**40 steps) are dropped, as are vectors of another than the commonest length.
    """
    steps = F.transform(vector_column, lambda c: c.cast("double") * STEPS_PER_UNIT)
    usable = F.forall("steps", lambda c: F.coalesce(F.abs(c) < LARGEST_STEP, F.lit(False))) & (F.size("steps") > 0)
    found = vectors.select(F.col(id_column).cast("long").alias("id"), steps.alias("steps")).where(usable)
    length = found.groupBy(F.size("steps").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return (found.where(F.size("steps") == (length.d if length else 0))
            .select("id", F.transform("steps", lambda c: F.floor(c)).alias("x")))


def _matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def distinct_blocks(points: DataFrame) -> DataFrame:
    """Each distinct grid point once, packed into matrices of the smallest type that holds them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                block = _matrix(batch.column("x").slice(start, VECTORS_PER_BLOCK))
                kind = next(k for k in ("<i2", "<i4", "<i8") if np.abs(block).max() <= np.iinfo(k).max)
                yield pa.RecordBatch.from_pydict({"kind": [kind], "n": [len(block)], "block": [block.astype(kind).tobytes()]})

    return saved(points.select("x").distinct().mapInArrow(pack, "kind string, n long, block binary"), "distinct-vectors")


def sum_over(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(block)``, a vector of fixed length, over all blocks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for dtype, n, block in zip(*(batch.column(c) for c in ("kind", "n", "block"))):
                total = total + part(np.frombuffer(block.as_buffer(), dtype.as_py()).reshape(n.as_py(), -1))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def bidiagonalize(product: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal right vectors V (as rows) and the upper bidiagonal B with X V' = U B.

    ``product(p)`` is X'Xp.  All ``size`` steps are taken, since fewer would miss
    components of equal spread.  Where the walk closes early, it goes on from a new
    direction.
    """
    rng = np.random.default_rng(SEED)
    right, left, images = (np.zeros((size, size)) for _ in range(3))  # images: X'X of the left vectors' short forms
    b = np.zeros((size, size))
    following, beta, scale = np.zeros(size), 0.0, 0.0
    for k in range(size):
        if not beta:
            following = rng.standard_normal(size)
        for _ in range(2):
            following = following - right[:k].T @ (right[:k] @ following)
        right[k] = following / np.linalg.norm(following)

        short = right[k] - beta * left[k - 1] if beta else right[k].copy()
        image = product(short)
        scale = max(scale, float(right[k] @ image))
        for _ in range(2):
            overlap = left[:k] @ image
            short, image = short - left[:k].T @ overlap, image - images[:k].T @ overlap
        square = float(short @ image)
        if square > 1e-15 * size * scale:
            b[k, k] = np.sqrt(square)
            left[k], images[k] = short / b[k, k], image / b[k, k]
        following = images[k] - b[k, k] * right[k]
        following = following - right[:k + 1].T @ (right[:k + 1] @ following)
        beta = float(np.linalg.norm(following))
        beta = beta if beta > 1e-13 * np.sqrt(scale) else 0.0
        if k + 1 < size:
            b[k, k + 1] = beta
    return right, b


@dataclass
class Whitening:
    """What maps a grid point to its whitened components."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # unit vectors, one per row
    deviations: np.ndarray  # standard deviation along each
    explained: np.ndarray  # share of all variance along each
    identity_error: float = 0.0

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - self.sums / self.n) @ self.components.T / self.deviations


def fit_whitening(points: DataFrame, n_components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct grid points ``x``; None if there are no points.

    Directions without any spread give no component.  The fit takes a pass over the
    distinct points for each dimension and four more.
    """
    blocks = distinct_blocks(points)
    totals = sum_over(blocks, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "long")
    if not len(totals):
        return None
    sums, n = totals[:-1], int(totals[-1])
    mean = sums / n
    variance = sum_over(blocks, lambda x: np.square(x - mean).sum(axis=0), "double").sum() / n

    def product(p: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ p)
        return sum_over(blocks, part, "double")

    right, b = bidiagonalize(product, len(sums))
    _, singular, rows = np.linalg.svd(b)
    kept = np.flatnonzero(singular[:n_components] > 1e-7 * singular[0])
    model = Whitening(n, sums, rows[kept] @ right, singular[kept] / np.sqrt(n),
                      singular[kept] ** 2 / n / variance if variance else singular[kept])
    if len(kept):
        covariance = sum_over(blocks, lambda x: (model.apply(x).T @ model.apply(x)).ravel(), "double") / n
        model.identity_error = float(np.abs(covariance - np.eye(len(kept)).ravel()).max())
    return model


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           n_components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, one row per vector and component.

    Returns ``id_column``; ``component`` from 1, by falling variance; ``n``, the number of
    distinct vectors that the fit used; ``deviation``, the squared distance from their mean
    in grid steps times n squared (null beyond 64 bits); ``whitened``; ``explained``, the
    component's share of all variance; and ``identity_error``, the largest difference of the
    whitened vectors' covariance from the identity.  Repeated rows come back as often as
    they came.  Equal vectors alone have no component and give no row.
    """
    points = grid_points(vectors, id_column, vector_column)
    model = fit_whitening(points, n_components)
    if model is None:
        return points.sparkSession.createDataFrame([], WHITENED).withColumnRenamed("id", id_column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.components)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column("x"))
            steps = model.n * x - model.sums
            exact = np.square(steps.astype(float)).sum(axis=1) < 2.0 ** 62
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": np.full(len(each), model.n),
                "deviation": pa.array(np.square(steps).sum(axis=1)[each], mask=~exact[each]),
                "whitened": model.apply(x).ravel(),
                "explained": np.tile(model.explained, len(x)),
                "identity_error": np.full(len(each), model.identity_error)})

    return points.mapInArrow(apply, WHITENED).withColumnRenamed("id", id_column)


def whiten_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
