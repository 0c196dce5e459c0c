"""Whiten embeddings by their leading principal components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X: each step multiplies Xv and then X^T u over all rows, and keeps two
short bases orthogonal. Left vectors u have an entry per row, but each is X times
a vector as wide as a row, so these are kept instead and no row stores anything
between steps. The singular vectors of the small bidiagonal matrix give the components.

Entries are turned into whole numbers first, so that sums and distances from the
mean are exact whatever the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.kept import write_once

COMPONENTS = 8
#: An entry c counts as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Steps end once the wanted components leave a residual of at most this share of the largest deviation.
RESIDUAL = 1e-15
#: Deviations of at most this share of the largest are rounding errors.
ZERO = 1e-12
#: Entries of larger size are treated like infinite ones, so that sums stay exact.
MOST = 2.0**40


class Centre(NamedTuple):
    """The number of vectors, the exact sum of each dimension, and the mean as a whole number and a rest."""

    n: int
    sums: list[int]
    whole: np.ndarray
    rest: np.ndarray


class Components(NamedTuple):
    """Unit vectors in columns, their variances, and the variance of all dimensions together."""

    vectors: np.ndarray
    variances: np.ndarray
    total: float


def whole_entries(vector: Column) -> Column:
    """The entries as whole numbers; null for a null vector or one with a null, non-finite or huge entry."""
    real = vector.cast("array<double>")
    finite = F.forall(real, lambda c: F.coalesce(F.abs(c) <= MOST, F.lit(False)))
    return F.when(finite, F.transform(real, lambda c: F.floor(c * SCALE) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type) -> list:
    """The sum over all rows of what `measure` returns for blocks of them: one short list per task is shuffled."""
    spark_kind, arrow_kind = ("long", pa.int64()) if kind is int else ("double", pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total, arrow_kind)], names=["at", "value"])

    parts = vectors.select("x").mapInArrow(run, f"at int, value {spark_kind}")
    return [row.value for row in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]


def find_centre(vectors: DataFrame) -> Centre:
    """The exact mean of the vectors `x`."""
    *sums, n = _add_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)), int) or [0]
    whole = [(2 * s + n) // (2 * n) for s in sums]
    rest = [(s - n * w) / n for s, w in zip(sums, whole, strict=True)]
    return Centre(n, sums, np.array(whole, np.int64), np.array(rest))


def find_components(vectors: DataFrame, centre: Centre, k: int = COMPONENTS, seed: int = 3) -> Components:
    """The k directions in which the vectors `x` vary most, fewer if they span fewer.

    Every step costs one pass over the vectors. There are at most as many steps
    as dimensions, after which the result is complete.
    """
    width = len(centre.sums)
    none = Components(np.empty((width, 0)), np.empty(0), 0.0)
    if not centre.n or not width:
        return none
    whole, rest = centre.whole, centre.rest
    centred = lambda x: (x - whole) - rest
    total = sum(_add_up(vectors, lambda x: (centred(x) ** 2).sum(axis=0), float))
    if not total:
        return none
    random = np.random.default_rng(seed)
    right, left, images = [_orthogonal([], random.standard_normal(width))], [], []
    alphas, betas, fresh, restarted = [], [], True, False
    while True:
        # u = X w is Xv less its part along the earlier u; their images X^T u give that part without another pass.
        w = right[-1]
        for _ in range(2):
            for earlier, image in zip(left, images, strict=True):
                w = w - (image @ w) * earlier
        image = np.array(_add_up(vectors, lambda x: centred(x).T @ (centred(x) @ w), float))
        alpha = np.sqrt(max(w @ image, 0.0))
        flat = alpha <= ZERO * np.sqrt(total)
        if flat and fresh:
            break  # A random direction outside all others shows no variance, so there is none left.
        alphas.append(0.0 if flat else alpha)
        left.append(0 * w if flat else w / alpha)
        images.append(0 * w if flat else image / alpha)
        if len(right) == width:
            break
        ahead = images[-1]
        for _ in range(2):
            for other in right:
                ahead = ahead - (other @ ahead) * other
        beta = np.linalg.norm(ahead)
        u, deviations, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        if not restarted and len(alphas) > k and beta * np.abs(u[-1, :k]).max() <= RESIDUAL * deviations[0]:
            break
        fresh = beta <= ZERO * deviations[0]
        if fresh:
            # The steps have gone through a part of the space that X maps into itself: go on outside it.
            restarted, beta, ahead = True, 0.0, random.standard_normal(width)
        betas.append(beta)
        right.append(_orthogonal(right, ahead))
    _, deviations, vt = np.linalg.svd(np.diag(alphas) + np.diag(betas[: len(alphas) - 1], 1))
    deviations = deviations[:k][deviations[:k] > ZERO * deviations[0]]
    found = np.stack(right[: len(alphas)], axis=1) @ vt[: len(deviations)].T
    return Components(found / np.linalg.norm(found, axis=0), deviations**2 / centre.n, total / centre.n)


def _orthogonal(basis: list[np.ndarray], vector: np.ndarray) -> np.ndarray:
    """The unit vector along what the basis leaves of `vector`; taken out twice, as rounding keeps a part the first time."""
    for _ in range(2):
        for other in basis:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def _identity_error(vectors: DataFrame, whiten: Callable[[np.ndarray], np.ndarray], n: int, k: int) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = whiten(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = np.array(_add_up(vectors, moments, float)) / n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whiten_embeddings(rows: DataFrame, k: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector along each of the k leading components, in units of its standard deviation there.

    Returns (id, component, n, deviation, whitened, explained, identity_error),
    one row per vector and component: the number of vectors, the exact sum of
    (n * x - sum of x)^2 over the dimensions, the whitened coordinate, the
    component's share of all variance, and how far the covariance of the
    whitened vectors is from the identity. `deviation` is null where it exceeds 64 bits.

    Null vectors and those with a null, non-finite or huge entry are left out,
    and so are vectors of another length than most. Repeated rows count each.
    There are fewer components if the vectors span fewer directions, and no
    rows if all vectors are equal or none is left.
    """
    named = rows.select(F.col(id_column).alias("id"), whole_entries(F.col(vector_column)).alias("x"))
    vectors = write_once(named.where("x IS NOT NULL"), "embeddings")
    usual = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    vectors = vectors.where(F.size("x") == (usual.width if usual else 0))
    centre = find_centre(vectors)
    found = find_components(vectors, centre, k)
    k, n, sums = len(found.variances), centre.n, np.array(centre.sums, np.int64)
    scaled, share = found.vectors / np.sqrt(found.variances), found.variances / (found.total or 1.0)
    whiten = lambda x: ((x - centre.whole) - centre.rest) @ scaled
    error = _identity_error(vectors, whiten, n, k) if k else 0.0
    id_type = vectors.schema["id"].dataType.simpleString()
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            x = _matrix(batch.column(1))
            apart = n * x - sums
            far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((apart**2).sum(axis=1), mask=far)
            each = np.repeat(np.arange(len(x)), k)
            columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(each), n), deviation.take(pa.array(each)),
                       whiten(x).ravel(), np.tile(share, len(x)), np.full(len(each), error)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(each)), *map(pa.array, columns)], names=names)

    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(run, schema).withColumnRenamed("id", id_column)
