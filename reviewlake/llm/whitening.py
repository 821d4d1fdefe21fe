"""Whitening of embeddings, with a covariance made of squares only.

For two dimensions, Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b).  So sums of
squares, one for every dimension and one for the sum of every pair of them,
hold the whole covariance.  Components are turned into integers first, which
makes these sums exact: they don't depend on how rows are spread over tasks.
The sums are as many as there are pairs of dimensions, however many rows there
are; the eigenvectors of the small matrix are found on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.staging import stage
from reviewlake.llm.vectors import complete_vectors, matrix

SCALE, SHIFT = 1024, 100_000
#: Rows whose pair sums are squared at once.
BLOCK = 4096
#: Directions with less than this share of the variance have none but rounding.
LEAST_SHARE = 1e-11


def as_integers(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * value) + SHIFT``: 64-bit integers, or Python's own where
    those may not be large enough."""
    scaled = np.floor(values * SCALE)
    if len(scaled) and np.abs(scaled).max() >= 2**53:
        return np.array([[int(x) + SHIFT for x in row] for row in scaled], object)
    return scaled.astype(np.int64) + SHIFT


def exact(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """``values``, as Python integers if ``factor`` times the sum of their
    squares may not fit in 64 bits."""
    most = max(map(abs, (int(values.max()), int(values.min())))) if values.size else 0
    return values if values.dtype != object and factor * most**2 < 2**62 else values.astype(object)


def sums(rows: DataFrame, vector: str, of) -> list[int]:
    """Exact column sums over all rows of the integer matrices that ``of``
    makes of blocks of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + of(batch.column(0))
        if not isinstance(total, int):
            values = pa.array([str(int(x)) for x in total])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values))), values], names=["at", "value"])

    added = rows.select(vector).mapInArrow(partial, "at long, value string")
    total = F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
    return [int(r["total"]) for r in added.groupBy("at").agg(total).orderBy("at").collect()]


def squares(column: pa.Array, size: int, centre: np.ndarray) -> np.ndarray:
    """Column sums of the centred values, of their squares, and of the squared
    sums of every pair of dimensions."""
    total = 0
    for start in range(0, len(column), BLOCK):
        values = exact(as_integers(matrix(column[start : start + BLOCK], size)) - centre, factor=4 * BLOCK)
        pairs = [((values[:, i : i + 1] + values[:, i + 1 :]) ** 2).sum(axis=0) for i in range(size)]
        total = total + np.concatenate([values.sum(axis=0), (values**2).sum(axis=0), *pairs]).astype(object)
    return total


@dataclass(frozen=True)
class Whitener:
    """``n`` vectors were fitted; ``totals`` are their sums by dimension."""

    n: int
    totals: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - totals``, exactly."""
        fits = self.n * max(map(abs, (int(x.max()), int(x.min())))) < 2**62 if x.size else True
        return (x if x.dtype != object and fits else x.astype(object)) * self.n - np.array(self.totals, x.dtype if fits else object)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) / self.n @ self.directions / np.sqrt(self.variances)


def covariance(n: int, size: int, found: list[int]) -> np.ndarray:
    """The covariance from the sums of ``squares``, exact but for one rounding."""
    first, own, both = found[:size], found[size : 2 * size], iter(found[2 * size :])
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = (n * own[i] - first[i] ** 2) / n**2
        for j in range(i + 1, size):
            # n² times Var(i + j), Var(i) and Var(j).
            variances = n * next(both) - (first[i] + first[j]) ** 2, n * own[i] - first[i] ** 2, n * own[j] - first[j] ** 2
            out[i, j] = out[j, i] = (variances[0] - variances[1] - variances[2]) / (2 * n**2)
    return out


def fit_whitening(rows: DataFrame, size: int, vector: str = "embedding", components: int = 8) -> Whitener:
    """The ``components`` directions of largest variance of ``rows``, which have
    complete vectors of ``size`` components.  Directions without variance are
    left out, so there may be fewer, or none."""
    counted = sums(rows, vector, lambda c: np.append(as_integers(matrix(c, size)).astype(object).sum(axis=0), len(c)))
    *totals, n = counted or [0] * (size + 1)
    if not n:
        return Whitener(0, totals, np.empty((size, 0)), np.empty(0), np.empty(0))
    centre = np.array([round(s / n) for s in totals])
    values, directions = np.linalg.eigh(covariance(n, size, sums(rows, vector, lambda c: squares(c, size, centre))))
    values, directions = values[::-1], directions[:, ::-1]
    kept = np.flatnonzero(values > LEAST_SHARE * max(values.sum(), 0))[:components]
    return Whitener(n, totals, directions[:, kept], values[kept], values[kept] / values.sum())


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """``(key, n, deviation, whitened, explained, identity_error)`` of every row
    with a complete vector (see ``vectors.complete_vectors``).

    ``whitened`` are the row's coordinates along the ``components`` directions
    of largest variance, scaled to variance 1, ``explained`` the directions'
    shares of all variance.  ``deviation`` is the exact squared distance of
    ``n`` times the integer vector from the sum of all ``n``.
    ``identity_error`` is how far the covariance of all whitened rows is from
    the identity at most.  Rows that repeat count one by one; a null key is kept.
    If all vectors are equal, or there is only one, ``whitened`` is empty.
    Components may be as large as a thousand million; where sums get too large
    for 38 digits, the job fails instead of rounding."""
    usable, size = complete_vectors(rows, key, vector)
    usable = stage(usable, "whitening_vectors")
    model = fit_whitening(usable, size, vector, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(as_integers(matrix(batch.column(1), size)))
            deviation = (exact(centred, factor=size) ** 2).sum(axis=1)
            columns = [batch.column(0), pa.array([str(int(d)) for d in deviation], pa.string())]
            columns.append(pa.array(list(model.project(centred)), pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "deviation", "whitened"])

    kind = usable.schema[key].dataType.simpleString()
    out = stage(usable.mapInArrow(apply, f"key {kind}, deviation string, whitened array<double>"), "whitened")
    return out.select(
        F.col("key").alias(key),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(identity_error(out, len(model.variances))).alias("identity_error"),
    )


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the rows' covariance minus the identity."""
    value = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    entries = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i, j in pairs]
    found = whitened.agg(*entries).first() if entries else []
    return max((e for e in found if e is not None), default=0.0)
