"""Whitening of vectors: their principal components, each scaled to variance 1.

Spark adds up the scatter of the centred vectors, a matrix of the vectors' width
squared. A pivoted Cholesky factor of it is turned by one-sided Jacobi rotations
until its columns are orthogonal: their lengths then give the eigenvalues, their
directions the components, without ever squaring the factor again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.vectors import matrices

#: Components are counted in steps of 1/64.
STEPS = 64
#: Scaled components beyond this are set to it, so that sums stay exact.
LARGEST = 2**31


@dataclass
class Fit:
    """What whitening needs to know of all vectors of one width."""

    n: int
    sums: np.ndarray
    components: np.ndarray | None = None
    eigenvalues: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """The distance of each entry from its mean; the numerators are exact."""
        return (self.n * whole - self.sums) / self.n

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ self.components / np.sqrt(self.eigenvalues)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """The factor f with f @ f.T = a, which is lower triangular once its rows are
    put in the order of their pivots. It has as many columns as `a` has rank."""
    rest, columns = np.diag(a).astype(float), []
    least = len(a) * np.finfo(float).eps * max(rest.max(initial=0), 0)
    while len(columns) < len(a) and rest.max() > least:
        pivot = int(rest.argmax())
        column = a[:, pivot] - sum((c[pivot] * c for c in columns), np.zeros(len(a)))
        column = np.where(rest > -np.inf, column, 0) / np.sqrt(rest[pivot])
        column[pivot] = np.sqrt(rest[pivot])
        rest = rest - column**2
        rest[pivot] = -np.inf
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotates pairs of columns until all are orthogonal. Each step turns disjoint
    pairs at once, and the pairs of a sweep meet as in a round-robin tournament."""
    size = factor.shape[1]
    work = np.hstack([factor, np.zeros((len(factor), size % 2))])
    order = np.arange(work.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = work[:, i], work[:, j]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > 1e-16 * np.sqrt(xx * yy)
            worst = max(worst, np.max(np.abs(xy[turn]) / np.sqrt(xx * yy)[turn], initial=0))
            half = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(half, 1)), 0)
            cosine = 1 / np.hypot(tangent, 1)
            work[:, i], work[:, j] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return work


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues above zero of a covariance matrix, largest first, and their
    unit eigenvectors as columns. Each eigenvector's largest entry is positive."""
    columns = orthogonal_columns(pivoted_cholesky(a))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 1e-7 * lengths.max(initial=0)]
    vectors = columns[:, order] / lengths[order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else 1
    return lengths[order] ** 2, vectors * signs


def _whole(rows: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(rows * STEPS), -LARGEST, LARGEST).astype(np.int64)


def _totals(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Adds up over all vectors, by width, what `measure` returns for the rows of a
    batch. Each task sends one sum per width."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in matrices(batch.column(0)):
                width = rows.shape[1]
                totals[width] = totals.get(width, 0) + measure(width, _whole(rows)).ravel()
        for width, total in totals.items():
            yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "total": pa.array([total.tolist()])})

    found = vectors.select("embedding").mapInArrow(add, f"width int, total array<{kind}>").select(
        "width", F.posexplode("total")).groupBy("width", "pos").agg(F.sum("col").alias("sum")).orderBy("width", "pos").collect()
    totals: dict[int, list] = {}
    for r in found:
        totals.setdefault(r["width"], []).append(r["sum"])
    return {width: np.array(total) for width, total in totals.items()}


def fit_whitening(embeddings: DataFrame, components: int = 32) -> dict[int, Fit]:
    """The whitening of the vectors of each width, by up to `components`
    components. Three passes over the vectors: sums, scatter and a test of the
    result; only sums over all vectors reach the driver."""
    counts = _totals(embeddings, lambda width, rows: np.append(rows.sum(axis=0), len(rows)), "bigint")
    fits = {width: Fit(int(total[-1]), total[:-1]) for width, total in counts.items()}

    def scatter(width, rows):
        rows = fits[width].centred(rows)
        return rows.T @ rows

    for width, total in _totals(embeddings, scatter, "double").items():
        fit = fits[width]
        covariance = total.reshape(width, width) / fit.n
        covariance = (covariance + covariance.T) / 2
        values, vectors = eigen(covariance)
        fit.eigenvalues, fit.components = values[:components], vectors[:, :components]
        fit.explained = fit.eigenvalues / np.trace(covariance) if len(values) else values

    def moments(width, rows):
        rows = np.hstack([fits[width].whitened(rows), np.ones((len(rows), 1))])
        return rows.T @ rows

    for width, total in _totals(embeddings, moments, "double").items():
        fit, size = fits[width], len(fits[width].eigenvalues)
        total = total.reshape(size + 1, size + 1) / fit.n
        mean = total[:-1, -1]
        fit.identity_error = float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max(initial=0))
    return fits


def _deviations(differences: np.ndarray) -> pa.Array:
    largest = int(np.abs(differences).max(initial=0))
    if largest**2 * differences.shape[1] < 2**63:
        return pa.array((differences**2).sum(axis=1))
    exact = (differences.astype(object) ** 2).sum(axis=1)
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's leading principal components, scaled to variance 1.

    `embeddings` has vec_id and embedding, an array of numbers. An entry c becomes
    the whole number x = floor(64 * c) + 1,000,000, though no result depends on
    what is added. Returns one row per vector and
    component: vec_id, component (from 1, by falling variance), n (vectors in the
    fit), deviation (the sum over dimensions of (n*x - sum of x)^2; null where it
    passes a long), whitened (the centred vector on the component, over the
    component's standard deviation), explained (the component's share of all
    variance) and identity_error (the largest absolute entry of the whitened
    vectors' covariance minus the identity).

    Null and empty vectors and those with null or non-finite entries are left out.
    Vectors of each width have a fit of their own. Vectors that span fewer
    dimensions than `components`, such as copies of one, have only as many
    components. Repeated rows each count and each return rows. Values of 64 * c
    beyond 2^31 count as 2^31.
    """
    given = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fits = fit_whitening(given, components)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in matrices(batch.column(1)):
                fit, whole = fits[rows.shape[1]], _whole(rows)
                size = len(fit.eigenvalues)
                each, n = np.repeat(np.arange(len(places)), size), len(places) * size
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0).take(pa.array(places[each])),
                    "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(places))),
                    "n": pa.array(np.full(n, fit.n)),
                    "deviation": _deviations(fit.n * whole - fit.sums).take(pa.array(each)),
                    "whitened": pa.array(fit.whitened(whole).ravel()),
                    "explained": pa.array(np.tile(fit.explained, len(places))),
                    "identity_error": pa.array(np.full(n, fit.identity_error))})

    return given.mapInArrow(rows_of, "vec_id long, component int, n long, deviation long, whitened double, "
                                     "explained double, identity_error double")
