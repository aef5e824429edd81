"""Neighbour search, clustering and whitening of vectors against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from creditlens.llm.clustering import cluster_report, cluster_vectors
from creditlens.llm.neighbours import hadamard, nearest_neighbours
from creditlens.llm.whitening import eigen, pivoted_cholesky, whiten

WIDTH = 8
SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, rank int"


@pytest.fixture(scope="module")
def vectors():
    """Grouped vectors of several lengths, with ties, copies and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, WIDTH))
    rows = [(i, (centres[i % 6] + rng.standard_normal(WIDTH) * 0.4).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    odd = [None, [], [0.0] * WIDTH, [1.0] * (WIDTH - 1) + [None], [math.nan] + [1.0] * (WIDTH - 1), [math.inf] * WIDTH, [1.0, 2.0]]
    return rows + [(2000 + 100 * i, x) for i, x in enumerate(odd)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(5)


def usable(rows, width=WIDTH):
    return {i: np.array(x, float) for i, x in rows if x and len(x) == width and None not in x and np.isfinite(x).all()}


def test_neighbours_equal_all_pairs(spark, vectors):
    given = table(spark, vectors)
    found = {}
    for r in sorted(nearest_neighbours(given.where("vec_id % 20 = 0"), given, k=5).collect()):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    able = {i: x for i, x in usable(vectors).items() if x.any()}
    wanted = {q: sorted((float(np.sqrt(((x - able[q]) ** 2).sum())), i) for i, x in able.items() if i != q)[:5] for q in able if q % 20 == 0}
    assert found.keys() == wanted.keys()
    hits = [len({i for _, i in found[q]} & {i for _, i in wanted[q]}) for q in wanted]
    assert sum(hits) >= 0.9 * 5 * len(wanted)
    for q, rows in found.items():
        assert len(rows) == 5 and rows == sorted(rows)
        assert all(score == pytest.approx(np.linalg.norm(able[i] - able[q])) for score, i in rows)
    copies = found[1000]
    assert [i for _, i in copies] == [7, 1001, 1002, 1003, 1004] and copies[0][0] == 0


def test_neighbours_of_few_and_no_vectors(spark, vectors):
    few = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0]), (2, [0.0, 2.0]), (None, [1.0, 0.0]), (100, [5.0])]
    found = nearest_neighbours(table(spark, few).where("vec_id % 100 = 0"), table(spark, few)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2.0), (0, 2, 2, math.sqrt(5))]
    assert nearest_neighbours(table(spark, few), table(spark, few).limit(0)).count() == 0


def test_hadamard_keeps_products():
    rows = np.random.default_rng(1).standard_normal((4, 16))
    assert np.allclose(hadamard(rows) @ hadamard(rows).T, rows @ rows.T)
    assert np.allclose(hadamard(hadamard(rows)), rows)


def plain_clusters(rows, clusters, rounds):
    points = {i: np.floor(x * 64).astype(int).tolist() for i, x in usable(rows).items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids)) for i, x in points.items()}

    for _ in range(rounds):
        places = assign()
        for j in range(len(centroids)):
            members = [points[i] for i, (_, k) in places.items() if k == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


@pytest.mark.parametrize("clusters, rounds", [(5, 3), (16, 8), (1, 2)])
def test_clusters_equal_a_plain_loop(spark, vectors, clusters, rounds):
    wanted, centroids = plain_clusters(vectors, clusters, rounds)
    found = cluster_report(*cluster_vectors(table(spark, vectors), clusters, rounds, WIDTH)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        assert r.inertia == sum(d for d, _ in wanted.values())
        assert r.cluster_inertia == sum(d for d, j in wanted.values() if j == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_odd_tables(spark):
    rows = [(1, [1e30] * 2), (2, [-1e30] * 2), (2, [-1e30] * 2), (3, [0.5, 0.5])]
    found = cluster_report(*cluster_vectors(table(spark, rows), 16, 3, 2))
    assert sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0), (2, 0), (3, 0)]
    assert cluster_report(*cluster_vectors(table(spark, rows), 16, 3, 5)).count() == 0


def test_factors_and_rotations():
    rng = np.random.default_rng(2)
    for size, rank in ((1, 1), (7, 7), (8, 3), (64, 64), (5, 0)):
        half = rng.standard_normal((size, rank)) * 10.0 ** -np.arange(rank).clip(max=5)
        a = half @ half.T
        factor = pivoted_cholesky(a)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, a)
        values, columns = eigen(a)
        assert np.allclose(columns.T @ columns, np.eye(rank), atol=1e-9)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:rank], rtol=1e-6)
        assert np.allclose(columns * values @ columns.T, a)


def test_whitening_equals_an_eigendecomposition(spark, vectors):
    rows = vectors + [(0, vectors[0][1])]
    found = whiten(table(spark, rows), 3).collect()
    kept = [(i, x) for i, x in rows if x and None not in x and np.isfinite(x).all() and len(x) == WIDTH]
    whole = np.floor(np.array([x for _, x in kept]) * 64).astype(np.int64) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(kept))
    wanted = centred @ columns[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    deviations = ((len(kept) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 3 * len(kept)
    for component in (1, 2, 3):
        mine = sorted((r.vec_id, r.whitened) for r in found if r.component == component)
        theirs = sorted(zip([i for i, _ in kept], wanted[:, component - 1]))
        sign = np.sign(mine[0][1] * theirs[0][1])
        assert np.allclose([x for _, x in mine], sign * np.array([x for _, x in theirs]), atol=1e-8)
    assert {(r.vec_id, r.deviation) for r in found} == {(i, int(d)) for (i, _), d in zip(kept, deviations)}
    assert {r.n for r in found} == {len(kept)} and max(r.identity_error for r in found) < 1e-9
    assert {round(r.explained, 9) for r in found} == {round(x, 9) for x in values[::-1][:3] / values.sum()}


def test_whitening_of_odd_tables(spark):
    copies = [(i, [1.0, 2.0]) for i in range(3)]
    assert whiten(table(spark, copies)).count() == 0
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(4)]
    found = whiten(table(spark, line + copies)).collect()
    assert {(r.component, r.n, round(r.explained, 9)) for r in found} == {(1, 4, 1.0)} and len(found) == 4
    assert whiten(table(spark, copies).limit(0)).count() == 0
