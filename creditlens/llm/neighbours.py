"""Nearest neighbours of vectors by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (random signs and a Hadamard
transform, three times) and filed under the axis, with its sign, that it then lies
nearest to. Near vectors tend to share an axis. A query looks under its nearest axes
first. What it finds there limits how far its true neighbours can be, and a
simulation with random vectors that far away tells under how many further axes, in
several such tables, they may be filed. All vectors filed there are compared
exactly.

Widths are padded with zeros before the rotation. The number of axes grows with the
square root of the number of vectors, and so does the number of vectors per axis.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.vectors import matrices

TABLES = 2
#: Rows and queries that are compared at a time.
ROWS_PER_TILE = 4000
QUERIES_PER_TILE = 2000
#: Random neighbours of the simulation.
SAMPLES = 300
SEED = 20


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, which keeps lengths."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return rows / math.sqrt(size)


def turned(rows: np.ndarray, size: int, table: int) -> np.ndarray:
    """The rows, padded to `size`, after the pseudo-random rotation of a table."""
    signs = np.random.default_rng([SEED, size, table]).choice([-1.0, 1.0], (3, size))
    rows = np.hstack([rows, np.zeros((len(rows), size - rows.shape[1]))])
    for sign in signs:
        rows = hadamard(rows * sign)
    return rows


def nearest_axis(rows: np.ndarray) -> np.ndarray:
    """The axis nearest to each row: 0, 1, ... for the positive ones, then the
    negative ones."""
    axis = np.abs(rows).argmax(axis=1)
    return axis + rows.shape[1] * (rows[np.arange(len(rows)), axis] < 0)


def axis_ranks(rows: np.ndarray) -> np.ndarray:
    """How near each axis is to each row, from 0 for the nearest."""
    order = np.argsort(-np.hstack([rows, -rows]), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1])[None], axis=1)
    return ranks


def least_cosine(length: float, radius: float, shortest: float, longest: float) -> float:
    """The smallest cosine that a vector within `radius` of one of length `length`
    can have to it, if its own length lies between the given ones."""
    other = min(max(math.sqrt(max(length**2 - radius**2, 0)), shortest), longest)
    if not 0 < length * other < math.inf:
        return -1.0
    return max(-1.0, min(1.0, (length**2 + other**2 - radius**2) / (2 * length * other)))


class Search:
    """Chooses the axes under which each query looks."""

    def __init__(self, width: int, count: int, shortest: float, longest: float, recall: float):
        self.width, self.shortest, self.longest, self.recall = width, shortest, longest, recall
        self.size = 2 ** math.ceil(math.log2(max(width, math.sqrt(count), 2)))
        #: Axes of the first table that each query looks under at once.
        self.first = max(1, self.size // 8)

    def places(self, rows: np.ndarray) -> np.ndarray:
        """The axis of each row in each table; those of a table come together."""
        return np.stack([nearest_axis(turned(rows, self.size, t)) + 2 * self.size * t for t in range(TABLES)], axis=1)

    def first_axes(self, rows: np.ndarray) -> list[np.ndarray]:
        ranks = axis_ranks(turned(rows, self.size, 0))
        return [np.flatnonzero(r < self.first) for r in ranks]

    def more_axes(self, rows: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """The further axes for each query, given how far its neighbours are at
        most; a radius that isn't finite asks for all rows."""
        samples = np.random.default_rng(SEED).standard_normal((SAMPLES, self.width))
        queries = [turned(rows, self.size, t) for t in range(TABLES)]
        around = [turned(samples, self.size, t) for t in range(TABLES)]
        ranks = [axis_ranks(q) for q in queries]
        found = []
        for i, radius in enumerate(radii):
            depth = 2 * self.size
            if np.isfinite(radius):
                length = float(np.linalg.norm(rows[i]))
                cosine = least_cosine(length, radius, self.shortest, self.longest)
                unit = rows[i] / length
                along = samples @ unit
                across = math.sqrt(1 - cosine**2) / np.sqrt(np.maximum((samples**2).sum(axis=1) - along**2, 1e-12))
                best = np.full(SAMPLES, 2 * self.size)
                for t in range(TABLES):
                    points = np.outer(cosine - across * along, queries[t][i] / length) + across[:, None] * around[t]
                    best = np.minimum(best, ranks[t][i][nearest_axis(points)])
                depth = int(np.sort(best)[math.ceil(self.recall * SAMPLES) - 1]) + 1
            if depth * TABLES >= 2 * self.size:
                # All of the first table holds every row, and is no more work.
                found.append(np.flatnonzero(ranks[0][i] >= self.first))
            else:
                found.append(np.concatenate([np.flatnonzero((ranks[t][i] < depth) & (ranks[t][i] >= (0 if t else self.first)))
                                             + 2 * self.size * t for t in range(TABLES)]))
        return found


def _usable(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The places, rows and lengths of vectors that have a direction."""
    for places, rows in matrices(vectors):
        with np.errstate(over="ignore"):
            lengths = np.sqrt((rows**2).sum(axis=1))
        able = (lengths > 0) & np.isfinite(lengths)
        if able.any():
            yield places[able], rows[able], lengths[able]


def _extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, rows, lengths in _usable(batch.column(0)):
            yield pa.RecordBatch.from_pylist([
                {"width": rows.shape[1], "count": len(rows), "shortest": lengths.min(), "longest": lengths.max()}])


def _packed(rows: np.ndarray, places: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary()).take(pa.array(places))


def _filed(searches: dict[int, Search], tables: int):
    """Index rows: each vector once for each table."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows, _ in _usable(batch.column(1)):
                for start in range(0, len(rows), 1000):
                    part, ids = rows[start : start + 1000], places[start : start + 1000]
                    axes = searches[rows.shape[1]].places(part)[:, :tables]
                    each = np.repeat(np.arange(len(part)), tables)
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array(np.full(len(each), rows.shape[1], np.int32)), "axis": pa.array(axes.ravel()),
                        "vec_id": batch.column(0).take(pa.array(ids[each])), "vector": _packed(part, each)})

    return file


def _asked(searches: dict[int, Search]):
    """Query rows: each query once for each axis that it looks under. With a radius
    these are the further axes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radii = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
            for places, rows, _ in _usable(batch.column(1)):
                for start in range(0, len(rows) if rows.shape[1] in searches else 0, 100):
                    part, ids = rows[start : start + 100], places[start : start + 100]
                    search = searches[rows.shape[1]]
                    axes = search.first_axes(part) if (radii[ids] < 0).all() else search.more_axes(part, radii[ids])
                    each = np.repeat(np.arange(len(part)), [len(x) for x in axes])
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array(np.full(len(each), rows.shape[1], np.int32)),
                        "axis": pa.array(np.concatenate(axes).astype(np.int64)),
                        "vec_id": batch.column(0).take(pa.array(ids[each])), "vector": _packed(part, each),
                        "radius": pa.array(radii[ids[each]])})

    return ask


def _compare(k: int):
    def tile(rows: pa.Table) -> pa.Table:
        asking = rows.column("asking").to_numpy()
        ids = rows.column("vec_id").to_numpy()
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(ids), -1)
        order = np.argsort(ids[~asking], kind="stable")
        near, near_ids = vectors[~asking][order], ids[~asking][order]
        queries, query_ids, radii = vectors[asking], ids[asking], rows.column("radius").to_numpy()[asking]
        squares = (near**2).sum(axis=1)
        # An id with several vectors counts once, by the nearest.
        firsts = np.flatnonzero(np.diff(near_ids, prepend=near_ids[:1] - 1))
        found = []
        for start in range(0, len(queries) if len(near) else 0, 200):
            part = queries[start : start + 200]
            own = (part**2).sum(axis=1)
            rough = own[:, None] + squares - 2 * part @ near.T
            slack = 1e-9 * (own + squares.max())
            for i, (query, distances) in enumerate(zip(part, rough)):
                query_id, radius = query_ids[start + i], radii[start + i]
                distances[near_ids == query_id] = np.inf
                least = np.minimum.reduceat(distances, firsts) if len(firsts) < len(near_ids) else distances
                limit = np.partition(least, k - 1)[k - 1] if len(least) > k else np.inf
                if 0 <= radius < np.inf:
                    limit = min(limit, radius**2)
                some = np.flatnonzero((distances <= limit + slack[i]) & (distances < np.inf))
                exact = np.sqrt(((near[some] - query) ** 2).sum(axis=1))
                best = np.lexsort([near_ids[some], exact])
                best = best[np.sort(np.unique(near_ids[some][best], return_index=True)[1])][:k]
                found.append((np.full(len(best), query_id), near_ids[some][best], exact[best]))
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.array([], np.int64)] * 2 + [np.array([])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    return tile


def _found(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Compares queries with the rows under the same axes, in tiles of bounded size
    however many share an axis, and returns the k best of each tile."""
    sizes = filed.groupBy("width", "axis").agg(F.ceil(F.count("*") / ROWS_PER_TILE).alias("parts"))
    loads = asked.groupBy("width", "axis").agg(F.ceil(F.count("*") / QUERIES_PER_TILE).alias("turns"))
    tiles = sizes.join(loads, ["width", "axis"])
    one = F.lit(1).cast("long")

    def dealt(rows, own, others, asking, radius):
        at = F.pmod(F.xxhash64("vec_id"), F.col(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - one))
        return rows.join(tiles, ["width", "axis"]).select(
            "width", "axis", "vec_id", "vector", F.lit(asking).alias("asking"), radius.alias("radius"), at.alias(own), every.alias(others))

    both = dealt(filed, "parts", "turns", False, F.lit(0.0)).unionByName(dealt(asked, "turns", "parts", True, F.col("radius")))
    return both.groupBy("width", "axis", "parts", "turns").applyInArrow(_compare(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.95) -> DataFrame:
    """The `k` vectors nearest to each query by Euclidean distance.

    Both tables have vec_id and embedding, an array of numbers. Returns query_id,
    rank (from 1; equally near ones by vec_id), vec_id and score, the distance in
    double precision. A query never finds its own vec_id. Each of a query's true
    neighbours is found with a probability of about `recall` or more, whatever the
    number of vectors; a query that finds fewer than `k` at first looks everywhere.

    Null, empty and zero vectors, those with null or non-finite components, rows
    without vec_id and queries of a width that no vector has take no part. Only
    vectors of equal width are compared. A vec_id with several vectors counts once,
    by the nearest, also as a query.
    """
    given = [x.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL") for x in (queries, vectors)]
    extents = given[1].select("embedding").mapInArrow(_extent, "width long, count long, shortest double, longest double").groupBy(
        "width").agg(F.sum("count").alias("count"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest")).collect()
    searches = {r["width"]: Search(*r, recall) for r in extents}
    filed = "width int, axis long, vec_id long, vector binary"

    def asked(rows):
        return rows.mapInArrow(_asked(searches), f"{filed}, radius double")

    first = _best(_found(given[1].mapInArrow(_filed(searches, 1), filed), asked(given[0].withColumn("radius", F.lit(-1.0))), k), k).checkpoint()
    radii = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("radius"))
    again = given[0].join(radii, "vec_id", "left").select("vec_id", "embedding", F.coalesce("radius", F.lit(math.inf)).alias("radius"))
    more = _found(given[1].mapInArrow(_filed(searches, TABLES), filed), asked(again), k)
    return _best(more.unionByName(first.drop("rank")), k).select("query_id", "rank", "vec_id", "score")
