"""Clusters vectors around centroids, with heaps of bounds that save distances.

Vectors stay in blocks of bounded size. For each vector, its block knows how much
farther the second-nearest centroid is than its own. When centroids move, this gap
shrinks by no more than they moved. So each cluster of a block has a heap of its
vectors by gap, offset by how far centroids have moved in total: after each round
only the vectors at the top, whose gap has run out, are taken off and measured
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.vectors import matrices

#: Components are counted in steps of 1/64.
STEPS = 64
ROWS_PER_BLOCK = 4096
#: Scaled components beyond this are set to it, so that squared distances fit a long.
LARGEST = 2**27
#: Gaps count as run out this early, so that rounding can't hide a tie.
SLACK = 1e-5

BLOCK = "ids array<long>, vectors binary, nearest binary, keys binary, changes array<long>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids))
    if 4 * largest**2 * vectors.shape[1] < 2**53:
        a, b = vectors.astype(float), centroids.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Some vectors in the order of their heaps: by cluster, then by rising key.

    A vector's key is its gap plus the movement its cluster had seen when it was
    measured, so it needs no change while the vector stays. A sorted list is a heap
    whose top entries are a prefix.
    """

    def __init__(self, ids: pa.Array, vectors: np.ndarray, nearest: np.ndarray, keys: np.ndarray):
        self.ids, self.vectors, self.nearest, self.keys = ids, vectors, nearest, keys

    @classmethod
    def new(cls, ids: pa.Array, vectors: np.ndarray) -> Block:
        for kind in (np.int8, np.int16, np.int32):
            if np.abs(vectors).max(initial=0) <= np.iinfo(kind).max:
                vectors = vectors.astype(kind)
                break
        return cls(ids, vectors, np.full(len(ids), -1, np.int32), np.zeros(len(ids)))

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, width: int) -> Block:
        ids = batch.column(0)[row].values
        vectors, nearest, keys = (batch.column(i)[row].as_py() for i in (1, 2, 3))
        vectors = np.frombuffer(vectors, f"i{len(vectors) // (len(ids) * width)}").reshape(-1, width)
        return cls(ids, vectors, np.frombuffer(nearest, np.int32), np.frombuffer(keys))

    def written(self, changes: np.ndarray) -> pa.RecordBatch:
        """The block as a row, its heaps in order again."""
        order = np.lexsort([self.keys, self.nearest])
        ids = self.ids.take(pa.array(order))
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            *(pa.array([x[order].tobytes()]) for x in (self.vectors, self.nearest, self.keys)),
            pa.array([changes.ravel().tolist()], pa.list_(pa.int64()))], names=["ids", "vectors", "nearest", "keys", "changes"])

    def assign(self, centroids: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Moves vectors to their nearest centroids, the first of equally near ones,
        and returns how each cluster's sums and count change. `moved` is how much
        the gaps of each cluster have shrunk at most since the start."""
        ends = np.searchsorted(self.nearest, np.arange(len(centroids) + 1))
        expired = [np.arange(a, a + np.searchsorted(self.keys[a:b], moved[j] + SLACK, side="right"))
                   for j, (a, b) in enumerate(zip(ends, ends[1:]))]
        popped = np.concatenate([np.arange(ends[0]), *expired])
        vectors, before = self.vectors[popped].astype(np.int64), self.nearest[popped]
        squares = squared_distances(vectors, centroids)
        after, rows = squares.argmin(axis=1), np.arange(len(popped))
        distances = np.sqrt(squares)
        own = distances[rows, after]
        distances[rows, after] = np.inf
        self.nearest, self.keys = self.nearest.copy(), self.keys.copy()
        self.nearest[popped] = after
        self.keys[popped] = distances.min(axis=1) - own + moved[after]
        changes = np.zeros((len(centroids), vectors.shape[1] + 1), np.int64)
        for j in range(len(centroids)):
            for sign, members in ((1, after == j), (-1, before == j)):
                changes[j] += sign * np.append(vectors[members].sum(axis=0), members.sum())
        return changes


def _blocks(width: int):
    """Gathers the vectors of a task into blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for places, found in matrices(batch.column(1)):
                for start in range(0, len(places) if found.shape[1] == width else 0, ROWS_PER_BLOCK):
                    part = slice(start, start + ROWS_PER_BLOCK)
                    ids.append(batch.column(0).take(pa.array(places[part])))
                    rows.append(np.clip(np.floor(found[part] * STEPS), -LARGEST, LARGEST).astype(np.int64))
                    held += len(ids[-1])
                    if held >= ROWS_PER_BLOCK:
                        yield Block.new(pa.concat_arrays(ids), np.concatenate(rows)).written(np.array([]))
                        ids, rows, held = [], [], 0
        if held:
            yield Block.new(pa.concat_arrays(ids), np.concatenate(rows)).written(np.array([]))

    return gather


def _round(centroids: np.ndarray, moved: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row, centroids.shape[1])
                yield block.written(block.assign(centroids, moved))

    return assign


def _members(centroids: np.ndarray):
    """One row per vector with its exact squared distance from its centroid."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row, centroids.shape[1])
                apart = block.vectors.astype(np.int64) - centroids[block.nearest]
                yield pa.RecordBatch.from_arrays(
                    [block.ids, pa.array(block.nearest), pa.array((apart**2).sum(axis=1))], names=["vec_id", "cluster", "distance"])

    return unpack


def first_centroids(embeddings: DataFrame, clusters: int, width: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    found = embeddings.where(
        (F.size("embedding") == width) & F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "embedding").orderBy("hash", "embedding").limit(clusters)
    rows = np.array([r["embedding"] for r in found.collect()], float).reshape(-1, width)
    return np.clip(np.floor(rows * STEPS), -LARGEST, LARGEST).astype(np.int64)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the centroids.

    `embeddings` has vec_id and embedding, an array of numbers, of which each
    component c becomes the whole number floor(64 * c). Returns one row per vector
    with vec_id, cluster and distance (squared, to its centroid), and the centroids
    as whole numbers, one row each. In each round every vector goes to its nearest
    centroid, the first of equally near ones; then each centroid becomes the mean of
    its vectors, rounded down, or stays if it has none. Vectors are assigned once
    more at the end. All of this is exact whole-number arithmetic.

    The first centroids are the vectors with the smallest hashes of `seed` and
    vec_id. With fewer vectors than `clusters` there are fewer clusters, and none
    without vectors. Null vectors, those of another width than `width` and those
    with null or non-finite components are left out. Repeated rows each count.
    Values of 64 * c beyond 2^27 count as 2^27.

    Each round writes the blocks to the checkpoint folder, and only the clusters'
    sums reach the driver.
    """
    given = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    centroids = first_centroids(given, clusters, width, seed)
    if not len(centroids):
        return given.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    blocks = given.mapInArrow(_blocks(width), BLOCK)
    moved, totals = np.zeros(len(centroids)), np.zeros((len(centroids), width + 1), object)
    for step in range(rounds + 1):
        blocks = blocks.mapInArrow(_round(centroids, moved), BLOCK).checkpoint()
        if step == rounds:
            break
        changes = blocks.select(F.posexplode("changes")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("sum"))
        totals += np.array([int(r["sum"]) for r in changes.orderBy("pos").collect()], object).reshape(totals.shape)
        means = np.array([[x // count for x in sums] if count else list(old)
                          for (*sums, count), old in zip(totals.tolist(), centroids.tolist())], np.int64)
        steps = np.sqrt(((means - centroids).astype(float) ** 2).sum(axis=1))
        moved = moved + steps + [np.delete(steps, j).max(initial=0) for j in range(len(steps))]
        centroids = means
    return blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"), centroids


def cluster_report(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the summed distances of each vector's cluster and of all vectors, and a
    digest of its centroid's components."""
    sums = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("sum")).collect()
    spark, total = members.sparkSession, sum(int(r["sum"]) for r in sums)
    digests = spark.createDataFrame(
        [(r["cluster"], int(r["sum"]), total, ",".join(map(str, centroids[r["cluster"]].tolist()))) for r in sums],
        "cluster int, cluster_inertia long, inertia long, components string")
    return members.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
