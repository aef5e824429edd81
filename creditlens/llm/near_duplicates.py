"""Near-duplicate documents by weighted minimum hashing with darts.

Every text is a set of five-word runs. Hashed darts are thrown into the area
that each element's weight spans, in bands of growing rank; each coordinate of
the signature keeps the dart of the lowest rank. Two texts agree in a coordinate
with a probability equal to their (weighted) Jaccard similarity, and a whole
signature costs about as many darts as it has coordinates times their logarithm,
however long the text is. Texts that agree in a band of coordinates are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.words import byte_lengths, mix, slices, word_shingles

BANDS, ROWS = 30, 5
#: A block of a large bucket has about this many five-word runs.
RUNS_PER_BLOCK = 1_000_000
_NONE = np.uint64(2**64 - 1)


def _hits(mean: float) -> np.ndarray:
    """The distribution function of a Poisson count."""
    most = int(mean + 12 * math.sqrt(mean) + 12)
    logs = np.arange(most) * math.log(mean) - mean - np.array([math.lgamma(i + 1) for i in range(most)])
    return np.cumsum(np.exp(logs))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of `sets` weighted sets with `size` coordinates each.

    `elements` are 64-bit ids, `owner` the set that each belongs to. A set
    without weight gets a signature of empty marks.
    """
    best = np.full(sets * size, _NONE)
    total = np.bincount(owner, weights, sets)
    enough = size * (math.log(size) + 2) / np.maximum(total, 1e-9)
    waiting = total > 0
    start, end = 0.0, 2.0**-6
    while waiting.any():
        use = waiting[owner]
        elements, weights, owner = elements[use], weights[use], owner[use]
        low, high = 0.0, 1.0
        while (over := weights > low).any():
            mean = (high - low) * (end - start)
            region = mix(np.array([hash((low, start)) & (2**63 - 1)], np.uint64))
            seeds = mix(elements[over] ^ region)
            chance = (seeds >> np.uint64(11)) * 2.0**-53
            hit = np.flatnonzero(chance > math.exp(-mean))
            count = np.searchsorted(_hits(mean), chance[hit])
            thrown = np.repeat(hit, count)
            number = np.arange(len(thrown)) - np.repeat(np.cumsum(count) - count, count)
            dart = mix(seeds[thrown] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            place = mix(dart)
            inside = low + (high - low) * ((place & np.uint64(0xFFFFFFFF)) * 2.0**-32) < weights[over][thrown]
            dart, place, thrown = dart[inside], place[inside], thrown[inside]
            rank = (start + (end - start) * ((place >> np.uint64(32)) * 2.0**-32)).astype(np.float32)
            coordinate = ((dart >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            np.minimum.at(best, owner[over][thrown] * size + coordinate.astype(np.int64),
                          (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF)))
            low, high = high, high * 2
        full = (best.reshape(sets, size) != _NONE).all(axis=1)
        waiting &= ~(full & (end >= enough))
        start, end = end, end * 2
    return best.reshape(sets, size)


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of coordinates, different between bands."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys + mix(parts[:, :, i]))
    return keys.astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in slices(byte_lengths(texts), 3_000_000):
            sets = [word_shingles(x) for x in texts[start:stop].to_pylist()]
            kept = np.array([i for i, x in enumerate(sets) if len(x)], np.int64)
            if not len(kept):
                continue
            sets = [sets[i] for i in kept]
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            elements = np.concatenate(sets)
            keys = _band_keys(dart_signatures(elements, np.ones(len(elements)), owner, len(sets), BANDS * ROWS), BANDS)
            yield pa.RecordBatch.from_arrays([
                ids[start:stop].take(pa.array(kept)),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
            ], names=["doc_id", "same", "bands"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(byte_lengths(batch.column(1)), 3_000_000):
            sets = [word_shingles(x).astype(np.int64) for x in batch.column(1)[start:stop].to_pylist()]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:stop], pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["doc_id", "runs"])


def _alike(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets of runs have a Jaccard similarity of at
    least `threshold`."""
    left = runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("x"))
    right = runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= threshold * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _links_between_groups(threshold: float):
    """Compares the sets of a tile by an inverted index of their runs and returns
    one link from each set to every other group that it is like."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, groups = rows.column("a").to_numpy(), rows.column("group").to_numpy()
        sets = [x.values.to_numpy() for x in rows.column("runs")]
        sizes = np.array([len(x) for x in sets])
        run = np.unique(np.concatenate(sets), return_inverse=True)[1]
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(run, kind="stable")]
        ends = np.cumsum(np.bincount(run))
        lists = np.split(holders, ends[:-1])
        own = np.split(run, np.cumsum(sizes)[:-1])
        names, members = np.unique(groups, return_counts=True)
        found = []
        # Links with the largest group are found from the other side.
        for i in np.flatnonzero(groups != names[members.argmax()]):
            shared = np.bincount(np.concatenate([lists[x] for x in own[i]]), minlength=len(sets))
            near = np.flatnonzero((shared >= threshold * (sizes[i] + sizes - shared)) & (groups != groups[i]))
            found.extend((ids[i], ids[x]) for x in near[np.unique(groups[near], return_index=True)[1]])
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def _links_in_buckets(members: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between `members` (band, a, group) of the same bucket and
    different groups. Large buckets are dealt into tiles of two blocks."""
    sets = members.join(runs, members["a"] == runs["doc_id"]).select("band", "a", "group", "runs")
    blocks = sets.groupBy("band").agg((F.sum(F.size("runs")) / RUNS_PER_BLOCK + 1).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("a"), F.col("blocks"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.struct(
        F.least(block, x).alias("one"), F.greatest(block, x).alias("two")))
    return sets.join(blocks, "band").select("band", "a", "group", "runs", F.explode(tiles).alias("tile")).select(
        "band", "tile.*", "a", "group", "runs").groupBy("band", "one", "two").applyInArrow(
        _links_between_groups(threshold), "a long, b long")


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate group of every document.

    `documents` has `doc_id` and `text`; other columns are ignored. Returns one
    row per distinct `doc_id`: doc_id, group_id (the smallest doc_id that links
    lead to; its own if nothing is alike) and kept (doc_id = group_id). Two
    documents are linked if their sets of lower-cased five-word runs have a
    Jaccard similarity of at least `threshold`.

    Null, empty and blank texts are like nothing. Rows that repeat a doc_id are
    one document, alike to whatever one of its texts is like. Rows without a
    doc_id get one row with nulls and kept true. Equal sets meet by a hash of
    the whole set, whose smallest doc_id stands for all, so thousands of copies
    cost one comparison each. In a bucket of a band every member is compared with
    one of them, another in each band; then members that are still in different
    groups are compared with each other inside tasks, which return links only, so
    no link is missed that the bands propose.
    """
    texts = documents.select("doc_id", "text")
    sketches = texts.where("doc_id IS NOT NULL").mapInArrow(
        _sketch, "doc_id long, same binary, bands array<long>").checkpoint()
    first = sketches.groupBy("same").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    copies = sketches.select("doc_id", "same").join(first.select("same", F.col("first.doc_id").alias("b")), "same").where(
        "doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    banded = first.select(F.col("first.doc_id").alias("a"), F.explode("first.bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min_by("a", F.xxhash64("band", "a")).alias("b"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(buckets, "band").select("band", "a", "b", "n").checkpoint()
    candidates = members.select("a").distinct()
    runs = texts.join(candidates, texts["doc_id"] == candidates["a"], "left_semi").mapInArrow(
        _runs, "doc_id long, runs array<long>").checkpoint()

    tried = members.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = _alike(tried, runs, threshold).checkpoint()
    groups = connected_components(links)
    apart = members.where("n > 2").select("band", "a").join(groups, F.col("a") == groups["node"], "left").select(
        "band", "a", F.coalesce("component", "a").alias("group"))
    split = apart.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    late = _links_in_buckets(apart.join(split, "band", "left_semi"), runs, threshold)

    groups = connected_components(links.unionAll(late).unionAll(copies))
    ids = texts.select("doc_id").distinct()
    return ids.join(groups, ids["doc_id"] == groups["node"], "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))
