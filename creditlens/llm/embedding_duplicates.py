"""Near-duplicate vectors by tiled comparison in the order of their principal axes.

Vectors are turned so that the axes with the most variance come first. A tile
compares two blocks of vectors over the leading axes only; the lengths of what
remains bound the rest of each product, and pairs that can't reach the threshold
any more are left out of the next axes. Blocks whose first coordinates lie too far
apart are never compared.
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

ROWS_PER_BLOCK = 2000
#: A product may be off by this much through rounding.
SLACK = 1e-9


def _units(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places of usable vectors, and these at length 1."""
    found, places = [], []
    for i, x in enumerate(vectors.to_pylist()):
        if x and None not in x:
            x = np.array(x, float)
            length = math.sqrt(x @ x) if np.isfinite(x).all() else 0
            if 0 < length < math.inf:
                found.append(x / length)
                places.append(i)
    return np.array(places, np.int64), found


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, units = _units(batch.column(1))
        if len(places):
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places)), batch.column(2).take(pa.array(places)),
                pa.array([x.tobytes() for x in units], pa.binary()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in units], pa.binary()),
            ], names=["vec_id", "label", "unit", "same"])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each vector's outer product with itself, by task."""
    total = 0
    for batch in batches:
        for x in _matrices(batch.column(0).to_pylist()):
            total = total + x.T @ x
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["sums"])


def _matrices(units: list[bytes]) -> Iterator[np.ndarray]:
    for size in {len(x) for x in units}:
        yield np.frombuffer(b"".join(x for x in units if len(x) == size)).reshape(-1, size // 8)


def principal_axes(units: DataFrame) -> np.ndarray:
    """The axes of the unit vectors as columns, most variance first. One matrix of
    the vectors' width squared comes back, whatever the number of rows."""
    sums = units.select("unit").mapInArrow(_products, "sums array<double>")
    total = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    width = math.isqrt(len(total))
    return np.linalg.eigh(np.array([r["sum"] for r in total]).reshape(width, width))[1][:, ::-1]


def alike(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of two blocks of unit vectors with a cosine of at least
    `threshold`."""
    x, y = a @ axes, b @ axes
    done = min(8, x.shape[1])
    rest = [np.sqrt(np.maximum(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1], 0)) for m in (x, y)]
    rest = [np.hstack([m, np.zeros((len(m), 1))]) for m in rest]
    sums = x[:, :done] @ y[:, :done].T
    left, right = np.nonzero(sums + np.outer(rest[0][:, done], rest[1][:, done]) >= threshold - SLACK)
    sums = sums[left, right]
    while done < x.shape[1] and len(left):
        until = min(2 * done, x.shape[1])
        sums = sums + np.einsum("ij,ij->i", x[left, done:until], y[right, done:until])
        done = until
        able = sums + rest[0][left, done] * rest[1][right, done] >= threshold - SLACK
        left, right, sums = left[able], right[able], sums[able]
    exact = np.abs(sums - threshold) > SLACK
    exact[~exact] = np.einsum("ij,ij->i", a[left[~exact]], b[right[~exact]]) >= threshold
    return left[exact], right[exact]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that links lead to, for each place."""
    root, before = np.arange(size), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    return root


def _compare(axes: np.ndarray, threshold: float):
    def tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, weights, sides = (rows.column(x).to_numpy() for x in ("vec_id", "copies", "side"))
        units = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(ids), -1)
        one = np.flatnonzero(sides == 0)
        two = one if (sides == 0).all() and rows.column("alone")[0].as_py() else np.flatnonzero(sides == 1)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(one), 1000):
            part = one[start : start + 1000]
            a, b = alike(units[part], units[two], axes, threshold)
            a, b = part[a], two[b]
            if two is one:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, weights[b], len(ids)).astype(np.int64) + np.bincount(b, weights[a], len(ids)).astype(np.int64)
            root = np.minimum(root, _roots(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root])))
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[root[some]]})

    return tile


def embedding_duplicates(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """The links and the component of every vector.

    `embeddings` has vec_id, embedding (an array of numbers) and label. Two
    vectors of the same label are linked if their cosine is at least
    `threshold`. Returns one row per row of `embeddings`: vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links lead
    to, itself included) and kept (vec_id = component_id).

    Vectors that are null, empty or zero, or hold nulls or values that aren't
    finite, link with nothing, nor do vectors without label or vec_id or of
    different widths. Equal vectors are compared once. Rows that repeat a vec_id
    with the same label and vector are one vector.
    """
    given = embeddings.select("vec_id", "embedding", "label")
    units = given.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").mapInArrow(
        _unit_rows, f"vec_id long, label {dict(given.dtypes)['label']}, unit binary, same binary").dropDuplicates(
        ["vec_id", "label", "same"]).withColumn("width", F.length("unit")).checkpoint()
    first = units.groupBy("label", "width", "same").agg(
        F.min(F.struct("vec_id", "unit")).alias("first"), F.count("*").alias("copies")).select(
        "label", "width", "same", "copies", "first.*")
    if first.isEmpty():
        links = units.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
        return _result(given, links.limit(0), links.limit(0).select("vec_id", "root"))
    shares = []
    for (width,) in first.select("width").distinct().collect():
        axes = principal_axes(units.where(F.col("width") == width))
        shares.append(_tiles(first.where(F.col("width") == width), axes, threshold))
    found = shares[0]
    for more in shares[1:]:
        found = found.unionAll(more)
    found = found.checkpoint()
    near = found.groupBy("vec_id").agg(F.sum("links").alias("near"))
    own = first.join(near, "vec_id", "left").select(
        "label", "width", "same", F.col("vec_id").alias("root"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    links = units.join(own, ["label", "width", "same"]).select("vec_id", "links", "root")
    return _result(given, links, found.select("vec_id", "root").unionAll(links.select("vec_id", "root")))


def _tiles(first: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Compares all vectors of each label in tiles of two blocks."""
    reach = math.sqrt(2 - 2 * threshold) + SLACK
    lead = [float(x) for x in axes[:, 0]]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices(batch.column(3).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.floor(x @ np.array(lead) / reach).astype(np.int64))], names=[*names, "cell"])

    names = ["label", "vec_id", "copies", "unit"]
    kinds = dict(first.dtypes)
    placed = first.select(names).mapInArrow(cells, ", ".join(f"{x} {kinds[x]}" for x in names) + ", cell long").checkpoint()
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("blocks"))
    after = sizes.select("label", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("after"))
    before = sizes.select("label", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("before"))
    sizes = sizes.join(after, ["label", "cell"], "left").join(before, ["label", "cell"], "left").na.fill(0)
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))

    def span(last):
        return F.when(last > 0, F.sequence(F.lit(0).cast("long"), last - 1)).otherwise(F.array().cast("array<long>"))

    def tile(cell, one, next_cell, two, side):
        return F.struct(cell.alias("tile"), one.alias("one"), next_cell.alias("next"), two.alias("two"), F.lit(side).alias("side"))

    cell, own = F.col("cell"), F.col("block")
    tiles = F.concat(
        F.transform(span(F.col("blocks")), lambda x: F.struct(
            cell.alias("tile"), F.least(own, x).alias("one"), cell.alias("next"), F.greatest(own, x).alias("two"),
            (own > x).cast("int").alias("side"))),
        F.transform(span(F.col("after")), lambda x: tile(cell, own, cell + 1, x, 0)),
        F.transform(span(F.col("before")), lambda x: tile(cell - 1, x, cell, own, 1)))
    dealt = placed.join(sizes, ["label", "cell"]).withColumn("block", block).select(
        "label", "vec_id", "copies", "unit", F.explode(tiles).alias("at")).select(
        "label", "vec_id", "copies", "unit", "at.*").withColumn("alone", F.expr("tile = next AND one = two"))
    return dealt.groupBy("label", "tile", "one", "next", "two").applyInArrow(
        _compare(axes, threshold), "vec_id long, links long, root long")


def _result(given: DataFrame, links: DataFrame, edges: DataFrame) -> DataFrame:
    groups = connected_components(edges)
    # An id with several vectors has the links of all of them.
    links = links.groupBy(F.col("vec_id").alias("linked")).agg(F.sum("links").alias("links"))
    return given.select("vec_id").join(links, F.col("vec_id") == F.col("linked"), "left").join(
        groups, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
