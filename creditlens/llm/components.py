"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and it:
    the larger neighbours, or the smaller ones together with the node."""
    if larger:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a")
    if larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
        least.select("a", F.col("least").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that a link names.

    `links` has two columns of ids; nulls and links of a node to itself are
    ignored, repeats and either order are fine. Returns (node, component), where
    component is the smallest id that links lead to. Each round halves the
    distances at least, so the rounds grow with the logarithm of the longest
    chain; every round is written to the checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    before, now = None, _state(links)
    while before != now:
        links = _stars(_stars(links, larger=True).distinct(), larger=False).distinct().checkpoint()
        before, now = now, _state(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(nodes.select(F.col("component").alias("node"), "component").distinct())
