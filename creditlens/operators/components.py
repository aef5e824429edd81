"""Connected components of a graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.skew import split_join
from creditlens.sources.reports import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, which cuts the lineage and gives
    the planner true sizes for the next joins."""
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _follow(df: DataFrame, column: str, pointers: DataFrame, spread_by: str) -> DataFrame:
    """Replaces the ids of a column by what `pointers` (node, to) say. Ids that very
    many rows share are spread over several tasks."""
    to = pointers.select(F.col("node").alias(column), F.col("to").alias("_to"))
    return split_join(df, to, column, "left", spread_by).withColumn(
        column, F.coalesce("_to", column)).select(df.columns)


def _roots(pointers: DataFrame) -> DataFrame:
    """Points every node at the end of its chain; each step halves the chains."""
    while True:
        further = _written(_follow(pointers.withColumn("_before", F.col("to")), "to", pointers, "node"))
        pointers = further.select("node", "to")
        if further.where(F.col("to") != F.col("_before")).isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that a link between two different ids names.

    `links` has two columns of ids of one type. Rows with a NULL link nothing;
    repeated links and either direction are fine. Returns (node, component), where
    component is the smallest id that links lead to.

    Each round points every node at its smallest neighbour, follows the pointers to
    their ends and merges what they join; at least half of the linked nodes are gone
    after two rounds, whatever the shape of the graph. Neighbours are summed up
    before a shuffle and joins split busy ids, so no task ever holds all links of
    one node. Every round is written under the shared folder.
    """
    a, b = links.columns
    links = _written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        pointers = _roots(_written(nearest.where("to < node")))
        nodes = _written(_follow(nodes, "component", pointers, "node"))
        links = _written(_follow(_follow(links, "a", pointers, "b"), "b", pointers, "a").where("a <> b").distinct())
    return nodes
