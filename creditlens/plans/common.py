"""Shared helpers of the plan entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.exposure import active_debtors
from creditlens.sources.tables import Tables


def load(spark: SparkSession, tables_path: str) -> Tables:
    """The source tables stored as Parquet under `tables_path`, which can be a
    snapshot."""
    return Tables.parquet(spark, tables_path, with_proposals=False)


def _top_key(counts: DataFrame, key: str) -> DataFrame:
    """The key with the largest `_n` (ties: smallest key), as one row. Two
    global aggregations with partial (map-side) steps: no single-task sort."""
    best = counts.agg(F.max("_n").alias("_m"))
    # `best` is exactly one row.
    return counts.join(F.broadcast(best), counts["_n"] == best["_m"]).agg(F.min(key).alias("_k"))


def busiest_active_debtor(t: Tables) -> DataFrame:
    """The active debtor with the most distinct invoices (ties: smallest id),
    as a one-row DataFrame: the default drill-down subject."""
    active = active_debtors(t.debtors).select(F.col("id").alias("debtor_id"))
    counts = t.invoices.groupBy("debtor_id").agg(F.countDistinct("id").alias("_n")).join(
        active, "debtor_id", "left_semi")
    return _top_key(counts, "debtor_id").select(F.col("_k").alias("id"))


def most_changed_debtor(t: Tables) -> DataFrame:
    """The debtor with the most limit history rows (ties: smallest id)."""
    counts = t.debtors_history.where(F.col("original_id").isNotNull()).groupBy("original_id").agg(
        F.count("*").alias("_n"))
    return _top_key(counts, "original_id").select(F.col("_k").alias("id"))
