"""Numbers all rows of a table in order without bringing them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds the place of each row from 1 in the given order, as an int column.

    The rows are sorted into ranges, each in one task, and written to the
    checkpoint folder. A row's place is its place in its range plus the rows of
    all ranges before it; only one count per range meets in one task. Rows that
    are equal in `order` get places next to each other.
    """
    # The id of a row holds its range in the upper bits and its place there, from
    # 0, in the lower 33.
    ordered = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return ordered.join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_at") + 1).cast("int").alias(name))
