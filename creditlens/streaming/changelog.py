"""A keyed result table maintained by a streaming query.

Each micro-batch writes the rows it updated into its own `batch_id`
partition with dynamic partition overwrite, so a batch replayed after a
failure rewrites exactly its own partition (exactly-once together with the
query's checkpoint). Readers take the newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogTable:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(self.path)

    def read_latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """Newest row per key across all batches."""
        rows = self.read_all(spark, schema)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
