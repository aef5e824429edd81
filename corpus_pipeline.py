"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_path), works on all documents that the
stage before it kept, and returns documents; the last one returns the pieces of
the packed sequences. `run` writes each stage's result to the checkpoint folder
and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.line_dedup import drop_shared_lines
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.packing import pack_documents
from creditlens.llm.quality_classifier import grade_documents
from creditlens.llm.quality_rules import quality_verdicts


def _carried(docs: DataFrame) -> DataFrame:
    """Each row as one column `doc` beside its id and text, so that no column of the
    documents meets one of the same name that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Drops harmful and poor documents, by a classifier of the rated ones. Null and
    blank texts go; repeated rows are judged alike; all columns stay as they are."""
    labels = spark.read.parquet(f"{tables_path}/labels.parquet")
    return grade_documents(_carried(docs), labels).where("grade.kept").select("doc.*")


def apply_rules(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Drops documents that break a quality rule. Null and short texts break one;
    repeated rows are judged alike; all columns stay as they are."""
    return quality_verdicts(_carried(docs)).where("kept").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Removes lines that many documents share. Documents that had nothing else go.
    Only `text`, where a null becomes empty, and a column n_chars, if there is one,
    change; repeated rows are cleaned alike."""
    cleaned = drop_shared_lines(_carried(docs)).where(F.expr("n_dropped = 0") | F.col("text").rlike(r"\S"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest
    doc_id. Every row is a document: rows without a doc_id and different texts under
    one doc_id stay."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4().hex}"
    # Written, so that every later read finds the same number at a row.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", "doc.doc_id")
    kept = ids.join(groups.select(F.col("doc_id").alias("row"), "group_id"), "row").groupBy("group_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", apply_rules),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables_path: str) -> DataFrame:
    """Applies all stages to the documents stored under `tables_path`."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_path}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_path).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
