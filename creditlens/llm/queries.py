"""Corpus jobs over stored tables.

Each function takes (spark, tables_path), applies one operator with its
production parameters to a whole table stored as Parquet and returns the result
as identifiers, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.clustering import cluster_report, cluster_vectors
from creditlens.llm.embedding_duplicates import embedding_duplicates
from creditlens.llm.line_dedup import drop_shared_lines
from creditlens.llm.main_text import main_texts
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.neighbours import nearest_neighbours
from creditlens.llm.packing import pack_documents
from creditlens.llm.pseudo_likelihood import score_documents
from creditlens.llm.quality_classifier import grade_documents
from creditlens.llm.quality_rules import quality_verdicts
from creditlens.llm.segmentation import segment_documents
from creditlens.llm.web_archive import archive_pages
from creditlens.llm.whitening import whiten


def _table(spark: SparkSession, tables_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_path}/{name}.parquet")


def document_quality_rules(spark: SparkSession, tables_path: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and the verdict of
    the quality rules."""
    return quality_verdicts(_table(spark, tables_path, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_line_dedup(spark: SparkSession, tables_path: str) -> DataFrame:
    """How many lines every document loses because many others have them, and a
    digest of what stays."""
    found = drop_shared_lines(_table(spark, tables_path, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_path: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, tables_path, "documents"))


def document_grades(spark: SparkSession, tables_path: str) -> DataFrame:
    """The expected grade of every document by a model of the rated ones."""
    found = grade_documents(_table(spark, tables_path, "documents"), _table(spark, tables_path, "labels"))
    return found.select("doc_id", "grade.*")


def packed_sequences(spark: SparkSession, tables_path: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of
    their token ids."""
    return pack_documents(_table(spark, tables_path, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_near_duplicates(spark: SparkSession, tables_path: str) -> DataFrame:
    """The links and the component of every vector among those of its label."""
    return embedding_duplicates(_table(spark, tables_path, "embeddings"))


def archived_pages(spark: SparkSession, tables_path: str) -> DataFrame:
    """Archives all pages and returns what the archives hold of each."""
    found = archive_pages(_table(spark, tables_path, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def page_main_texts(spark: SparkSession, tables_path: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(_table(spark, tables_path, "pages"))


def document_segments(spark: SparkSession, tables_path: str) -> DataFrame:
    """The best segmentations of every document into pieces."""
    return segment_documents(_table(spark, tables_path, "documents"))


def document_likelihoods(spark: SparkSession, tables_path: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all."""
    return score_documents(_table(spark, tables_path, "documents"))


def embedding_neighbours(spark: SparkSession, tables_path: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found among all."""
    vectors = _table(spark, tables_path, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def embedding_clusters(spark: SparkSession, tables_path: str) -> DataFrame:
    """The cluster of every vector, its distance from the centroid and how tight
    the clusters are."""
    return cluster_report(*cluster_vectors(_table(spark, tables_path, "embeddings")))


def whitened_embeddings(spark: SparkSession, tables_path: str) -> DataFrame:
    """The leading principal components of every vector, scaled to variance 1."""
    return whiten(_table(spark, tables_path, "embeddings"))
