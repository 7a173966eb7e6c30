"""The corpus operators applied to the landed tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import jaccard_groups
from tidemark.llm.kd_sharding import document_shards
from tidemark.llm.length_buckets import pack_documents
from tidemark.llm.max_score import nearest_embeddings
from tidemark.llm.ordinal_quality import document_grades
from tidemark.llm.piece_encoding import encode_documents
from tidemark.llm.quality_rules import document_verdicts
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.repeated_passages import repeated_passages
from tidemark.llm.warc import archived_pages
from tidemark.llm.wrappers import extract_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kd_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return document_shards(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back as captures."""
    return archived_pages(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_groups(_table(spark, folder, "documents"), width=4, percent=85)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learnt from the labelled ones."""
    return document_grades(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text decoded from them."""
    return encode_documents(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return document_verdicts(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences in padded training batches."""
    return pack_documents(_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_embeddings(_table(spark, folder, "embeddings"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a document before it has: line counts and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
