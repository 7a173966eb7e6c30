"""From raw documents to packed training batches, one stored stage after the other.

Each stage takes the documents that the stage before it kept: a classifier and
rules drop poor texts, near copies and repeated passages are reduced to one, and
the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.jaccard_join import keep_one_of_each_group
from tidemark.llm.length_buckets import pack_documents
from tidemark.llm.ordinal_quality import keep_best
from tidemark.llm.quality_rules import keep_good
from tidemark.llm.repeated_passages import drop_repeats
from tidemark.llm.storage import Workspace


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that probably have a lower grade than the best; the labels of the folder say what is good."""
    return keep_best(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each_group(docs, width=5, percent=80)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage of 50 words or more only in the first document that has it."""
    return drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all texts into training batches with little padding."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each one keeps."""
    space = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.store(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
