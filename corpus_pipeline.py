"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept; its result is written before the next one reads it. All
stages but the last return the columns of the table documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm import near_duplicates, packing, passages, quality, queries, secrets
from paygrid.session import store
from paygrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    scored = quality.score_quality(docs, queries.quality_model(spark, data_dir), output="_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = passages.find_passages(docs, read_table(spark, data_dir, "benchmark"), output="_passages")
    return found.where(F.col("_passages.n_hit") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per sequence."""
    return packing.pack_documents(queries.with_lengths(docs.select("doc_id", "text")), "n_tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
