"""Runnable jobs over the tables documents, benchmark, labels and pages.

Each job takes (spark, data_dir), applies one operator to its whole table and
returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paygrid.llm import licenses, line_rules, near_duplicates, packing, passages, quality, secrets, sentence_pieces, tokens, toxicity, warc
from paygrid.llm.samples import fold
from paygrid.session import new_work_dir
from paygrid.sources.tables import read_table

TOKEN_LIMIT = 4096


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more words of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = passages.find_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "passages")
    p = F.col("passages")
    return found.select(
        "doc_id",
        p["n_words"].alias("n_words"),
        p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        (p["n_hit"] > 0).alias("contaminated"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document, whether the rules keep it, and its text without boilerplate lines."""
    return line_rules.apply_rules(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] < secrets.KINDS.index("suspect"))
    names = F.array(*map(F.lit, secrets.KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A model from the good documents and the unlabelled ones of two of three
    folds; the third is held out to measure it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where(fold("doc_id", 3) != 1)
    labels = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.train_quality(docs.join(labels, "doc_id", "left_semi"), docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir), output="score")
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, from a model of four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    model = toxicity.train_toxicity(docs.where(fold("doc_id", 5) != 0).join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model, output="score")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per sequence.

    Lengths are counted in tokens, so a full sequence fills a context exactly.
    """
    return packing.pack_documents(with_lengths(read_table(spark, data_dir, "documents").select("doc_id", "text")), "n_tokens")


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with n_tokens as a tokenizer gives them, for packing."""
    with open(piece_model(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = SentencePieceProcessor(model_proto=model.value)
        for texts in batches:
            yield pd.Series([len(tokenizer.encode(text or "")) for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def piece_model() -> str:
    """The 32k-piece vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_pieces(docs, piece_model()).select("doc_id", F.col("pieces.ids").alias("ids"))
    return sentence_pieces.decode_pieces(encoded, piece_model(), "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with n_tokens under the 32k-piece vocabulary in TOKENIZER_DIR."""
    return tokens.count_tokens(docs, piece_model())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the 32k-piece vocabulary in TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_tokens(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in each document."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses.*").withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, one row per record."""
    path = new_work_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path, payloads=False).where("gap IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
