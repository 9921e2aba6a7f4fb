"""Ingest jobs: provider pages, external exports, raw history and the store."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.dictionaries import NOT_MENTIONED, RAW_COLUMNS
from paygrid.functions.numbers import py_round
from paygrid.operators import cleaning
from paygrid.operators.dedup import latest_per_key, unseen
from paygrid.operators.store import (
    STORE_COLUMNS,
    build_store,
    evolve_merge,
    read_store,
    write_store,
)
from paygrid.plans.base import clean_rows
from paygrid.session import new_work_dir, store
from paygrid.sources import feeds
from paygrid.sources.exports import harmonize, header_mapping, read_export
from paygrid.sources.listing_files import read_listing_files
from paygrid.sources.tables import read_table

EXPORTS = ["portal_export", "salary_survey"]
# Relative dates in exports resolve against the import day.
EXPORT_AS_OF = dt.date(2026, 7, 1)
# Of postings landed in the same batch, those of an earlier origin come first.
ORIGINS = ["listing", "board", "aggregator"]
CANDIDATE_ORDER = ["batch_id", "_origin_rank", "seq", "position"]


def board_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten first-board pages and write them as raw listings."""
    return store(feeds.board_listings(read_table(spark, data_dir, "board_pages")), "board-listings")


def aggregator_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten second-provider pages and write them as raw listings."""
    return store(feeds.aggregator_listings(read_table(spark, data_dir, "aggregator_pages")), "aggregator-listings")


def pay_annualize(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.aggregator_pay(read_table(spark, data_dir, "aggregator_pages"))


def estimated_pay_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.board_estimate_policy(read_table(spark, data_dir, "board_pages"))


def feed_pay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feed listings priced by a band, by description text, or not."""
    origins = feeds.feed_pay_origin(read_table(spark, data_dir, "board_pages"), "board").unionByName(
        feeds.feed_pay_origin(read_table(spark, data_dir, "aggregator_pages"), "aggregator")
    )
    counts = origins.groupBy("provider", "pay_origin").agg(F.count(F.lit(1)).alias("listings"))
    grid = spark.createDataFrame(
        [(p, o) for p in ("board", "aggregator") for o in ("structured", "text", "none")],
        "provider string, pay_origin string",
    )
    full = grid.join(F.broadcast(counts), ["provider", "pay_origin"], "left").select(
        "provider", "pay_origin", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")
    )
    total = F.sum("listings").over(Window.partitionBy("provider"))
    return full.select(
        "provider", "pay_origin", "listings",
        F.when(total > 0, py_round(F.col("listings") * 100.0 / total, 1)).otherwise(F.lit(0.0)).alias("pct"),
    )


def schema_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each export's headers map to canonical raw listing names."""
    exports = {name: read_export(spark, data_dir, name) for name in EXPORTS}
    return header_mapping(spark, exports)


def clean_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = harmonize(read_export(spark, data_dir, name))
    inputs = [c for c in df.columns if c != "row_no"]
    prepared = cleaning.prepare_listings(df, as_of=F.lit(EXPORT_AS_OF), drop_empty=inputs)
    cleaning.check_required_columns(prepared)
    return prepared


def external_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned export records, without writing them anywhere."""
    parts = []
    for name in EXPORTS:
        clean = cleaning.finish_clean(clean_export(spark, data_dir, name), source="external", keep_extra=True)
        wanted = [c for c in cleaning.CLEAN_COLUMNS[2:] if c in clean.columns]
        parts.append(clean.select(F.lit(name).alias("export"), "row_no", *wanted))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def landed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows of every landed source, with the place they came from."""
    raw = read_table(spark, data_dir, "raw_listings").select(
        F.lit("listing").alias("origin"), F.col("ingest_seq").alias("seq"), F.lit(0).alias("position"),
        "batch_id", *RAW_COLUMNS,
    )
    board = feeds.board_listings(read_table(spark, data_dir, "board_pages")).select(
        F.lit("board").alias("origin"), F.col("request_seq").alias("seq"), "position", "batch_id", *RAW_COLUMNS
    )
    agg = feeds.aggregator_listings(read_table(spark, data_dir, "aggregator_pages")).select(
        F.lit("aggregator").alias("origin"), F.col("request_seq").alias("seq"), "position", "batch_id", *RAW_COLUMNS
    )
    cands = raw.unionByName(board).unionByName(agg)
    return cands.withColumn("_origin_rank", F.array_position(F.array(*map(F.lit, ORIGINS)), F.col("origin")))


def accumulate_raw(spark: SparkSession, history_path: str, candidates: DataFrame) -> DataFrame:
    """Append candidates whose identity is not yet in the raw history.

    Among new candidates of one identity the first by (batch, origin, seq,
    position) is kept. Identities already stored are skipped, so adding a
    batch again changes nothing.
    """
    from paygrid.operators.store import _exists

    history = spark.read.parquet(history_path) if _exists(spark, history_path) else None
    fresh = unseen(candidates, history, CANDIDATE_ORDER).drop("_origin_rank")
    fresh.write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)


def raw_listing_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a raw history from every landed source, adding unseen identities."""
    path = f"{new_work_dir(spark, 'raw-history')}/history"
    return accumulate_raw(spark, path, landed_postings(spark, data_dir))


# Nulls are written as \N so that an empty string and a null stay distinct.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8", "nullValue": CSV_NULL,
}


def export_raw_csv(history: DataFrame, path: str) -> None:
    """Write the eleven raw columns as headed CSV (absent ones as Not Mentioned)."""
    # A text that looks like the mark of a null gets one more backslash.
    cols = [
        F.regexp_replace(c, r"^(\\+N)$", r"\\$1").alias(c) if c in history.columns else F.lit(NOT_MENTIONED).alias(c) for c in RAW_COLUMNS
    ]
    history.select(*cols).write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read listing CSV files with a header (all columns as text)."""
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return rows.select(*(F.regexp_replace(c, r"^\\(\\+N)$", "$1").alias(c) for c in RAW_COLUMNS))


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accumulated raw history as CSV and read it back."""
    work = new_work_dir(spark, "raw-export")
    history = accumulate_raw(spark, f"{work}/history", landed_postings(spark, data_dir))
    export_raw_csv(history, f"{work}/csv")
    return read_raw_csv(spark, f"{work}/csv")


def listings_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing store partitioned by posting month and scan it back."""
    path = f"{new_work_dir(spark, 'store')}/store"
    return build_store(clean_rows(spark, data_dir), path).select(*STORE_COLUMNS)


OLD_SCHEMA_LAST_BATCH = 90


def schema_evolve_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new batches into a store written without tier and provenance."""
    work = new_work_dir(spark, "evolve")
    clean = clean_rows(spark, data_dir)
    old = latest_per_key(clean.filter(F.col("batch_id") <= OLD_SCHEMA_LAST_BATCH)).drop("company_tier", "source")
    write_store(old, f"{work}/old")
    old_schema = [f for f in read_store(spark, f"{work}/old").schema.fields if f.name not in ("company_tier", "source")]
    from pyspark.sql import types as T

    old_store = read_store(spark, f"{work}/old", T.StructType(old_schema))
    batch = clean.filter(F.col("batch_id") > OLD_SCHEMA_LAST_BATCH)
    merged = evolve_merge(old_store, batch)
    write_store(merged, f"{work}/widened")
    return read_store(spark, f"{work}/widened").select(*STORE_COLUMNS)


RECORD_IDS = {"raw_listings": "ingest_seq", "portal_export": "row_no", "salary_survey": "row_no"}
EXPORT_ONLY = ["role", "rating", "position", "work_mode"]


def landed_files(spark: SparkSession, folder: str, record_ids: dict[str, str] = RECORD_IDS) -> DataFrame:
    """The records of landed listing files as one raw table. ``folder`` has a
    folder of CSV files per origin; ``record_ids`` names the id column of each."""
    parts = []
    for origin, record_id in record_ids.items():
        rows = read_listing_files(spark, f"{folder}/{origin}")
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in [*RAW_COLUMNS, *EXPORT_ONLY]]
        parts.append(rows.select(F.lit(origin).alias("origin"), F.col(record_id).cast("bigint").alias("record_id"), *columns))
    return reduce(DataFrame.union, parts)
