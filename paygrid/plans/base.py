"""Shared stages: raw history, clean listings and the listing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.operators.cleaning import clean_listings, prepare_listings
from paygrid.operators.dedup import first_seen, latest_per_key
from paygrid.sources.tables import read_table


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed row of every posting identity."""
    return first_seen(read_table(spark, data_dir, "raw_listings"))


def prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw history rows, before the pay filter."""
    return prepare_listings(raw_history(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings of the whole raw history."""
    return clean_listings(raw_history(spark, data_dir))


def store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing store's rows: newest clean row per posting key."""
    return latest_per_key(clean_rows(spark, data_dir))


def store_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's rows without their descriptions, for statistics and models.

    Descriptions are most of a row's bytes, so they are left out before the
    first shuffle.
    """
    raw = read_table(spark, data_dir, "raw_listings").drop("description")
    return latest_per_key(clean_listings(first_seen(raw)))
