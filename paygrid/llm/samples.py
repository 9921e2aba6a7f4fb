"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; a null id is in the fold of an empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of their id, so that the
    same rows give the same sample. Fewer rows are all kept."""
    total = rows.count()
    if total <= limit:
        return rows
    steps = 1_000_000
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(steps)) < int(steps * limit / total))
