"""Deduplication of listings.

Two keys are in use. Raw history keeps the *first* landed row of a posting
identity (lower-cased title, company, location; case, date and pay ignored).
The store keeps the *newest* clean row per posting key (title, company, city,
date as stored). Both are aggregations rather than windows: the extreme row
is combined map-side, so a hot key (one employer can hold a large share of
all rows) never funnels all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ["job_title", "company", "location"]
POSTING_KEY = ["job_title", "company", "city", "date_posted"]
ORDER_COLUMNS = ["batch_id", "ingest_seq"]


def identity_columns(df: DataFrame, prefix: str = "_id_") -> list[Column]:
    """Lower-cased identity parts; nulls stay null (equal to each other in
    grouping, distinct from any text)."""
    return [F.lower(F.col(c)).alias(prefix + c) for c in IDENTITY_COLUMNS]


def _extreme_per_key(df: DataFrame, keys: list[Column], order: list[str], newest: bool) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, ordering) if newest else F.min_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def first_seen(raw: DataFrame, order: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The first row, by ``order``, of every posting identity, unchanged."""
    return _extreme_per_key(raw, identity_columns(raw), order, newest=False)


def unseen(rows: DataFrame, history: DataFrame | None, order: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The first row of every identity that ``history`` doesn't hold yet."""
    first = first_seen(rows, order)
    if history is None:
        return first
    keyed, known = first.select("*", *identity_columns(first)), history.select(*identity_columns(history)).distinct()
    same = [keyed[f"_id_{c}"].eqNullSafe(known[f"_id_{c}"]) for c in IDENTITY_COLUMNS]
    return keyed.join(known, same, "left_anti").select(first.columns)


def latest_per_key(clean: DataFrame, key: list[str] = POSTING_KEY, order: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The newest row, by ``order``, per posting key (null dates equal)."""
    present = [c for c in key if c in clean.columns]
    return _extreme_per_key(clean, [F.col(c) for c in present], order, newest=True)


def identity_novelty(raw: DataFrame) -> DataFrame:
    """Per landing batch: rows landed, first rows of new identities, repeats
    of an identity first seen earlier in the same batch, and repeats of an
    identity first seen in an earlier batch."""
    ids = identity_columns(raw)
    first = raw.groupBy(*ids).agg(
        F.min(F.struct("batch_id", "ingest_seq")).alias("_first")
    )
    keyed = raw.select("batch_id", "ingest_seq", *ids)
    joined = keyed.join(
        first,
        on=[keyed[f"_id_{c}"].eqNullSafe(first[f"_id_{c}"]) for c in IDENTITY_COLUMNS],
        how="inner",
    )
    is_first = (F.col("_first.batch_id") == keyed["batch_id"]) & (F.col("_first.ingest_seq") == keyed["ingest_seq"])
    same_batch = F.col("_first.batch_id") == keyed["batch_id"]
    return (
        joined.groupBy(keyed["batch_id"])
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(is_first).alias("new_rows"),
            F.count_if(~is_first & same_batch).alias("repeat_in_batch"),
            F.count_if(~same_batch).alias("repeat_of_history"),
        )
        .orderBy("batch_id")
    )
