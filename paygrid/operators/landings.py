"""How postings return over time, and which searches find new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.pay import salary_lpa
from paygrid.operators.cleaning import batch_date
from paygrid.operators.dedup import IDENTITY_COLUMNS, identity_columns

#: Row numbers that one piece of a posting's history spans.
PIECE = 10_000


def posting_history(raw: DataFrame) -> DataFrame:
    """One row per posting identity: when it was up, how often it landed, its
    longest absence, and how often its pay changed.

    The rows of an identity are first summed up in pieces of one batch and up to
    ``PIECE`` row numbers, and only the pieces are then put in order. So a posting
    may land any number of times without its rows meeting in one task.
    """
    ids = [f"_id_{c}" for c in IDENTITY_COLUMNS]
    rows = raw.select(*identity_columns(raw), "batch_id", "ingest_seq", salary_lpa(F.col("salary")).alias("pay"))
    paid = F.transform(F.array_sort(F.collect_list(F.when(F.col("pay").isNotNull(), F.struct("ingest_seq", "pay")))), lambda x: x["pay"])
    pieces = rows.groupBy(*ids, "batch_id", F.expr(f"ingest_seq div {PIECE}").alias("piece")).agg(
        F.min("ingest_seq").alias("first_seq"), F.count("*").alias("n"), paid.alias("paid")
    )
    steps = F.zip_with(F.slice("paid", 2, PIECE), F.slice("paid", 1, F.greatest(F.size("paid") - 1, F.lit(0))), lambda x, y: (x != y).cast("long"))
    pieces = pieces.select(
        "*",
        F.get("paid", F.lit(0)).alias("opening"),
        F.get("paid", F.size("paid") - 1).alias("closing"),
        F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x).alias("changes"),
    ).drop("paid")
    order = Window.partitionBy(*ids).orderBy("batch_id", "piece")
    before = F.last("closing", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        "*",
        (F.col("batch_id") - F.lag("batch_id").over(order)).alias("gap"),
        F.coalesce((before != F.col("opening")).cast("long"), F.lit(0)).alias("turn"),
    )
    place = F.struct("batch_id", "piece")
    return pieces.groupBy(*ids).agg(
        F.min_by("first_seq", place).alias("ingest_seq"),
        batch_date(F.min("batch_id")).alias("first_seen"),
        batch_date(F.max("batch_id")).alias("last_seen"),
        F.sum("n").alias("landings"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.min_by("opening", F.when(F.col("opening").isNotNull(), place)).alias("first_lpa"),
        F.max_by("closing", F.when(F.col("closing").isNotNull(), place)).alias("last_lpa"),
        F.sum(F.col("changes") + F.col("turn")).alias("pay_changes"),
    ).drop(*ids)


def search_yield(pages: DataFrame, listings: DataFrame, kept: DataFrame) -> DataFrame:
    """Per keyword and city, the requests made, the listings they brought and
    those that were new.

    ``pages`` are landed result pages, ``listings`` the rows they hold and
    ``kept`` (seq) those that entered the raw history. A page that landed again
    counts once.
    """
    requests = pages.groupBy("request_seq").agg(F.first("keyword").alias("keyword"), F.first("search_city").alias("search_city"))
    brought = listings.groupBy("request_seq").agg(F.count("*").alias("listings"))
    new = kept.groupBy(F.col("seq").alias("request_seq")).agg(F.count("*").alias("new_postings"))
    counts = requests.join(brought, "request_seq", "left").join(new, "request_seq", "left").groupBy("keyword", "search_city").agg(
        F.count("*").alias("requests"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listings", "new_postings"))
    )
    return counts.withColumn("new_per_request", F.col("new_postings") / F.col("requests"))
