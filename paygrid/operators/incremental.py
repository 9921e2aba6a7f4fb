"""Keep the listing store current at the cost of the new rows.

Years of experience that a posting doesn't state come from the median of its
title group. The medians are taken from stored counts of values, which new rows
only add to; a new median then changes the months with rows that rest on it, and
no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.parsing import title_group_key
from paygrid.operators.cleaning import CLEAN_COLUMNS, DEFAULT_YEARS, finish_clean, typed_listings
from paygrid.operators.dedup import POSTING_KEY, latest_per_key, unseen
from paygrid.operators.published import PublishedTables, posting_months, same_key
from paygrid.session import store

LISTINGS, HISTORY, YEARS = "listings", "raw_history", "title_years"


def add_listings(tables: PublishedTables, rows: DataFrame) -> None:
    """Add raw listings, in the order of their landing, to the raw history and
    the store. All tables change together, and rows whose identity is known add
    nothing, so the same rows can safely come again."""
    written = {HISTORY: tables.write_part(unseen(rows, tables.read(HISTORY)))}
    fresh = tables.scan(written[HISTORY][0], list(written[HISTORY][1].values()))
    if fresh.isEmpty():
        return
    typed = typed_listings(fresh).withColumns({"title_key": title_group_key(F.col("job_title")), "imputed": F.col("experience_years").isNull()})
    typed = store(typed, "typed-listings")

    stated = typed.where("NOT imputed").groupBy("title_key", "experience_years").agg(F.count("*").alias("n"))
    counts = tables.read(YEARS)
    if counts is not None:
        stated = counts.union(stated).groupBy("title_key", "experience_years").agg(F.sum("n").alias("n"))
    written[YEARS] = tables.write_part(stated)
    counts = tables.scan(written[YEARS][0], list(written[YEARS][1].values()))
    median = F.percentile("experience_years", 0.5, F.col("n")).alias("median")
    medians, overall = store(counts.groupBy("title_key").agg(median), "medians"), counts.agg(median).first()["median"]
    years = F.coalesce("median", F.lit(overall).cast("double"), F.lit(DEFAULT_YEARS))

    incoming = store(latest_per_key(finish_clean(typed, keep=["title_key", "imputed"])), "incoming")
    stored = tables.read(LISTINGS)
    months = posting_months(incoming)
    if stored is not None:
        guessed = stored.where("imputed").join(medians, "title_key", "left")
        months = sorted({*months, *posting_months(guessed.where(years != F.col("experience_years")))})
        older = tables.read(LISTINGS, months)
        incoming = older.join(incoming, same_key(older, incoming, POSTING_KEY), "left_anti").unionByName(incoming)
    filled = incoming.join(medians, "title_key", "left").withColumn("experience_years", F.when(F.col("imputed"), years).otherwise(F.col("experience_years")))
    written[LISTINGS] = tables.write_months(filled.select(*CLEAN_COLUMNS, "title_key", "imputed"))
    tables.publish(written, {HISTORY: [], YEARS: None, LISTINGS: months})
