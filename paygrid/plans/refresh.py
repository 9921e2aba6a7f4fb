"""Jobs that keep a filled listing store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import cleaning
from paygrid.operators.dedup import first_seen, latest_per_key, unseen
from paygrid.operators.published import PublishedTables, merge_batches, replace_months
from paygrid.plans.base import clean_rows, store_rows
from paygrid.plans.ingest import CANDIDATE_ORDER, EXPORT_ONLY, EXPORTS, clean_export, landed_postings
from paygrid.plans.market import MARKET_TABLES
from paygrid.session import new_work_dir, store

LISTINGS, HISTORY = "listings", "raw_history"
#: Batches of a backlog that one merge applies together.
BATCHES_PER_RUN = 91
IMPORT_COLUMNS = [
    "job_title", "company", "city", "date_posted", "salary_lpa", "salary_min_lpa", "salary_max_lpa",
    "salary_is_predicted", "experience_years", "company_tier", "skills", "source",
]


def upsert_backlog(tables: PublishedTables, clean: DataFrame) -> DataFrame:
    """Apply clean listing batches in ascending order, a run of them at a time."""
    first, last = clean.agg(F.min("batch_id"), F.max("batch_id")).first()
    reports = [
        merge_batches(tables, LISTINGS, clean.where(F.col("batch_id").between(start, start + BATCHES_PER_RUN - 1)))
        for start in range(first or 0, (last or 0) + 1, BATCHES_PER_RUN)
    ]
    report = reports[0]
    for more in reports[1:]:
        report = report.union(more)
    return report.withColumnRenamed("batch", "batch_id").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, updated and total stored rows after each batch of clean listings."""
    tables = PublishedTables(spark, new_work_dir(spark, "upsert"))
    return upsert_backlog(tables, store(clean_rows(spark, data_dir), "clean-listings"))


def import_export(tables: PublishedTables, name: str, prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one export, validated first, into the store; returns its clean rows
    and the merge's report. Columns of its own widen the store."""
    cleaning.quality_audit(prepared).collect()
    clean = cleaning.finish_clean(prepared, source="external", keep_extra=True).withColumnRenamed("row_no", "record_id")
    clean = store(clean.withColumn("origin", F.lit(name)), "clean-export")
    return clean, merge_batches(tables, LISTINGS, clean, batch_col="origin", order=["record_id"])


def external_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean records of both exports, merged into a listing store."""
    tables = PublishedTables(spark, new_work_dir(spark, "external-import"))
    found = [import_export(tables, name, clean_export(spark, data_dir, name))[0] for name in EXPORTS]
    columns = [F.col("origin").alias("export"), F.col("record_id").alias("row_no"), *IMPORT_COLUMNS]
    return found[0].select(columns).union(found[1].select(columns))


def external_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled listing store after both exports were imported into it."""
    tables = PublishedTables(spark, new_work_dir(spark, "external-merge"))
    listings = store_rows(spark, data_dir).withColumns({"origin": F.lit("listing"), "record_id": F.col("ingest_seq")})
    tables.publish({LISTINGS: tables.write_months(listings)}, {LISTINGS: None})
    for name in EXPORTS:
        import_export(tables, name, clean_export(spark, data_dir, name))
    return tables.read(LISTINGS).select(*IMPORT_COLUMNS[:4], "origin", "record_id", *IMPORT_COLUMNS[4:], *EXPORT_ONLY)


def rebuild_months(tables: PublishedTables, raw: DataFrame, months: list[str]) -> DataFrame:
    """Rewrite some posting months (yyyy-MM) of the store from the raw history,
    for a repair after a rule change, and scan the store back."""
    replace_months(tables, LISTINGS, latest_per_key(cleaning.clean_listings(first_seen(raw))), months)
    return tables.read(LISTINGS)


def refresh_all(tables: PublishedTables, postings: DataFrame) -> DataFrame:
    """Bring landed postings into the raw history, the store and the market
    tables, which become visible together, and scan the store back.

    A posting known by its identity is skipped, so a repeated run changes
    nothing. If the clean rows fail their audit, all tables stay as they were.
    """
    history = tables.read(HISTORY)
    written = {HISTORY: tables.write_part(unseen(postings, history, CANDIDATE_ORDER))}
    fresh = tables.scan(written[HISTORY][0], list(written[HISTORY][1].values()))
    if history is not None and fresh.isEmpty():
        return tables.read(LISTINGS)
    prepared = store(cleaning.prepare_listings(fresh if history is None else history.unionByName(fresh)), "prepared-postings")
    cleaning.quality_audit(prepared).collect()
    newest = latest_per_key(cleaning.finish_clean(prepared, keep_extra=True), order=CANDIDATE_ORDER)
    written[LISTINGS] = tables.write_months(newest.drop("_origin_rank"))
    # The statistics need one number that identifies a row.
    stored = tables.scan(written[LISTINGS][0], list(written[LISTINGS][1].values())).drop("description")
    stored = store(stored.withColumn("ingest_seq", F.xxhash64("origin", "seq", "position")), "market-input")
    written |= {name: tables.write_part(statistic(stored)) for name, statistic in MARKET_TABLES.items()}
    tables.publish(written, {name: [] if name == HISTORY else None for name in written})
    return tables.read(LISTINGS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing store after one run over all landed sources."""
    tables = PublishedTables(spark, new_work_dir(spark, "daily-refresh"))
    columns = ["origin", "seq", "position", "batch_id", *IMPORT_COLUMNS[:4], "location", "experience", "salary", "salary_min"]
    columns += ["salary_max", "description", "skills", *IMPORT_COLUMNS[4:10], "source"]
    return refresh_all(tables, landed_postings(spark, data_dir)).select(columns)
