"""Jobs over raw listings: field standardisation, dedup and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.parsing import (
    city_from_location,
    company_tier,
    experience_years,
    posting_date,
)
from paygrid.functions.pay import pay_from_text, salary_lpa
from paygrid.functions.skills import tag_skills
from paygrid.operators import cleaning
from paygrid.operators.dedup import first_seen, identity_novelty
from paygrid.plans.base import prepared_listings, raw_history, store_facts
from paygrid.session import new_work_dir
from paygrid.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def salary_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three free-form pay columns of every raw listing on the LPA scale."""
    raw = _raw(spark, data_dir)
    return raw.select(
        "ingest_seq",
        salary_lpa(F.col("salary")).alias("salary_lpa"),
        salary_lpa(F.col("salary_min")).alias("salary_min_lpa"),
        salary_lpa(F.col("salary_max")).alias("salary_max_lpa"),
    )


def salary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay mined from every listing description."""
    raw = _raw(spark, data_dir)
    return raw.select("ingest_seq", pay_from_text(F.col("description")).alias("backfill_lpa"))


def skill_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary skills named in every listing description, as whole words."""
    raw = _raw(spark, data_dir)
    return raw.select("ingest_seq", tag_skills(F.col("description")).alias("skills"))


def experience_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select("ingest_seq", experience_years(F.col("experience")).alias("experience_years"))


def location_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select("ingest_seq", city_from_location(F.col("location")).alias("city"))


def date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    as_of = cleaning.batch_date(F.col("batch_id"))
    return raw.select("ingest_seq", posting_date(F.col("date_posted"), as_of).alias("date_posted"))


def company_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select("ingest_seq", company_tier(F.col("company")).alias("company_tier"))


def experience_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing years filled from title-group, then global, medians."""
    history = raw_history(spark, data_dir)
    typed = history.select(
        "ingest_seq",
        cleaning.trimmed_name(F.col("job_title")).alias("job_title"),
        experience_years(F.col("experience")).alias("experience_years"),
    )
    return cleaning.with_experience_imputed(typed).select("ingest_seq", "title_key", "experience_years", "imputed")


def listing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning rule removed from the raw listings."""
    return cleaning.listing_filter_report(_raw(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the clean listing table built from the raw history."""
    return cleaning.quality_audit(prepared_listings(spark, data_dir))


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return first_seen(raw).select(*raw.columns)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_facts(spark, data_dir).select(
        "ingest_seq", "batch_id", "job_title", "company", "city", "date_posted", "salary_lpa", "experience_years"
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw history, validate it, write it and scan it back.

    The audit metrics are observed while the rows are written, so
    validation costs no extra pass; a failed audit stops the job before
    anything is read back.
    """
    from pyspark.sql import Observation

    prepared = prepared_listings(spark, data_dir)
    cleaning.check_required_columns(prepared)
    audit = Observation("clean_audit")
    observed = prepared.observe(audit, *cleaning.audit_metrics(prepared))
    clean = cleaning.finish_clean(observed)
    path = new_work_dir(spark, "clean-listings")
    clean.write.parquet(path)
    if audit.get["missing_required"]:
        raise ValueError(f"clean listings failed the audit: {audit.get}")
    return spark.read.parquet(path)


def raw_batch_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: new postings and repeats of known identities."""
    return identity_novelty(_raw(spark, data_dir))


def approx_market_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct titles, companies, locations and identities.

    HyperLogLog++ sketches merge map-side in fixed memory, so the counts
    scale to any number of rows; a 1% relative standard deviation keeps the
    error well inside 5%.
    """
    raw = _raw(spark, data_dir)
    identity = F.concat_ws(
        "\u0001",
        *[F.coalesce(F.concat(F.lit("v"), F.lower(c)), F.lit("n")) for c in ("job_title", "company", "location")],
    )
    rsd = 0.01
    counts = raw.agg(
        F.approx_count_distinct("job_title", rsd).alias("job_title"),
        F.approx_count_distinct("company", rsd).alias("company"),
        F.approx_count_distinct("location", rsd).alias("location"),
        F.approx_count_distinct(identity, rsd).alias("identity"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("approx_distinct"))
                    for m in ("job_title", "company", "location", "identity")
                ]
            )
        )
    )


# Reference SQL (DuckDB, tables registered as views by name) for jobs whose
# result plain SQL can state; tests compare the jobs with them.
DEDUP_FIRST_SEEN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY lower(job_title), lower(company), lower(location)
    ORDER BY batch_id, ingest_seq) AS rn
  FROM raw_listings)
WHERE rn = 1
"""

RAW_BATCH_NOVELTY_SQL = """
WITH ranked AS (
  SELECT batch_id, ingest_seq,
         first_value(batch_id) OVER w AS first_batch,
         row_number() OVER w AS rn
  FROM raw_listings
  WINDOW w AS (PARTITION BY lower(job_title), lower(company), lower(location)
               ORDER BY batch_id, ingest_seq)
)
SELECT batch_id,
       count(*) AS landed,
       count(*) FILTER (WHERE rn = 1) AS new_rows,
       count(*) FILTER (WHERE rn > 1 AND first_batch = batch_id) AS repeat_in_batch,
       count(*) FILTER (WHERE first_batch < batch_id) AS repeat_of_history
FROM ranked GROUP BY batch_id ORDER BY batch_id
"""

EXPERIENCE_STANDARDIZE_SQL = r"""
SELECT ingest_seq,
  CASE WHEN experience IS NULL THEN NULL
       WHEN contains(lower(experience), 'fresher') THEN 0.0
       WHEN len(regexp_extract_all(experience, '[0-9]+\.?[0-9]*')) = 0 THEN NULL
       ELSE round(list_avg(list_transform(regexp_extract_all(experience, '[0-9]+\.?[0-9]*'),
                                          lambda x: x::DOUBLE)), 1)
  END AS experience_years
FROM raw_listings
"""
