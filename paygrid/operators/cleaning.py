"""Cleaning of raw listings into typed, validated listings.

``prepare_listings`` derives every typed column and imputes experience; it
keeps rows without pay so that the audit can count them. ``clean_listings``
then drops those rows and tags provenance. Experience medians are exact and
are taken over every input row before the pay filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.dictionaries import NOT_MENTIONED, RAW_COLUMNS
from paygrid.functions.parsing import (
    UNKNOWN,
    city_from_location,
    company_tier,
    experience_years,
    posting_date,
    title_group_key,
)
from paygrid.functions.pay import numeric_flag, salary_lpa
from paygrid.functions.text import split_items, strip_ws

# Landing batch b lands on LANDING_EPOCH + b days.
LANDING_EPOCH = dt.date(2026, 1, 1)
MAX_DESCRIPTION_CHARS = 2000
DEFAULT_YEARS = 3.0
REQUIRED_COLUMNS = ["job_title", "company", "city", "salary_lpa", "experience_years"]
# Pay outside this range (LPA) is implausible: counted by the audit, kept.
IMPLAUSIBLE_PAY = (0.5, 500.0)

CLEAN_COLUMNS = [
    "ingest_seq", "batch_id", "job_title", "company", "city", "date_posted", "location",
    "experience", "salary", "salary_min", "salary_max", "description", "skills", "salary_lpa",
    "salary_min_lpa", "salary_max_lpa", "salary_is_predicted", "experience_years",
    "company_tier", "source",
]


def batch_date(batch_id: Column, epoch: dt.date = LANDING_EPOCH) -> Column:
    """Landing day of a batch."""
    return F.date_add(F.lit(epoch), batch_id.cast("int"))


def _col_or(df: DataFrame, name: str, default: Column) -> Column:
    return F.col(name) if name in df.columns else default


def trimmed_name(col: Column) -> Column:
    """A name trimmed of white space; null becomes ``Unknown``."""
    return F.coalesce(strip_ws(col), F.lit(UNKNOWN))


def skill_list(col: Column) -> Column:
    """Comma-joined skills as a list: items trimmed, empty items and
    ``Not Mentioned`` dropped, order and case kept."""
    items = F.transform(split_items(col), lambda s: strip_ws(s))
    return F.filter(items, lambda s: (s != "") & (s != NOT_MENTIONED))


def drop_empty_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows whose given text columns (default: the raw ones) are all null."""
    present = [c for c in (columns or RAW_COLUMNS) if c in df.columns]
    return df.dropna(how="all", subset=present) if present else df


def with_experience_imputed(df: DataFrame, years: str = "experience_years", title: str = "job_title") -> DataFrame:
    """Fill missing years from the exact median of the title group, else the
    median over all rows, else 3.0; adds ``title_key`` and ``imputed``.

    Medians are partial aggregates per group (value counts), so a hot title
    is combined map-side; the global median is a scalar subquery.
    """
    keyed = df.withColumn("title_key", title_group_key(F.col(title)))
    # One aggregation gives the per-group medians and the overall median.
    stats = keyed.groupingSets([["title_key"], []], "title_key").agg(
        F.grouping_id().alias("_gid"), F.median(years).alias("_group_median")
    )
    medians = stats.filter(F.col("_gid") == 0).drop("_gid")
    global_median = stats.filter(F.col("_gid") == 1).select("_group_median").scalar()
    filled = F.coalesce(F.col(years), F.col("_group_median"), global_median, F.lit(DEFAULT_YEARS))
    return (
        keyed.join(medians, "title_key", "left")
        .withColumn("imputed", F.col(years).isNull())
        .withColumn(years, filled)
        .drop("_group_median")
    )


def prepare_listings(df: DataFrame, as_of: Column | None = None, drop_empty: list[str] | None = None) -> DataFrame:
    """Typed listings with missing years of experience filled in."""
    return with_experience_imputed(typed_listings(df, as_of, drop_empty))


def typed_listings(df: DataFrame, as_of: Column | None = None, drop_empty: list[str] | None = None) -> DataFrame:
    """Typed listing columns for every non-empty input row (pay may be null).

    ``as_of`` resolves relative posting dates; by default it is the landing
    day of each row's batch.
    """
    df = drop_empty_rows(df, drop_empty)
    if as_of is None:
        as_of = batch_date(F.col("batch_id"))
    null_text = F.lit(None).cast("string")
    typed = df.select(
        "*",
        salary_lpa(_col_or(df, "salary", null_text)).alias("salary_lpa"),
        salary_lpa(_col_or(df, "salary_min", null_text)).alias("salary_min_lpa"),
        salary_lpa(_col_or(df, "salary_max", null_text)).alias("salary_max_lpa"),
        numeric_flag(_col_or(df, "salary_is_predicted", null_text)).alias("_flag"),
        experience_years(_col_or(df, "experience", null_text)).alias("experience_years"),
        (city_from_location(F.col("location")) if "location" in df.columns else F.lit(UNKNOWN)).alias("city"),
        posting_date(_col_or(df, "date_posted", null_text), as_of).alias("_date"),
        skill_list(_col_or(df, "skills", null_text)).alias("_skills"),
    )
    typed = (
        typed.withColumn("job_title", trimmed_name(_col_or(df, "job_title", null_text)))
        .withColumn("company", trimmed_name(_col_or(df, "company", null_text)))
        .withColumn("company_tier", company_tier(F.col("company")))
        .withColumn("salary_is_predicted", F.col("_flag"))
        .withColumn("date_posted", F.col("_date"))
        .withColumn("skills", F.col("_skills"))
        .drop("_flag", "_date", "_skills")
    )
    if "description" in df.columns:
        typed = typed.withColumn("description", F.substring("description", 1, MAX_DESCRIPTION_CHARS))
    return typed


def clean_listings(df: DataFrame, source: str = "scrape", as_of: Column | None = None,
                   drop_empty: list[str] | None = None, keep_extra: bool = False) -> DataFrame:
    """Typed listings with pay, without rows lacking pay, tagged by source."""
    prepared = prepare_listings(df, as_of, drop_empty)
    return finish_clean(prepared, source, keep_extra)


def finish_clean(prepared: DataFrame, source: str = "scrape", keep_extra: bool = False, keep: list[str] = ()) -> DataFrame:
    """Drop unpaid rows from prepared listings and tag their provenance.

    With ``keep_extra`` other input columns (such as an export's own
    columns) pass through after the clean ones. ``keep`` names further ones.
    """
    kept = prepared.filter(F.col("salary_lpa").isNotNull()).withColumn("source", F.lit(source))
    ordered = [c for c in CLEAN_COLUMNS if c in kept.columns]
    internal = {"title_key", "imputed", "landed_at"}
    extra = [c for c in kept.columns if c not in ordered and c not in internal] if keep_extra else []
    return kept.select(*ordered, *extra, *keep)


def audit_metrics(prepared: DataFrame) -> list[Column]:
    """Aggregates of the clean-table audit over prepared (pre-filter) rows."""
    paid = F.col("salary_lpa").isNotNull()
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    low, high = IMPLAUSIBLE_PAY
    return [
        F.count_if(paid).alias("rows"),
        F.count_if(paid & missing).alias("missing_required"),
        F.count_if(paid & F.col("imputed")).alias("imputed_years"),
        F.count_if(~paid).alias("dropped_no_pay"),
        F.count_if(paid & (F.col("salary_lpa") < low)).alias("low_pay"),
        F.count_if(paid & (F.col("salary_lpa") > high)).alias("high_pay"),
    ]


def check_required_columns(df: DataFrame) -> None:
    """Fail when a required clean column is absent or pay is not numeric."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"clean listings lack required columns: {missing}")
    pay_type = df.schema["salary_lpa"].dataType.typeName()
    if pay_type not in ("double", "float", "decimal", "integer", "long"):
        raise ValueError(f"salary_lpa is not numeric: {pay_type}")


def quality_audit(prepared: DataFrame) -> DataFrame:
    """One-row audit of a clean listing table and the rows it dropped.

    The job fails if a required column is absent or null in a clean row.
    """
    check_required_columns(prepared)
    failed = F.raise_error(F.format_string("%d clean rows lack a required value", F.col("missing_required")))
    return prepared.agg(*audit_metrics(prepared)).withColumn(
        "passed", F.when(F.col("missing_required") == 0, F.lit(True)).otherwise(failed.cast("boolean"))
    )


def listing_filter_report(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, in order, and rows left after it."""
    present = [c for c in RAW_COLUMNS if c in raw.columns]
    all_null = F.lit(True)
    for c in present:
        all_null = all_null & F.col(c).isNull()
    pay = salary_lpa(F.col("salary"))
    counts = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(all_null).alias("all_null"),
        F.count_if(~all_null & pay.isNull()).alias("no_pay"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("all_null").alias("rule"), F.col("all_null").alias("removed"),
                         (F.col("total") - F.col("all_null")).alias("rows")),
                F.struct(F.lit("no_pay").alias("rule"), F.col("no_pay").alias("removed"),
                         (F.col("total") - F.col("all_null") - F.col("no_pay")).alias("rows")),
                F.struct(F.lit("kept").alias("rule"), F.lit(0).cast("bigint").alias("removed"),
                         (F.col("total") - F.col("all_null") - F.col("no_pay")).alias("rows")),
            )
        )
    )
