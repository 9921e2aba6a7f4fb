"""Flatten landed provider result pages into raw listing rows.

Pages are nested JSON landed as rows (one per fetched page). A re-landed
page repeats its ``request_seq``; each page counts once. Every listing
element becomes one raw listing with the eleven raw text columns, keyed by
(request_seq, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.dictionaries import NOT_MENTIONED
from paygrid.functions.numbers import fixed_text, py_round
from paygrid.functions.pay import annual_lpa, band_mid, estimate_flag, lpa_text, pay_from_text
from paygrid.functions.skills import tag_skills

# Descriptions are stored cut to this many characters (after mining them).
MAX_DESCRIPTION_CHARS = 2000
# ISO timestamps as providers send them: date, optional time, optional offset.
_ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(.[0-9]{2}(:?[0-9]{2}(:?[0-9]{2}([.,][0-9]+)?)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2}(:?[0-9]{2}([.][0-9]+)?)?)?)?$"
)

FEED_COLUMNS = [
    "request_seq", "position", "batch_id", "job_title", "company", "location", "experience",
    "salary", "salary_min", "salary_max", "salary_is_predicted", "skills", "date_posted",
    "description",
]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per request: re-landed copies of a page are identical."""
    return pages.dropDuplicates(["request_seq"])


def iso_date_text(ts: Column) -> Column:
    """The calendar date of an ISO timestamp in its own offset, as
    ``yyyy-MM-dd``; ``Not Mentioned`` when the text is not a timestamp."""
    day = F.substring(ts, 1, 10)
    valid = ts.rlike(_ISO_TIMESTAMP) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(valid, day).otherwise(F.lit(NOT_MENTIONED))


def _explode(pages: DataFrame, array_col: str) -> DataFrame:
    return distinct_pages(pages).select(
        "request_seq", "batch_id", "landed_at", "search_city",
        F.posexplode(array_col).alias("position", "item"),
    )


def _salary_with_backfill(structured: Column, description: Column) -> Column:
    mined = pay_from_text(description)
    mined_text = F.when(mined.isNotNull(), F.concat(fixed_text(mined, 1), F.lit(" LPA")))
    return F.when(structured != NOT_MENTIONED, structured).otherwise(
        F.coalesce(mined_text, F.lit(NOT_MENTIONED))
    )


def _skills_text(labels: Column) -> Column:
    return F.when(F.size(labels) > 0, F.array_join(labels, ", ")).otherwise(F.lit(NOT_MENTIONED))


def board_listings(pages: DataFrame, keep_estimates: bool = True) -> DataFrame:
    """Raw listings from first-board pages (pay is annual rupees).

    The location is the searched city; experience is never given. With
    ``keep_estimates=False`` provider-estimated bands count as absent, so
    such rows fall back to pay mined from the description.
    """
    items = _explode(pages, "results")
    it = F.col("item")
    flag = estimate_flag(it["salary_is_predicted"])
    lo, hi = it["salary_min"], it["salary_max"]
    if not keep_estimates:
        lo = F.when(flag == 1, F.lit(0.0)).otherwise(lo)
        hi = F.when(flag == 1, F.lit(0.0)).otherwise(hi)
    description = it["description"]
    name = it["company"]["display_name"]
    return items.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        "batch_id",
        F.coalesce(it["title"], F.lit(NOT_MENTIONED)).alias("job_title"),
        F.when(name.isNull() | (name == ""), F.lit(NOT_MENTIONED)).otherwise(name).alias("company"),
        F.col("search_city").alias("location"),
        F.lit(NOT_MENTIONED).alias("experience"),
        _salary_with_backfill(lpa_text(annual_lpa(band_mid(lo, hi))), description).alias("salary"),
        lpa_text(annual_lpa(lo)).alias("salary_min"),
        lpa_text(annual_lpa(hi)).alias("salary_max"),
        flag.cast("string").alias("salary_is_predicted"),
        _skills_text(tag_skills(description)).alias("skills"),
        iso_date_text(it["created"]).alias("date_posted"),
        F.coalesce(F.substring(description, 1, MAX_DESCRIPTION_CHARS), F.lit("")).alias("description"),
    )


def aggregator_listings(pages: DataFrame) -> DataFrame:
    """Raw listings from second-provider pages.

    Bands come in several currencies and periods and are annualised; a
    non-empty structured skill list is kept as given; experience comes in
    months. The location is the first non-empty of city, state and the
    searched city.
    """
    items = _explode(pages, "data")
    it = F.col("item")
    cur, per = it["job_salary_currency"], it["job_salary_period"]
    lo, hi = it["job_min_salary"], it["job_max_salary"]
    description = it["job_description"]
    months = it["job_required_experience"]["required_experience_in_months"]
    given_skills = it["job_required_skills"]

    def non_empty(c: Column) -> Column:
        return F.when(c != "", c)

    return items.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        "batch_id",
        F.coalesce(it["job_title"], F.lit(NOT_MENTIONED)).alias("job_title"),
        F.coalesce(it["employer_name"], F.lit(NOT_MENTIONED)).alias("company"),
        F.coalesce(non_empty(it["job_city"]), non_empty(it["job_state"]), F.col("search_city")).alias("location"),
        F.when(months.isNotNull() & (months != 0), F.concat(py_round(months / 12, 1).cast("string"), F.lit(" years")))
        .otherwise(F.lit(NOT_MENTIONED))
        .alias("experience"),
        _salary_with_backfill(lpa_text(annual_lpa(band_mid(lo, hi), cur, per)), description).alias("salary"),
        lpa_text(annual_lpa(F.coalesce(lo, F.lit(0.0)), cur, per)).alias("salary_min"),
        lpa_text(annual_lpa(F.coalesce(hi, F.lit(0.0)), cur, per)).alias("salary_max"),
        F.lit("0").alias("salary_is_predicted"),
        F.when(F.size(given_skills) > 0, F.array_join(given_skills, ", "))
        .otherwise(_skills_text(tag_skills(description)))
        .alias("skills"),
        iso_date_text(it["job_posted_at_datetime_utc"]).alias("date_posted"),
        F.coalesce(F.substring(description, 1, MAX_DESCRIPTION_CHARS), F.lit("")).alias("description"),
    )


def aggregator_pay(pages: DataFrame) -> DataFrame:
    """Annual LPA low, mid and high of every second-provider listing."""
    items = _explode(pages, "data")
    it = F.col("item")
    cur, per = it["job_salary_currency"], it["job_salary_period"]
    lo, hi = F.coalesce(it["job_min_salary"], F.lit(0.0)), F.coalesce(it["job_max_salary"], F.lit(0.0))

    def lpa(amount: Column) -> Column:
        from paygrid.functions.pay import plausible_lpa

        return plausible_lpa(annual_lpa(amount, cur, per))

    return items.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        lpa(lo).alias("min_lpa"),
        lpa(band_mid(lo, hi)).alias("mid_lpa"),
        lpa(hi).alias("max_lpa"),
    )


def board_estimate_policy(pages: DataFrame) -> DataFrame:
    """First-board pay with estimated bands kept and with them blanked."""
    from paygrid.functions.pay import plausible_lpa

    items = _explode(pages, "results")
    it = F.col("item")
    flag = estimate_flag(it["salary_is_predicted"])
    mined = pay_from_text(it["description"])
    kept = F.coalesce(plausible_lpa(annual_lpa(band_mid(it["salary_min"], it["salary_max"]))), mined)
    return items.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        flag.alias("is_predicted"),
        kept.alias("mid_kept"),
        F.when(flag == 1, mined).otherwise(kept).alias("mid_blanked"),
    )


def feed_pay_origin(pages: DataFrame, provider: str) -> DataFrame:
    """Where each feed listing's pay came from: structured band, text, none."""
    items = _explode(pages, "results" if provider == "board" else "data")
    it = F.col("item")
    if provider == "board":
        mid = annual_lpa(band_mid(it["salary_min"], it["salary_max"]))
        description = it["description"]
    else:
        mid = annual_lpa(
            band_mid(it["job_min_salary"], it["job_max_salary"]),
            it["job_salary_currency"],
            it["job_salary_period"],
        )
        description = it["job_description"]
    structured = lpa_text(mid) != NOT_MENTIONED
    origin = (
        F.when(structured, F.lit("structured"))
        .when(pay_from_text(description).isNotNull(), F.lit("text"))
        .otherwise(F.lit("none"))
    )
    return items.select(F.lit(provider).alias("provider"), origin.alias("pay_origin"))
