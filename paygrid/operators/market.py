"""Market statistics of the listing store: demand rankings, pay benchmarks
and skill premiums.

Every statistic groups by values exactly as stored (case-sensitive, no
folding of spellings). Rankings break count ties by name, so results never
depend on partitioning. Pay statistics need more than five paid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.dictionaries import EXPERIENCE_BANDS, SKILL_STOP_ITEMS
from paygrid.functions.numbers import exact_mean, md5_bucket, py_round
from paygrid.functions.text import skill_items

MIN_PAID_ROWS = 6           # pay statistics need more than 5 paid rows
FALLBACK_MARKET_MEAN = 6.0  # market mean when there is too little pay
MIN_GROUP_ROWS = 3          # benchmarks and premiums need 3 rows
WIDE_FENCE = 3.0            # IQR multiple of the market's upper fence
PAY_FLOOR = 1.0
SAMPLE_POINTS = 700
SAMPLE_MAX_YEARS = 20.0
LABEL_CHARS = 30


def _paid_rows(store: DataFrame) -> Column:
    """Scalar: number of store rows with pay."""
    return store.agg(F.count("salary_lpa")).scalar()


def _enough_pay(store: DataFrame) -> Column:
    return _paid_rows(store) >= MIN_PAID_ROWS


def top_counts(store: DataFrame, column: str, n: int, name: str | None = None) -> DataFrame:
    """The ``n`` most frequent values of a column, ties by value; ranked."""
    name = name or column
    counts = store.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(name)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(name)))
    return top.select(rank.cast("int").alias("rank"), name, "n")


def top_cities(store: DataFrame, n: int = 10) -> DataFrame:
    return top_counts(store, "city", n)


def top_roles(store: DataFrame, n: int = 10, share_of: int = 6) -> DataFrame:
    """Most frequent titles, with the share of each of the first ``share_of``."""
    top = top_counts(store, "job_title", n)
    head = F.sum(F.when(F.col("rank") <= share_of, F.col("n"))).over(Window.partitionBy(F.lit(1)))
    share = F.when(F.col("rank") <= share_of, py_round(F.col("n") * 100.0 / head, 1))
    return top.select("rank", "job_title", "n", share.alias("share_of_top6"))


def top_companies(store: DataFrame, n: int = 8) -> DataFrame:
    """Employers with the most listings and their share of all listings."""
    total = store.agg(F.count(F.lit(1))).scalar()
    top = top_counts(store, "company", n)
    return top.select("rank", "company", "n", py_round(F.col("n") * 100.0 / total, 1).alias("pct"))


def skill_counts(store: DataFrame, stop_items: list[str] = SKILL_STOP_ITEMS, by: list[str] = ()) -> DataFrame:
    """Occurrences of every skill item (trimmed, lower-cased), repeats counted,
    in all rows or per value of the columns ``by``."""
    items = store.select(*by, F.explode(skill_items(F.array_join("skills", ","), stop_items)).alias("skill"))
    return items.groupBy(*by, "skill").agg(F.count(F.lit(1)).alias("n"))


def top_skills(store: DataFrame, n: int = 12, stop_items: list[str] = SKILL_STOP_ITEMS) -> DataFrame:
    counts = skill_counts(store, stop_items)
    top = counts.orderBy(F.desc("n"), F.asc("skill")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("skill")))
    return top.select(rank.cast("int").alias("rank"), "skill", "n")


def experience_histogram(store: DataFrame, bands=EXPERIENCE_BANDS) -> DataFrame:
    """Listings per experience band (years clipped to [0, 30]); empty bands
    have count 0 and missing years count nowhere."""
    raw = F.col("experience_years")
    # least/greatest skip nulls, so missing years are kept null explicitly.
    years = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(30.0)))
    band = None
    for ordinal, _, low, high in bands:
        cond = (years >= low) & (years < high)
        band = F.when(cond, F.lit(ordinal)) if band is None else band.when(cond, F.lit(ordinal))
    counts = store.select(band.alias("ordinal")).groupBy("ordinal").agg(F.count(F.lit(1)).alias("n"))
    spark = store.sparkSession
    labels = spark.createDataFrame([(o, label) for o, label, _, _ in bands], "ordinal int, band string")
    return (
        labels.join(F.broadcast(counts), "ordinal", "left")
        .select("ordinal", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("ordinal")
    )


def top_paying_roles(store: DataFrame, n: int = 8) -> DataFrame:
    """Titles with the highest mean pay (no minimum group size)."""
    means = (
        store.filter(F.col("salary_lpa").isNotNull())
        .groupBy("job_title")
        .agg(exact_mean(F.col("salary_lpa")).alias("mean"))
        .filter(_enough_pay(store))
    )
    top = means.orderBy(F.desc("mean"), F.asc("job_title")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("mean"), F.asc("job_title")))
    label = F.when(
        F.length("job_title") > LABEL_CHARS, F.concat(F.substring("job_title", 1, LABEL_CHARS), F.lit("…"))
    ).otherwise(F.col("job_title"))
    return top.select(rank.cast("int").alias("rank"), "job_title", label.alias("label"),
                      py_round(F.col("mean"), 1).alias("avg_lpa"))


def upper_fence(rows: DataFrame, pay: str, factor: float) -> Column:
    """Scalar: Q3 + factor x IQR of the column, with interpolated quartiles."""
    quartiles = rows.agg(F.percentile(pay, [0.25, 0.75]).alias("q"))
    return quartiles.select(F.col("q")[1] + factor * (F.col("q")[1] - F.col("q")[0])).scalar()


def trimmed_rows(store: DataFrame, factor: float = WIDE_FENCE) -> DataFrame:
    """Paid rows from 1 LPA up to the wide upper fence (empty when there is
    too little pay); adds the ``fence`` column."""
    floor = store.filter(F.col("salary_lpa") >= PAY_FLOOR)
    fence = upper_fence(floor, "salary_lpa", factor)
    return floor.withColumn("fence", fence).filter(
        (F.col("salary_lpa") <= F.col("fence")) & _enough_pay(store)
    )


def trimmed_market_mean(store: DataFrame) -> DataFrame:
    """Mean pay after the floor and the wide fence (6.0 with too little pay)."""
    kept = trimmed_rows(store)
    stats = kept.agg(
        exact_mean(F.col("salary_lpa")).alias("mean"),
        F.count(F.lit(1)).alias("n"),
        F.max("fence").alias("fence"),
    )
    enough = _enough_pay(store)
    return stats.select(
        F.when(enough, py_round(F.col("mean"), 2)).otherwise(F.lit(FALLBACK_MARKET_MEAN)).alias("market_mean"),
        F.when(enough, F.col("n")).alias("trimmed_rows"),
        F.when(enough, F.col("fence")).alias("fence"),
    )


def pay_benchmarks(store: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Trimmed mean pay per title and per city with at least ``min_rows`` rows."""
    kept = trimmed_rows(store)
    stats = kept.groupingSets([["job_title"], ["city"]], "job_title", "city").agg(
        F.grouping_id().alias("_gid"),
        exact_mean(F.col("salary_lpa")).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        stats.filter(F.col("n") >= min_rows)
        .select(
            F.when(F.col("_gid") == 1, F.lit("role")).otherwise(F.lit("city")).alias("dimension"),
            F.when(F.col("_gid") == 1, F.col("job_title")).otherwise(F.col("city")).alias("name"),
            py_round(F.col("mean"), 2).alias("mean_lpa"),
            "n",
        )
        .orderBy("dimension", "name")
    )


def skill_premium(store: DataFrame, n_skills: int = 12, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """For each top skill, trimmed mean pay of listings naming it (substring
    of the joined, lower-cased skills) minus the rounded market mean."""
    skills = top_skills(store, n_skills).select("skill")
    kept = trimmed_rows(store).select(
        "salary_lpa", F.lower(F.array_join("skills", ", ")).alias("_skills")
    )
    market = trimmed_market_mean(store).select("market_mean").scalar()
    # The skill list is bounded by n_skills rows, so it is broadcast.
    matched = kept.join(F.broadcast(skills), F.col("_skills").contains(F.col("skill")))
    return (
        matched.groupBy("skill")
        .agg(F.count(F.lit(1)).alias("n"), exact_mean(F.col("salary_lpa")).alias("mean"))
        .filter(F.col("n") >= min_rows)
        .select("skill", "n", py_round(F.col("mean") - market, 2).alias("premium_lpa"))
    )


def top_within(store: DataFrame, group: str, item: str, n: int = 10) -> DataFrame:
    """For every value of ``group``, its ``n`` most frequent ``item`` values."""
    counts = store.groupBy(group, item).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("n"), F.asc(item)))
    return counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n).select(group, "rank", item, "n")


def top_cities_per_role(store: DataFrame, n: int = 10) -> DataFrame:
    return top_within(store, "job_title", "city", n)


def top_roles_per_city(store: DataFrame, n: int = 10) -> DataFrame:
    return top_within(store, "city", "job_title", n)


def market_kpis(store: DataFrame) -> DataFrame:
    """Headline figures: size, leading city and title, distinct counts, mean
    and median pay (with enough pay) and the latest posting date."""

    def leader(col: str) -> Column:
        counts = store.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.min_by(col, F.struct(-F.col("n"), F.col(col)))).scalar()

    enough = _enough_pay(store)
    latest = F.max("date_posted")
    return store.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("city").alias("unique_cities"),
        F.count_distinct("job_title").alias("unique_roles"),
        exact_mean(F.col("salary_lpa")).alias("_mean"),
        F.median("salary_lpa").alias("_median"),
        F.coalesce(F.date_format(latest, "d-M-yyyy"), F.lit("N/A")).alias("latest_date"),
    ).select(
        "total_jobs",
        leader("city").alias("top_city"),
        leader("job_title").alias("top_role"),
        "unique_cities",
        "unique_roles",
        F.when(enough, py_round(F.col("_mean"), 1)).alias("avg_salary"),
        F.when(enough, py_round(F.col("_median"), 1)).alias("median_salary"),
        "latest_date",
    )


def experience_pay_sample(store: DataFrame, points: int = SAMPLE_POINTS) -> DataFrame:
    """A reproducible sample of trimmed (years, pay) points for a scatter chart.

    Rows with pay of at least 1 LPA and 0-20 years are fenced at the wide
    fence fitted on them; the sample keeps the points with the smallest MD5
    bucket of their id, so it is stable across runs and engines.
    """
    years, pay = F.col("experience_years"), F.col("salary_lpa")
    base = store.filter((pay >= PAY_FLOOR) & years.between(0.0, SAMPLE_MAX_YEARS))
    fence = upper_fence(base, "salary_lpa", WIDE_FENCE)
    kept = base.filter((pay <= fence) & _enough_pay(store))
    h = md5_bucket(F.col("ingest_seq").cast("string"))
    sample = kept.withColumn("_h", h).orderBy("_h", "ingest_seq").limit(points)
    band = (
        F.when(years < 1, 0).when(years < 3, 1).when(years < 5, 2).when(years < 8, 3).otherwise(4)
    )
    return sample.select(
        "ingest_seq",
        py_round(years, 1).alias("years"),
        py_round(pay, 1).alias("pay"),
        band.cast("int").alias("band"),
        "job_title",
        "company",
        "city",
    )


def benchmark_estimate(profiles: DataFrame, store: DataFrame) -> DataFrame:
    """Estimate pay for profiles from market benchmarks alone.

    base = 0.45 role mean + 0.30 city mean + the market mean on the remaining
    weight; it is scaled by experience (6% a year around 2 years, at least
    0.6) and raised by 0.15 x the premiums of the profile's skills.
    """
    bench = pay_benchmarks(store)
    roles = bench.filter(F.col("dimension") == "role").select(F.col("name").alias("_role"), F.col("mean_lpa").alias("_rm"))
    cities = bench.filter(F.col("dimension") == "city").select(F.col("name").alias("_city"), F.col("mean_lpa").alias("_cm"))
    premiums = skill_premium(store).select("skill", "premium_lpa")
    market = trimmed_market_mean(store).select("market_mean").scalar()

    p = profiles.select(
        "profile_id", "job_title", "city", "experience_years",
        F.array_distinct(F.transform(F.coalesce("skills", F.array().cast("array<string>")),
                                     lambda s: F.lower(F.trim(s)))).alias("_skills"),
    )
    # Premiums are at most one row per top skill, so they are broadcast.
    bonus = (
        p.select("profile_id", "_skills")
        .join(F.broadcast(premiums), F.array_contains(F.col("_skills"), F.col("skill")))
        .groupBy("profile_id")
        .agg(F.sum("premium_lpa").alias("_premium_sum"))
    )
    joined = (
        p.join(roles, p["job_title"] == roles["_role"], "left")
        .join(cities, p["city"] == cities["_city"], "left")
        .join(bonus, "profile_id", "left")
    )
    role_given = F.col("job_title").isNotNull() & (F.col("job_title") != "")
    city_given = F.col("city").isNotNull() & (F.col("city") != "")
    role_mean = F.when(role_given, F.coalesce("_rm", market)).otherwise(market)
    city_mean = F.when(city_given, F.coalesce("_cm", market)).otherwise(market)
    rw = F.when(role_given, 0.45).otherwise(0.0)
    cw = F.when(city_given, 0.30).otherwise(0.0)
    base = role_mean * rw + city_mean * cw + market * (F.lit(1.0) - rw - cw)
    years = F.col("experience_years")
    factor = F.greatest(F.lit(1.0) + (years - 2.0) * 0.06, F.lit(0.6))
    skill_bonus = F.coalesce(F.col("_premium_sum"), F.lit(0.0)) * 0.15
    estimate = F.greatest(base * factor + skill_bonus, F.lit(1.0))
    valid = (role_given | city_given) & years.isNotNull()

    def out(c: Column, places: int) -> Column:
        return F.when(valid, py_round(c, places))

    return joined.select(
        "profile_id",
        out(estimate, 1).alias("estimate_lpa"),
        out(estimate * 0.78, 1).alias("low_lpa"),
        out(estimate * 1.22, 1).alias("high_lpa"),
        out(role_mean, 1).alias("role_mean"),
        out(city_mean, 1).alias("city_mean"),
        out(factor, 2).alias("exp_factor"),
        out(skill_bonus, 1).alias("skill_bonus"),
    )
