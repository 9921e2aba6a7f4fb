"""Model table, holdout split, outlier fence and the 28 pay-model features.

Order guards against leakage: rows are split first, the outlier fence is
fitted on training rows, and encoders and the skill vocabulary are fitted on
fenced training rows only. Encoders stay distributed tables joined to the
rows; only the 20-term vocabulary is small enough to hold as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.dictionaries import SKILL_STOP_ITEMS
from paygrid.functions.numbers import md5_bucket
from paygrid.functions.parsing import UNKNOWN, metro, role_family, seniority, tier_ordinal, company_tier
from paygrid.functions.text import skill_items, strip_ws
from paygrid.operators.names import best_matches

TEST_BUCKETS = 5          # a row is a test row when its hash bucket is 0 of 5
FENCE_IQR = 1.5
PAY_FLOOR = 1.0
MIN_ENCODER_ROWS = 3
VOCABULARY_SIZE = 20
EXTERNAL_WEIGHT = 3.0
ENCODED = [("role", "role_family"), ("city", "metro"), ("company", "company_key")]
NUMERIC_FEATURES = ["role_enc", "city_enc", "company_enc", "tier", "seniority", "years",
                    "years_x_seniority", "years_sq"]


def model_table(store: DataFrame, external: DataFrame | None = None) -> DataFrame:
    """Store rows (``listing:<seq>``) and imported rows (``<export>:<row>``)
    with pay and years, in one table keyed by ``row_id``."""
    cols = ["job_title", "company", "city", "company_tier", "experience_years", "salary_lpa",
            "salary_min_lpa", "salary_max_lpa", "skills", "source"]
    parts = store.select(F.concat(F.lit("listing:"), F.col("ingest_seq").cast("string")).alias("row_id"), *cols)
    if external is not None:
        ext = external.select(
            F.concat(F.col("export"), F.lit(":"), F.col("row_no").cast("string")).alias("row_id"), *cols
        )
        parts = parts.unionByName(ext)
    return parts.filter(F.col("salary_lpa").isNotNull() & F.col("experience_years").isNotNull())


def holdout_split(table: DataFrame) -> DataFrame:
    """Adds ``split``: test when the MD5 bucket of ``row_id`` is 0 mod 5."""
    bucket = md5_bucket(F.col("row_id")) % TEST_BUCKETS
    return table.withColumn("split", F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train")))


def fit_fence(train: DataFrame, factor: float = FENCE_IQR) -> Column:
    """Scalar upper fence Q3 + factor x IQR of training pay at or above 1 LPA."""
    q = train.filter(F.col("salary_lpa") >= PAY_FLOOR).agg(F.percentile("salary_lpa", [0.25, 0.75]).alias("q"))
    return q.select(F.col("q")[1] + factor * (F.col("q")[1] - F.col("q")[0])).scalar()


def apply_fence(rows: DataFrame, fence: Column) -> DataFrame:
    """Rows with 1 LPA <= pay <= fence (both inclusive); adds ``fence``."""
    return rows.withColumn("fence", fence).filter(
        (F.col("salary_lpa") >= PAY_FLOOR) & (F.col("salary_lpa") <= F.col("fence"))
    )


def fence_report(split_rows: DataFrame, fence: Column) -> DataFrame:
    """Per split: rows in, kept, removed, the fence and kept pay statistics."""
    pay = F.col("salary_lpa")
    kept = (pay >= PAY_FLOOR) & (pay <= fence)
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("removed"),
        F.first(fence).alias("fence"),
        F.min(F.when(kept, pay)).alias("pay_min"),
        F.max(F.when(kept, pay)).alias("pay_max"),
        F.median(F.when(kept, pay)).alias("pay_median"),
    )


def with_categories(rows: DataFrame) -> DataFrame:
    """Adds the encoded categories: role family, metro and trimmed company."""
    return rows.withColumn("role_family", role_family(F.col("job_title"))).withColumn(
        "metro", metro(F.col("city"))
    ).withColumn("company_key", F.coalesce(strip_ws(F.col("company")), F.lit(UNKNOWN)))


def label_and_weights(train: DataFrame, weight_other: float = EXTERNAL_WEIGHT) -> DataFrame:
    """Log-pay label and a sample weight favouring rows not from the scrape."""
    return train.withColumn("label", F.log1p("salary_lpa")).withColumn(
        "weight", F.when(F.col("source") == "scrape", F.lit(1.0)).otherwise(F.lit(weight_other))
    )


def fit_encoders(train: DataFrame, target: str = "salary_lpa") -> DataFrame:
    """Sum and count of pay per role family, metro and company, plus one
    ``global`` row, in a single grouping-sets aggregation."""
    rows = with_categories(train)
    value = F.col(target).cast("decimal(30,2)")
    stats = rows.groupingSets(
        [["role_family"], ["metro"], ["company_key"], []], "role_family", "metro", "company_key"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum(value).cast("double").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    feature = (
        F.when(F.col("_gid") == 3, F.lit("role"))
        .when(F.col("_gid") == 5, F.lit("city"))
        .when(F.col("_gid") == 6, F.lit("company"))
        .otherwise(F.lit("global"))
    )
    category = (
        F.when(F.col("_gid") == 3, F.col("role_family"))
        .when(F.col("_gid") == 5, F.col("metro"))
        .when(F.col("_gid") == 6, F.col("company_key"))
    )
    return stats.select(feature.alias("feature"), category.alias("category"), "total", "n")


def unseen_matches(encoders: DataFrame, rows: DataFrame) -> DataFrame:
    """For each feature, distinct values of ``rows`` absent from the encoder
    categories, each with its closest known category (ratio >= 0.85)."""
    rows = with_categories(rows)
    parts = []
    for feature, column in ENCODED:
        known = encoders.filter(F.col("feature") == feature).select(F.col("category").alias("name"))
        values = rows.select(F.col(column).alias("name")).distinct()
        unseen = values.join(known, "name", "left_anti")
        parts.append(best_matches(unseen, known).select(F.lit(feature).alias("feature"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_encode(rows: DataFrame, encoders: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Replace role family, metro and company by mean training pay.

    Known categories with at least 3 training rows get their mean, rarer
    ones the global mean; unseen values take their fuzzy match's mean (no
    minimum) or the global mean.
    """
    rows = with_categories(rows)
    if matches is None:
        matches = unseen_matches(encoders, rows).checkpoint(eager=True)
    glob = encoders.filter(F.col("feature") == "global").select((F.col("total") / F.col("n")).alias("g"))
    g = glob.scalar()
    for feature, column in ENCODED:
        enc = encoders.filter(F.col("feature") == feature).select(
            F.col("category").alias(column),
            F.when(F.col("n") >= MIN_ENCODER_ROWS, F.col("total") / F.col("n")).alias(f"_known_{feature}"),
            F.lit(True).alias(f"_seen_{feature}"),
        )
        fuzzy = (
            matches.filter(F.col("feature") == feature)
            .join(
                encoders.filter(F.col("feature") == feature).select(
                    F.col("category").alias("match"), (F.col("total") / F.col("n")).alias(f"_fuzzy_{feature}")
                ),
                "match",
            )
            .select(F.col("value").alias(column), f"_fuzzy_{feature}")
        )
        rows = rows.join(enc, column, "left").join(fuzzy, column, "left")
        value = F.when(
            F.col(f"_seen_{feature}").isNotNull(), F.coalesce(F.col(f"_known_{feature}"), g)
        ).otherwise(F.coalesce(F.col(f"_fuzzy_{feature}"), g))
        rows = rows.withColumn(f"{feature}_enc", value).drop(
            f"_known_{feature}", f"_seen_{feature}", f"_fuzzy_{feature}"
        )
    return rows


def skill_vocabulary(train: DataFrame, size: int = VOCABULARY_SIZE, stop_items=SKILL_STOP_ITEMS) -> DataFrame:
    """The ``size`` most frequent skill items of the training rows (items
    trimmed and lower-cased, repeats counted); ranked, ties by name."""
    from pyspark.sql import Window

    items = train.select(F.explode(skill_items(F.array_join("skills", ","), stop_items)).alias("skill"))
    counts = items.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("skill")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("skill")))
    return top.select(rank.cast("int").alias("rank"), "skill", "n")


def skills_text(col: Column) -> Column:
    """Skills joined by ', ' and lower-cased (empty for none)."""
    return F.lower(F.coalesce(F.array_join(col, ", "), F.lit("")))


def skill_flags(skills: Column, vocabulary: list[str]) -> list[Column]:
    """One 0/1 column per vocabulary term, by substring of the joined skills."""
    text = skills_text(skills)
    return [
        F.when(text.contains(term), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"skill_{i + 1}")
        for i, term in enumerate(vocabulary)
    ]


def numeric_features(rows: DataFrame) -> DataFrame:
    """Tier ordinal, seniority, years, years x seniority and years squared."""
    tier_label = F.col("company_tier") if "company_tier" in rows.columns else company_tier(F.col("company"))
    years = F.col("experience_years").cast("double")
    level = seniority(F.col("job_title"))
    return (
        rows.withColumn("tier", tier_ordinal(F.coalesce(tier_label, company_tier(F.col("company")))))
        .withColumn("seniority", level)
        .withColumn("years", years)
        .withColumn("years_x_seniority", years * level)
        .withColumn("years_sq", years * years)
    )


@dataclass
class FeatureState:
    """Everything fitted on training rows that turns rows into features."""

    encoders: DataFrame
    vocabulary: list[str]

    @property
    def feature_names(self) -> list[str]:
        return NUMERIC_FEATURES + [f"skill_{t}" for t in self.vocabulary]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds the numeric feature columns and ``features`` (an array in the
        fixed order). Missing vocabulary terms give 0."""
        encoded = numeric_features(target_encode(rows, self.encoders))
        flags = skill_flags(F.col("skills"), self.vocabulary)
        out = encoded.select("*", *flags)
        cols = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [
            F.col(f"skill_{i + 1}") for i in range(len(self.vocabulary))
        ]
        return out.withColumn("features", F.array(*cols))


def fit_features(train: DataFrame) -> FeatureState:
    """Fit encoders and the skill vocabulary on fenced training rows."""
    encoders = fit_encoders(train).checkpoint(eager=True)
    vocab = [r["skill"] for r in skill_vocabulary(train).orderBy("rank").collect()]
    return FeatureState(encoders, vocab)
