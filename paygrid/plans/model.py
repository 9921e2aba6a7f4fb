"""Pay-model jobs: model table, features, fits, metrics, bundle and scoring."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.numbers import py_round
from paygrid.functions.parsing import metro, role_family, seniority
from paygrid.operators import features as feat
from paygrid.operators import training
from paygrid.operators.dedup import first_seen
from paygrid.operators.market import trimmed_rows
from paygrid.plans.base import store_facts
from paygrid.plans.ingest import external_rows
from paygrid.session import materialize, new_work_dir
from paygrid.sources.tables import read_table


@dataclass
class ModelInputs:
    """The split, fenced model table and what was fitted on its training rows."""

    table: DataFrame     # every model-table row with its split
    fenced: DataFrame    # rows kept by the fence, both splits
    fence: float
    store: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.fenced.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.fenced.filter(F.col("split") == "test")


def model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    """Build the model table once: store plus imported rows, split by row id,
    fenced with the fence fitted on training rows."""
    store = materialize(store_facts(spark, data_dir))
    table = materialize(feat.holdout_split(feat.model_table(store, external_rows(spark, data_dir))))
    fence = feat.fit_fence(table.filter(F.col("split") == "train"))
    fence_value = table.select(fence).first()[0]
    fenced = materialize(feat.apply_fence(table, F.lit(fence_value)))
    return ModelInputs(table, fenced, fence_value, store)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    return m.table.select("row_id", "split", "source", "salary_lpa")


def outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    return feat.fence_report(m.table, F.lit(m.fence))


def label_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    return feat.label_and_weights(m.train).select("row_id", "label", "weight")


def target_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fit_encoders(model_inputs(spark, data_dir).train)


def fuzzy_category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    encoders = materialize(feat.fit_encoders(m.train))
    return feat.unseen_matches(encoders, m.test).select("feature", "value", "match", "ratio")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    encoders = materialize(feat.fit_encoders(m.train))
    return feat.target_encode(m.fenced, encoders).select("row_id", "split", "role_enc", "city_enc", "company_enc")


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.skill_vocabulary(model_inputs(spark, data_dir).train)


def skill_multihot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 indicator per vocabulary skill for every stored listing."""
    m = model_inputs(spark, data_dir)
    # The vocabulary is a fitted model parameter of at most 20 terms.
    vocab = [r["skill"] for r in feat.skill_vocabulary(m.train).orderBy("rank").collect()]
    text = feat.skills_text(F.col("skills"))
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(term).alias("skill"), text.contains(term).cast("int").alias("present"))
        for i, term in enumerate(vocab)
    ])
    return m.store.select("ingest_seq", F.inline(cells))


def seniority_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_facts(spark, data_dir)
    return store.select("ingest_seq", seniority(F.col("job_title")).alias("seniority"))


def role_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_facts(spark, data_dir)
    return store.select("ingest_seq", role_family(F.col("job_title")).alias("role_family"))


def metro_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_facts(spark, data_dir)
    return store.select("ingest_seq", metro(F.col("city")).alias("metro"))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_facts(spark, data_dir)
    return feat.numeric_features(store).select("ingest_seq", "tier", "years", "years_x_seniority", "years_sq")


def _features(m: ModelInputs) -> tuple[feat.FeatureState, DataFrame]:
    state = feat.fit_features(m.train)
    rows = materialize(feat.label_and_weights(state.transform(m.fenced)))
    return state, rows


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    _, rows = _features(m)
    return rows.select("row_id", "split", "features", "label")


def _stand_in_predictions(m: ModelInputs) -> DataFrame:
    encoders = materialize(feat.fit_encoders(m.train))
    enc = feat.target_encode(m.test, encoders)
    return materialize(enc.select("row_id", "source", "salary_lpa", F.col("role_enc").alias("pred")))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split metrics of the role-mean predictor (a fixed baseline)."""
    return training.holdout_metrics(_stand_in_predictions(model_inputs(spark, data_dir)))


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.metrics_by_source(_stand_in_predictions(model_inputs(spark, data_dir)))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay quartiles and 90th percentile per role family from mergeable
    quantile sketches (fixed memory per group, however hot the group)."""
    store = store_facts(spark, data_dir)
    q = F.percentile_approx("salary_lpa", [0.25, 0.5, 0.75, 0.9], 10000)
    stats = (
        store.filter(F.col("salary_lpa").isNotNull())
        .groupBy(role_family(F.col("job_title")).alias("role_family"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return stats.select("role_family", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75", "p90"])])


def pay_by_family_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed pay per role family and metro, groups of at least 3 rows."""
    from paygrid.functions.numbers import exact_mean

    kept = trimmed_rows(materialize(store_facts(spark, data_dir)))
    stats = kept.groupBy(
        role_family(F.col("job_title")).alias("role_family"), metro(F.col("city")).alias("metro")
    ).agg(
        F.count(F.lit(1)).alias("n"), exact_mean(F.col("salary_lpa")).alias("mean"), F.median("salary_lpa").alias("median")
    )
    return stats.filter(F.col("n") >= 3).select(
        "role_family", "metro", "n", py_round(F.col("mean"), 2).alias("mean_lpa"),
        py_round(F.col("median"), 2).alias("median_lpa"),
    )


def weekly_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and median pay per posting week (Monday) and role family."""
    store = store_facts(spark, data_dir).filter(F.col("date_posted").isNotNull())
    week = F.date_trunc("week", F.col("date_posted")).cast("date")
    return (
        store.groupBy(week.alias("week_start"), role_family(F.col("job_title")).alias("role_family"))
        .agg(F.count(F.lit(1)).alias("postings"), F.median("salary_lpa").alias("m"))
        .select("week_start", "role_family", "postings", py_round(F.col("m"), 2).alias("median_lpa"))
    )


def company_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored employer names similar enough to be one employer."""
    from paygrid.operators.names import near_duplicate_names

    store = store_facts(spark, data_dir)
    names = store.select(F.col("company").alias("name")).filter(F.col("name") != "Unknown").distinct()
    return near_duplicate_names(materialize(names))


def employer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of likely spellings of one employer (connected components)."""
    from paygrid.operators.components import connected_components

    pairs = materialize(company_near_duplicates(spark, data_dir))
    labels = connected_components(pairs.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("company"), F.col("label").alias("cluster"), "cluster_size"
    )


def band_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges from band encoders around a role-mean estimate (stand-in band
    models that SQL can reproduce), widened to contain the estimate."""
    m = model_inputs(spark, data_dir)
    profiles = read_table(spark, data_dir, "profiles").filter(F.col("experience_years").isNotNull())
    est_enc = materialize(feat.fit_encoders(m.train))
    low_enc = materialize(feat.fit_encoders(m.train.filter(F.col("salary_min_lpa") >= 1.0), "salary_min_lpa"))
    high_enc = materialize(feat.fit_encoders(m.train.filter(F.col("salary_max_lpa") >= 1.0), "salary_max_lpa"))
    base = profiles.select("profile_id", "job_title", "city", "company")
    est = feat.target_encode(base, est_enc).select("profile_id", F.col("role_enc").alias("estimate"))
    low = feat.target_encode(base, low_enc).select("profile_id", F.col("role_enc").alias("band_low"))
    high = feat.target_encode(base, high_enc).select("profile_id", F.col("role_enc").alias("band_high"))
    joined = materialize(est).join(materialize(low), "profile_id").join(materialize(high), "profile_id")
    return joined.select(
        "profile_id",
        py_round(F.col("estimate"), 2).alias("estimate_lpa"),
        py_round(F.least("band_low", "estimate"), 2).alias("low_lpa"),
        py_round(F.greatest("band_high", "estimate"), 2).alias("high_lpa"),
        F.lit("band_model").alias("range_source"),
    )


RUN_DATE = dt.date(2026, 7, 1)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a run's counts and baseline quality to a copy of the ledger."""
    from paygrid.operators.ledger import append_run

    m = model_inputs(spark, data_dir)
    metrics = materialize(training.holdout_metrics(_stand_in_predictions(m)))
    raw_rows = first_seen(read_table(spark, data_dir, "raw_listings")).agg(F.count(F.lit(1))).scalar()
    run = metrics.select(
        F.lit(RUN_DATE).alias("run_date"),
        raw_rows.alias("raw_rows"),
        m.store.agg(F.count(F.lit(1))).scalar().alias("stored_rows"),
        m.fenced.agg(F.count(F.lit(1))).scalar().alias("n_samples"),
        F.lit("boosted_trees").alias("best_model"),
        F.col("mae_lpa").alias("test_mae_lpa"),
        F.col("r2_lpa").alias("test_r2"),
        F.lit(28).alias("n_features"),
    )
    ledger = f"{new_work_dir(spark, 'ledger')}/run_history"
    read_table(spark, data_dir, "run_history").write.parquet(ledger)
    return append_run(spark, ledger, run)


# ---------------------------------------------------------------- training

def _settings():
    return training.ModelSettings()


def _fit_and_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    _, rows = _features(m)
    model = training.fit(name, rows.filter(F.col("split") == "train"), _settings(), weighted=True)
    return training.predict_lpa(model, rows.filter(F.col("split") == "test")).select("row_id", "pred_lpa")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted random forest on training features; test-split predictions."""
    return _fit_and_predict(spark, data_dir, "random_forest")


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted boosted trees on training features; test-split predictions."""
    return _fit_and_predict(spark, data_dir, "boosted_trees")


def cv_model_select(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    _, rows = _features(m)
    return training.cross_validate(rows.filter(F.col("split") == "train"), _settings())


def band_models(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(spark, data_dir)
    _, rows = _features(m)
    _, metrics = training.fit_band_models(
        rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test"), _settings()
    )
    return metrics


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from paygrid.operators.bundle import train_bundle

    bundle = train_bundle(spark, model_inputs(spark, data_dir), new_work_dir(spark, "models"), _settings())
    return bundle.importances


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole training job, publish the bundle and report quality."""
    from paygrid.operators.bundle import train_bundle

    bundle = train_bundle(spark, model_inputs(spark, data_dir), new_work_dir(spark, "models"), _settings())
    return bundle.summary


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a bundle, then price every profile with the bundle
    reloaded from storage."""
    from paygrid.operators.bundle import load_bundle, score_profiles, train_bundle

    root = new_work_dir(spark, "models")
    train_bundle(spark, model_inputs(spark, data_dir), root, _settings())
    return score_profiles(load_bundle(spark, root), _profiles(spark, data_dir))


def forest_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tree mean and 10th/90th percentiles of a forest for each profile."""
    from paygrid.operators.bundle import profile_rows

    m = model_inputs(spark, data_dir)
    state, rows = _features(m)
    model = training.fit("random_forest", rows.filter(F.col("split") == "train"), _settings(), weighted=True)
    prof = state.transform(profile_rows(_profiles(spark, data_dir)).filter(F.col("experience_years").isNotNull()))
    return training.forest_interval(model, prof).select(
        "profile_id", "estimate_lpa", "low_lpa", "high_lpa", "range_source"
    )
