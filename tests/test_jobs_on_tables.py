"""Jobs over the landed test tables: reference SQL where SQL states the
result, invariants elsewhere. Runs on the smallest scale and on the copy
with nulls, repeated rows and repeated keys."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from paygrid.plans import ingest, listings, market
from paygrid.plans.base import clean_rows, store_rows

SCALES = ["sf0.001", "odd"]


def _dir(root, scale):
    return f"{root}/{scale}"


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW raw_listings AS SELECT * FROM '{data_dir}/raw_listings.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_first_seen_matches_sql(spark, data_root, scale):
    d = _dir(data_root, scale)
    got = sorted(r.ingest_seq for r in listings.dedup_first_seen(spark, d).collect())
    want = sorted(r[0] for r in _duck(d, listings.DEDUP_FIRST_SEEN_SQL))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_raw_batch_novelty_matches_sql(spark, data_root, scale):
    d = _dir(data_root, scale)
    got = [tuple(r) for r in listings.raw_batch_novelty(spark, d).collect()]
    want = [tuple(r) for r in _duck(d, listings.RAW_BATCH_NOVELTY_SQL)]
    assert got == want
    assert all(r[1] == r[2] + r[3] + r[4] for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_experience_matches_sql(spark, data_root, scale):
    d = _dir(data_root, scale)
    got = {r.ingest_seq: r.experience_years for r in listings.experience_standardize(spark, d).collect()}
    want = {r[0]: r[1] for r in _duck(d, listings.EXPERIENCE_STANDARDIZE_SQL)}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, abs_tol=0.051), (k, v, got[k])


@pytest.mark.parametrize("scale", SCALES)
def test_clean_and_store_invariants(spark, data_root, scale):
    d = _dir(data_root, scale)
    report = {r.rule: r for r in listings.listing_filter(spark, d).collect()}
    raw_n = spark.read.parquet(f"{d}/raw_listings.parquet").count()
    assert report["all_null"].removed + report["no_pay"].removed + report["kept"].rows == raw_n
    clean = clean_rows(spark, d)
    assert clean.filter(F.col("salary_lpa").isNull() | F.col("experience_years").isNull()).count() == 0
    store = store_rows(spark, d)
    keys = ["job_title", "company", "city", "date_posted"]
    assert store.count() == store.select(*keys).distinct().count()
    audit = listings.quality_audit(spark, d).first()
    assert audit.passed and audit.rows == clean.count()


@pytest.mark.parametrize("scale", SCALES)
def test_store_round_trip_and_market_tables(spark, data_root, scale):
    d = _dir(data_root, scale)
    built = ingest.listings_store_build(spark, d)
    assert set(built.columns) == set(store_rows(spark, d).columns)
    assert built.count() == store_rows(spark, d).count()
    published = {r.table: r.rows for r in market.market_publish(spark, d).collect()}
    assert published["experience_histogram"] == 5 and published["market_kpis"] == 1
    assert published["top_cities"] <= 10 and published["top_skills"] <= 12


@pytest.mark.parametrize("scale", SCALES)
def test_raw_export_reads_back_identical(spark, data_root, scale):
    d = _dir(data_root, scale)
    back = ingest.raw_export(spark, d)
    hist = ingest.raw_listing_accumulate(spark, d).select(*back.columns)
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0
