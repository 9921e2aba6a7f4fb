"""Market statistics jobs over the listing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import market
from paygrid.plans.base import store_facts
from paygrid.sources.tables import read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store rows, materialised once: each statistic reads it several
    times (counts, quartiles, means), so it is not recomputed per use."""
    from paygrid.session import materialize

    return materialize(store_facts(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_kpis(_store(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_cities(_store(spark, data_dir))


def top_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_roles(_store(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_skills(_store(spark, data_dir))


def experience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.experience_histogram(_store(spark, data_dir))


def top_paying_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_paying_roles(_store(spark, data_dir))


def experience_pay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.experience_pay_sample(_store(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_companies(_store(spark, data_dir))


def trimmed_market_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.trimmed_market_mean(_store(spark, data_dir))


def pay_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.pay_benchmarks(_store(spark, data_dir))


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.skill_premium(_store(spark, data_dir))


def top_cities_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_cities_per_role(_store(spark, data_dir))


def top_roles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_roles_per_city(_store(spark, data_dir))


def benchmark_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_table(spark, data_dir, "profiles")
    return market.benchmark_estimate(profiles, _store(spark, data_dir))


MARKET_TABLES = {
    "market_kpis": market.market_kpis,
    "top_cities": market.top_cities,
    "top_roles": market.top_roles,
    "top_skills": market.top_skills,
    "experience_histogram": market.experience_histogram,
    "top_paying_roles": market.top_paying_roles,
    "experience_pay_sample": market.experience_pay_sample,
    "top_companies": market.top_companies,
    "trimmed_market_mean": market.trimmed_market_mean,
    "pay_benchmarks": market.pay_benchmarks,
    "skill_premium": market.skill_premium,
    "top_cities_per_role": market.top_cities_per_role,
    "top_roles_per_city": market.top_roles_per_city,
}


def market_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every market table from one snapshot of the store.

    The store is materialised once into the run's folder, every table is
    computed from that snapshot and written as Parquet and as JSON lines
    (for BI tools); the result lists each table's row count as read back.
    """
    from paygrid.operators.store import STORE_COLUMNS, build_store, read_store
    from paygrid.session import new_work_dir
    from paygrid.plans.base import clean_rows

    out = new_work_dir(spark, "market")
    build_store(clean_rows(spark, data_dir), f"{out}/store")
    snapshot = read_store(spark, f"{out}/store").select(*STORE_COLUMNS)
    counts = []
    for name, job in MARKET_TABLES.items():
        table = job(snapshot)
        table.write.parquet(f"{out}/tables/{name}")
        written = spark.read.parquet(f"{out}/tables/{name}")
        written.write.json(f"{out}/json/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
