"""Jobs on demand, pay and search results over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import landings, ranking
from paygrid.operators.components import connected_components
from paygrid.operators.dedup import first_seen
from paygrid.operators.names import near_duplicate_names
from paygrid.plans.base import store_facts
from paygrid.plans.ingest import CANDIDATE_ORDER, landed_postings
from paygrid.session import store
from paygrid.sources import feeds
from paygrid.sources.tables import read_table


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's landings, from its first to its last."""
    return landings.posting_history(read_table(spark, data_dir, "raw_listings"))


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which searches of both providers bring postings not yet known."""
    kept = store(first_seen(landed_postings(spark, data_dir), CANDIDATE_ORDER).select("origin", "seq"), "kept-postings")
    found = []
    for provider, flatten in (("board", feeds.board_listings), ("aggregator", feeds.aggregator_listings)):
        pages = read_table(spark, data_dir, f"{provider}_pages")
        counts = landings.search_yield(pages, flatten(pages), kept.where(F.col("origin") == provider))
        found.append(counts.select(F.lit(provider).alias("provider"), "*"))
    return found[0].union(found[1])


def employer_pay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employer ranked by pay, its spellings taken together."""
    listings = store(store_facts(spark, data_dir), "listings")
    names = listings.select(F.col("company").alias("name")).where("name != 'Unknown'").distinct()
    pairs = store(near_duplicate_names(store(names, "names")), "name-pairs")
    clusters = connected_components(pairs.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")))
    return ranking.employer_pay_ranking(listings, clusters.select(F.col("v").alias("company"), F.col("label").alias("cluster")))


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand for each top skill."""
    return ranking.skill_demand_trend(store(store_facts(spark, data_dir), "listings"))
