"""Rankings of every row, and of employers by pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.operators.market import MIN_GROUP_ROWS, skill_counts, top_skills, trimmed_rows
from paygrid.functions.text import strip_ws
from paygrid.session import store

#: Employer names that name nobody, lower-cased.
NO_EMPLOYER = ["", "unknown", "not mentioned", "nan", "na", "n/a", "none", "null"]


def with_rank(rows: DataFrame, *order: Column, output: str = "rank") -> DataFrame:
    """``rows`` with their place in ``order``, from 1, without gaps or repeats.

    The rows are sorted over all tasks; each then adds the number of rows in the
    tasks before its own, so no task sees them all.
    """
    ordered = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = store(ordered, "ranked").withColumn("_task", F.shiftright("_at", 33))
    tasks = ordered.groupBy("_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = tasks.select("_task", F.expr("sum(_n) OVER (ORDER BY _task) - _n - _first").alias("_shift"))
    return ordered.join(before, "_task").withColumn(output, F.col("_at") + F.col("_shift") + 1).drop("_at", "_task", "_shift")


def employer_pay_ranking(listings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every employer with enough trimmed rows, by mean pay; names of one cluster
    (company, cluster) count together. Pay has two decimals, so means are compared
    as exact fractions, ties going by name."""
    named = trimmed_rows(listings).where(~F.lower(strip_ws(F.col("company"))).isin(NO_EMPLOYER))
    employer = F.coalesce("cluster", "company").alias("employer")
    totals = named.join(clusters.select("company", "cluster"), "company", "left").groupBy(employer).agg(
        F.count("*").alias("n"), F.sum(F.round(F.col("salary_lpa") * 100).cast("decimal(18,0)")).cast("decimal(18,0)").alias("cents")
    )
    totals = totals.where(F.col("n") >= MIN_GROUP_ROWS)
    ranked = with_rank(totals, (F.col("cents") / F.col("n").cast("decimal(18,0)")).desc(), F.asc("employer"))
    mean = F.col("cents").cast("double") / (F.col("n") * 100.0)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "employer", "n", mean.alias("mean_lpa"))


def skill_demand_trend(listings: DataFrame) -> DataFrame:
    """For each month with listings and each top skill, how often it is asked for."""
    month = F.trunc("date_posted", "month").alias("month")
    dated = listings.where("date_posted IS NOT NULL").select(month, "skills")
    top = top_skills(listings).select("skill")
    months = dated.groupBy("month").agg(F.count("*").alias("listings"))
    # At most twelve skills stand beside each month.
    grid = months.join(F.broadcast(top))
    found = skill_counts(dated, by=["month"]).withColumnRenamed("n", "found")
    counts = grid.join(found, ["month", "skill"], "left").withColumn("n", F.coalesce("found", F.lit(0)))
    rank = F.expr("row_number() OVER (PARTITION BY month ORDER BY n DESC, skill)").cast("int")
    return counts.select("month", "skill", "n", (F.col("n") / F.col("listings")).alias("share"), rank.alias("rank"))
