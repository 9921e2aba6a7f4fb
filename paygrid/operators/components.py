"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex (``v``) with the smallest vertex of its component.

    ``edges`` has the columns src and dst. Each round gives a vertex the
    smallest label among its own, its neighbours' and its label's label; the
    last shortens long chains, so rounds grow with the logarithm of a chain.
    It runs until no label changes, whatever the number of rounds. Labels are
    written to the shared folder each round, so a lost executor costs one
    round at most.
    """
    both = store(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where("src IS NOT NULL AND dst IS NOT NULL")
        .distinct(),
        "edges",
    )
    labels = store(
        both.groupBy(F.col("src").alias("v")).agg(F.least("src", F.min("dst")).alias("label")).withColumn("moved", F.lit(True)),
        "labels",
    )
    while labels.where("moved").limit(1).count():
        known = labels.select("v", "label")
        near = both.join(known.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v"), "label")
        far = known.join(known.select(F.col("v").alias("label"), F.col("label").alias("next")), "label").select(
            "v", F.col("next").alias("label")
        )
        labels = store(
            known.withColumn("old", F.col("label"))
            .unionByName(near.unionByName(far), allowMissingColumns=True)
            .groupBy("v")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
            .select("v", "label", (F.col("label") != F.col("old")).alias("moved")),
            "labels",
        )
    return labels.select("v", "label")
