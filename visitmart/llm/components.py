"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node that is
    linked to a smaller one. Other nodes have no row: they are their component's
    smallest.

    ``edges`` has two columns of ids, in any order. Links are rewired towards
    smaller ids, first from every node's larger and then from its smaller
    neighbours, until each node hangs on the smallest of its component. Each
    step is stored below ``folder``, so no plan grows with the number of steps.
    Neighbours are never gathered: a node's minimum is combined before the
    shuffle.
    """
    a, b = edges.columns
    step, state = 0, None
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    while True:
        links.write.parquet(f"{folder}/step-{step}")
        links = spark.read.schema("u long, v long").parquet(f"{folder}/step-{step}")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        up = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        up = up.where("u != v").distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links, step = down.where("u != v").distinct(), step + 1
