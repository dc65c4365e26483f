"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chronofeat.llm.frames import durable_in_few_files


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until all links form stars: each node's larger neighbours are linked to its smallest
    one, then its smaller neighbours are. That takes few rounds even for long chains, and none for stars.
    Links of a node to itself and links with a null end count for nothing.
    """
    edges = durable_in_few_files(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Both directions come from one pass, since a union would double the shuffle's files.
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        around = both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.count_if(F.col("b") < F.col("a")).alias("below"))
        around = durable_in_few_files(around)
        lowest = F.least("a", "low")
        if around.where("below > 1 OR (below = 1 AND high > a)").isEmpty():
            return around.select(F.col("a").alias("node"), lowest.alias("component"))
        large = both.where("b > a").join(around.select("a", lowest.alias("low")), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        edges = durable_in_few_files(large.join(low, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct())
