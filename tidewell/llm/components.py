"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps that keep connectivity: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. The links shrink to stars in a number of
    rounds that grows with the logarithm of the graph's size. Only aggregates leave a node,
    so a node with very many links does not burden one task.
    """
    spark = links.sparkSession
    edges = stage(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    size = None
    while True:
        both = edges.union(edges.select("b", "a"))
        # larger neighbours move to the smallest node around (itself included)
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stage(spark, large.distinct(), "links")
        # smaller neighbours, and the node itself, move to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.where("a <> b").union(least.select("n", "m"))
        edges = stage(spark, small.distinct(), "links")
        # equal counts and sums of both ends mean that nothing moved
        now = tuple(edges.agg(F.count("*"), F.sum("a"), F.sum("b")).first())
        if now == size:
            break
        size = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
