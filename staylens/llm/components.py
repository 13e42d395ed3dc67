"""Connected components of a table of links, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hook neighbours on the smallest node they meet: the larger ones, or all smaller ones and the node itself."""
    if larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("hub"), F.least("a", "least").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("hub"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("hub", "least"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest node of the component) for every node in (a, b) of long numbers.

    Alternates large-star and small-star steps until every node is linked to its
    component's smallest alone. Nulls and links of a node to itself are left out.
    """
    links = links.toDF("a", "b").where("a <> b")
    edges, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = written(_stars(_stars(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
