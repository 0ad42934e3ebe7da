"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Return (node, component) for every linked node; a component is named by its smallest node.

    Alternates two rewrites until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then its smaller neighbours. Links only ever move to a smaller
    end, so chains of length n take about log n rounds and the table never grows. A minimum per
    node is aggregated before it is joined back, so a node with very many links is no hot task.
    An empty link table gives an empty result.
    """
    edges = (links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .where("high != low").distinct().checkpoint())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(smallest, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("m").alias("low"))).distinct()
