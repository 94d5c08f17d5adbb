"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.operators.joins import sized


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node that `links` (columns a, b) join with another: root is the smallest node reachable.

    Nodes are of any type that Spark can order, structs included. Alternates two rewirings
    until the links no longer change: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Links never grow in number, and chains
    shorten geometrically. Links of a node with itself and NULL ends are ignored.
    """
    links = links.select("a", "b").dropna()
    edges = sized(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _rewired(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _rewired(larger)
        edges = sized(smaller.select("b", "low").union(smaller.select("a", "low")).toDF("a", "b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        seen = state


def _rewired(edges: DataFrame) -> DataFrame:
    """Each edge with `low`, the smallest of its node `a` and that node's neighbours."""
    lowest = edges.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return edges.join(lowest, edges["a"] == lowest["at"]).drop("at")
