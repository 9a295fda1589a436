"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``u``, ``v``) with the smallest node it reaches.

    Large-star and small-star steps alternate until every edge points from a node to its label.
    Each step is a partial minimum and a join that Spark can split for hot nodes; no step gathers
    a component.  Returns ``node, component``; loops and nulls are ignored.
    """
    edges = (edges.where("u != v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        before = state
        edges = stored(_small_star(_large_star(edges)), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour, itself included."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(
        F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(
        "u != v").union(least).distinct()
