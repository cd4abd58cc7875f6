"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.llm.lineage import saved


def _hook(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones if ``upward``, else the
    smaller ones and itself) to its smallest neighbour."""
    if upward:
        near = links.union(links.select("b", "a")).toDF("u", "v")
    else:
        near = links.toDF("u", "v")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = near.join(least, "u")
    if upward:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two id columns): the
    component is the smallest node reachable.

    Alternates two kinds of hooking until nothing changes, which takes about
    log2 of the number of nodes rounds at most. No node's neighbours ever meet
    in one row: only minima are aggregated, and a node with very many links
    is a skewed join key that Spark splits.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = saved(_hook(_hook(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
