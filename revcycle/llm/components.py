"""Connected components of a graph whose edges no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.shared import keep


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join a vertex's neighbours to the least of them (or to the vertex, if that is less)."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(least, "u")
    if larger_only:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))))
    return moved.filter("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): each vertex as `id` with `component`, the least id it can reach.

    Every round turns neighbourhoods into stars around their least vertex, first
    among the larger neighbours, then among the smaller ones, which takes a number of
    rounds that grows with the logarithm of the graph.  A vertex with many
    neighbours is only ever on the side of a join that Spark can split.
    """
    stars = keep(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .filter("u <> v").distinct())
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both, larger_only=True)
        stars = keep(_towards_least(large, larger_only=False))
        state = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
                    .union(stars.select("v", "v").distinct()))
        before = state
