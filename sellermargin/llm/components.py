"""Connected components of links between ids, without holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every id in `links` (a, b): id and component, the smallest id that links lead to.

    Rounds of large and small stars: each id's neighbours are linked to the smallest of them,
    first the larger neighbours, then the smaller ones. The links shrink to stars around the
    smallest ids in a number of rounds that grows with the logarithm of a component's size.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour and no larger one, or larger ones alone."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("up")))
    open_ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("links")).where("up > 0 and links > 1")
    return open_ids.count() == 0
