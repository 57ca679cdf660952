"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Adds to each edge (u, v) the smallest of u and all its neighbours; u may have any number of them."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every linked node that isn't the smallest of its component.

    `links` has two long columns. Each round links every node's larger neighbours to its smallest neighbour, then its
    smaller ones; rounds grow with the logarithm of the size of a component.
    """
    a, b = links.columns
    linked = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    stars, before = materialize(linked, "links"), None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest(large).select("u", "v", "m")
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        stars = materialize(small, "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
