"""Connected components of a graph too large for one machine, as repeated joins on its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.runtime import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """For every ``u`` the smallest of its neighbours and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex with an edge; the component is its smallest id.

    ``edges`` has columns ``u`` and ``v``. Each round hangs every vertex's larger neighbours,
    then its smaller ones, under the smallest vertex around. Edges never outnumber the
    first ones, neighbours are never gathered in one row, and the number of rounds grows with
    the logarithm of the longest path. Each round is written, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), spark, "component-edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        small = large.join(_nearest(large), "u")
        hung = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        edges = materialize(hung.where("u <> v").distinct(), spark, "component-edges")
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots).distinct()
