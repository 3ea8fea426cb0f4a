"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import materialize


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and edges with a null don't matter. Each round hangs larger neighbours, then
    smaller ones, on the smallest neighbour, until all edges point at the
    smallest node of their component. That takes about as many rounds as the
    logarithm of the longest chain. Edges never outnumber the ones given.
    """
    a, b = edges.columns
    edges = materialize(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(
            edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())
