"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its least neighbour."""
    both = edges.union(edges.select("v", "u"))
    return both.where("v > u").join(_least_neighbour(both).hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    least = _least_neighbour(edges)
    moved = edges.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked ``node`` and its ``component``, the smallest node that it can reach.

    ``links`` has two number columns; order, direction and repeats do not matter, and links with a
    null or to the node itself say nothing. Each round of large and small stars halves the
    distances, and minima are taken before rows move, so a node with very many links costs no more
    than its links. Each round is a checkpoint in the shared folder. Joins are shuffled, since a
    broadcast of so many nodes would fill the driver's memory.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
