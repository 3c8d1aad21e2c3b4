"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node, and the node, to the least node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    linked = both.join(least, "high").where(F.col("low") > F.col("high"))
    return linked.select(F.col("low").alias("high"), F.col("least").alias("low"))


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where(F.col("low") != F.col("least"))
    return others.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        least.select("high", F.col("least").alias("low"))
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` for every node that has an edge.

    ``component`` is the smallest node of the component.  Edges may repeat and
    point either way; loops and rows with a null end are ignored.  Two local steps
    alternate until every node points straight at its smallest node.  Each
    round is written to the checkpoint folder, so a lost executor costs a
    re-read.  No step needs all neighbours of a node in one task: minima are
    combined before the shuffle, and Spark can split the joins of a busy node.
    """
    a, b = F.col(left), F.col(right)
    current = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges"
    )
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = mark
        current = materialize(_smaller_neighbours(_towards_least(current)).distinct(), "edges")
