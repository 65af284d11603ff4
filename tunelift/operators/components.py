"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step adds edges, long
chains shrink geometrically, and a node's neighbours are only ever aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.operators.joins import lookup
from tunelift.storage.workspace import IntermediateTables, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the minimum node in its component.

    Roots, including isolated nodes, have no row of their own in the result.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with IntermediateTables(keep=1) as checkpoints:
        current_edges = checkpoints.write(
            oriented_edges.filter("node != root").distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = checkpoints.write(
                _small_star(checkpoints.write(_large_star(current_edges)))
            )
        return materialized(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbours = (
        lookup(edges, min_roots, ["node"])
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_roots.union(neighbours).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("degree"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").isEmpty()
