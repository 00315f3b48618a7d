"""Connected components of a graph of persons.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step needs only each node's minimum neighbour, which is a plain
aggregation, and never increases the edge count. A chain of n nodes converges in roughly O(log n)
iterations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.operators.joins import lookup_join
from duecall.session import materialize
from duecall.sources.scratch import scratch_tables


def group_representatives(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum id and member count of each ``keys`` group with multiple members."""
    return (
        members.groupBy(*keys)
        .agg(F.min("person_id").alias("leader_id"), F.count("*").alias("member_count"))
        .where(F.col("member_count") > 1)
    )


def edges_to_representatives(
    members: DataFrame, representatives: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Link members to their group's representative, giving all-pairs connectivity in O(n) edges."""
    edges = lookup_join(members, representatives, keys).where(
        F.col("person_id") != F.col("leader_id")
    )
    return edges.select("person_id", "leader_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``person_id`` that has an edge to another person.

    ``edges`` has two id columns in any order. ``component_id`` is the component's minimum id.
    """
    spark = edges.sparkSession
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with scratch_tables(spark) as checkpoint:
        edges = checkpoint(edges.where(F.col("high") != F.col("low")).distinct())
        converged_edges = []
        while True:
            edges = checkpoint(_large_star(_small_star(edges)))
            internal_nodes = checkpoint(_non_leaf_nodes(edges))
            if internal_nodes.where(~F.col("settled")).isEmpty():
                break
            # Exclude components that have converged to a star from later iterations.
            converged_edges.append(
                lookup_join(edges, internal_nodes.where("settled"), "low", "left_semi")
            )
            edges = lookup_join(
                edges, internal_nodes.where("settled"), "low", "left_anti"
            )
        star_edges = reduce(DataFrame.union, converged_edges, edges)
        roots = star_edges.select(F.col("low").alias("high"), "low").distinct()
        return materialize(star_edges.union(roots).toDF("person_id", "component_id"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.select(node.alias("high"), F.col("smallest").alias("low"))


def _non_leaf_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-leaf node as ``low``, flagged ``settled`` if it is a converged star's root.

    A leaf has a single edge, to a smaller node. A star has converged when all its root's edges
    lead to leaves.
    """
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    is_leaf = (F.col("degree") == 1) & (F.col("neighbour") < F.col("node"))
    return (
        symmetric_edges.groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("neighbour"))
        .groupBy(
            F.when(is_leaf, F.col("neighbour")).otherwise(F.col("node")).alias("low")
        )
        .agg(
            (F.sum(F.when(is_leaf, -1).otherwise(F.col("degree"))) == 0).alias(
                "settled"
            )
        )
    )
