"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge list never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.operators.joins import lookup
from caretrail.scratch import materialize


def link_to_smallest(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Build (``node``, ``parent``) edges connecting rows with equal, non-null ``match_cols``.

    Each node is linked only to its group's smallest node, giving n - 1 edges instead of O(n^2).
    """
    members_df = df.select(*match_cols, F.col(node_col).alias("node")).dropna(
        subset=list(match_cols)
    )
    groups_df = members_df.groupBy(*match_cols).agg(
        F.min("node").alias("parent"), F.count("*").alias("n_members")
    )
    linked_df = lookup(
        members_df, groups_df.filter(F.col("n_members") > 1), match_cols, "inner"
    )
    return linked_df.filter(F.col("node") != F.col("parent")).select("node", "parent")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Takes (``node``, ``parent``) edges of any orderable type. Roots have no output row of their own.
    """
    oriented_df = edges_df.filter(F.col("node") != F.col("parent")).select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    forest_df = materialize(oriented_df)
    while not _is_flat(forest_df):
        forest_df = materialize(_small_star(_large_star(forest_df)))
    return forest_df.withColumnRenamed("parent", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the smallest parent, if any, of its smaller endpoint."""
    min_parents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return lookup(edges_df, min_parents_df, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    source_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup(edges_df, _min_parents(edges_df), ["node"], "inner")
        .select(source_node.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_flat(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "end")
    has_extra_edges = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
