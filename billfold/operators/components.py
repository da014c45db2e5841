"""Compute connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic rather than linear in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from billfold.operators.relations import join_skew_aware
from billfold.session import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to the minimum node of its component as `root`. Root nodes get no row of their own."""
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skew_aware(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = join_skew_aware(edges, _min_neighbours(edges), "high")
    return edges_with_min.select(
        child_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.where("is_inner").isEmpty()
