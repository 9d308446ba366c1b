"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.operators.skew import aggregate_for_join


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(edges, ["node"], F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    children = edges.select("node", F.lit(1).alias("parents"))
    parents = edges.select(F.col("parent").alias("node"), F.lit(0).alias("parents"))
    grouped_by_node = children.unionByName(parents).groupBy("node")
    counts = grouped_by_node.agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return counts.filter("parents > 0 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the minimum node in its component.

    Roots have no output row. Alternating large-star and small-star steps (Kiveris et al., 2014)
    converge in a logarithmic number of iterations and never increase the edge count. Each iteration
    is materialized to the shared folder.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
        large_star_edges = edges.join(grandparents, "parent", "left").select(
            "node", F.coalesce("least", "parent").alias("parent")
        )
        large_star_edges = large_star_edges.distinct()
        child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        small_star_edges = large_star_edges.join(
            _min_parents(large_star_edges), "node"
        ).select(child.alias("node"), F.col("least").alias("parent"))
        edges = materialize(small_star_edges.distinct(), "links")
    return edges.withColumnRenamed("parent", "root")
