"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import skew_tolerant_join
from quayside.sources.scratch import IterationCheckpoint


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add a `lowest` column: the minimum of each edge's node and its smaller `neighbours`."""
    min_neighbours = neighbours.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = skew_tolerant_join(edges, min_neighbours, ["node"], "left")
    return joined.withColumn("lowest", F.coalesce("lowest", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    return (
        _with_min_neighbour(reversed_edges, edges)
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node, "lowest")
        .toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("is_target", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.min("is_target").alias("is_root"), F.count("*").alias("n")
    )
    return not node_stats.where("is_root = 0 and n > 1").count()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node of a two-column `edge_list` with the smallest node in its component.

    The result has the columns `node` and `component`, and excludes the smallest nodes themselves.
    Each iteration uses aggregations and skew-tolerant joins, so nodes may have any degree. Long
    chains converge in a logarithmic number of iterations.
    """
    checkpoint = IterationCheckpoint("components")
    valid_edges = edge_list.dropna().toDF("a", "b").where("a != b")
    directed_edges = valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges = checkpoint.advance(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "component")
