"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.scratch import checkpointed


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node (``lowest``), omitting the minimum itself.

    ``edge_list`` has two columns, one per endpoint. Each iteration shortens all paths at once, so
    even long chains converge in a few iterations. Every iteration is checkpointed.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("lower"),
    )
    edges = edges.filter(F.col("node") != F.col("lower"))
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("lower", "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    edges_with_min = edges.join(min_neighbours, "lower", "left")
    return edges_with_min.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_edge = F.col("lower") == F.col("lowest")
    node = F.when(is_min_edge, F.col("node")).otherwise(F.col("lower"))
    edges_with_min = edges.join(_find_min_neighbours(edges), "node")
    return edges_with_min.select(
        node.alias("node"), F.col("lowest").alias("lower")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "lower")).alias("side", "end")
    )
    node_degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return node_degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
