"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from frostline.sources.scratch import Materializer


def connected_components(input_edges: DataFrame, store: Materializer) -> DataFrame:
    """Return (node, root) for each non-root node in `input_edges` (node, other).

    `root` is the smallest node in the component. The number of iterations is logarithmic in the
    component size, and the edge count never grows. Edges of high-degree nodes are only aggregated
    and joined, never collected.
    """
    endpoints = [
        greatest("node", "other").alias("high"),
        least("node", "other").alias("low"),
    ]
    edges = store(
        input_edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store).distinct())
    return edges.toDF("node", "root")


def _min_neighbours(
    edges: DataFrame, node_column: str, store: Materializer
) -> DataFrame:
    """Return the minimum neighbour of each `high` node.

    The result is materialized because Spark only splits skewed join partitions between plain tables.
    """
    return store(edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least"))


def _large_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    edges_with_min = edges.join(_min_neighbours(edges, "low", store), "low", "left")
    return edges_with_min.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = edges.join(_min_neighbours(edges, "high", store), "high")
    return edges_with_min.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
