"""Compute the connected components of a graph by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
takes O(log^2 n) iterations even for a long chain and never increases the edge count. A node's
neighbours are only aggregated or joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    struct,
)

from tickflow.session import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type and is treated as undirected.
    """
    links = pin(_canonicalize_edges(edges))
    while not _is_star_forest(links):
        links = pin(_small_star(pin(_large_star(links))))
    return links.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return oriented.filter(col("high") > col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return _canonicalize_edges(
        joined.select("high", ifnull("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges, "high")
    return _canonicalize_edges(
        edges.join(min_neighbours, "high").select("low", "least").union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has either a single edge, to a smaller node, or only edges to larger nodes."""
    endpoints = array(
        *[
            struct(col(name).alias("node"), lit(name == "high").alias("down"))
            for name in edges.columns
        ]
    )
    degrees = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(count("*").alias("n"), bool_or("down").alias("down"))
    )
    return degrees.filter(col("down") & (col("n") > 1)).isEmpty()
