"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows and long chains shrink geometrically. Each step is a pre-aggregated minimum
and a salted equi-join, so the edges of a high-degree node never all end up in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.lookup import salt_hot_keys, enable_skew_split
from playmeter.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``.

    ``edges`` has the columns ``a`` and ``b``. The smallest node of each component gets no output row.
    """
    oriented = edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current_edges = materialize(oriented.distinct())
    while not _has_converged(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "component")


def with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``: the smallest lower neighbour of each edge's ``endpoint`` ('high' or 'low'), or null if none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    salted, replicated, join_key = salt_hot_keys(
        edges, enable_skew_split(min_neighbours), [endpoint]
    )
    return salted.join(replicated, join_key, "left").select("high", "low", "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return with_lowest_neighbour(edges, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_lowest_neighbour(edges, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("links_down"),
        F.count("*").alias("links"),
    )
    return degrees.filter("links_down AND links > 1").isEmpty()
