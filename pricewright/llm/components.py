"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given an edge list, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no output row. The number of edges never grows, and a chain of n nodes takes
    about log(n) iterations. Adjacency lists are never collected: each node's minimum neighbour is
    pre-aggregated and joined back, and adaptive query execution splits that join when a
    high-degree node skews it.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "other"
    )
    directed_edges = scratch.table(
        edges.select(*endpoints).filter("node > other").distinct()
    )
    while True:
        symmetric_edges = directed_edges.union(directed_edges.select("other", "node"))
        min_neighbors = scratch.table(
            _find_min_neighbors(symmetric_edges).filter("least < node")
        )
        if min_neighbors.filter("degree > 1").isEmpty():
            return directed_edges.toDF("node", "root")

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        rewired_edges = directed_edges.join(
            min_neighbors.selectExpr("node AS other", "least"), "other", "left"
        )
        directed_edges = scratch.table(
            rewired_edges.selectExpr("node", "coalesce(least, other) AS other")
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbors = scratch.table(
            _find_min_neighbors(directed_edges).drop("degree")
        )
        rewired_edges = (
            directed_edges.join(min_neighbors, "node")
            .filter("other > least")
            .select("other", "least")
        )
        directed_edges = scratch.table(
            min_neighbors.union(rewired_edges).toDF("node", "other").distinct()
        )


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
