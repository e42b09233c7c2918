"""Connected components for graphs of any size, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star centred on its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
grows, and a path graph converges in a number of steps logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder, coalesce_small_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable node.

    Self-loops, duplicate edges and edges with a null endpoint are ignored. Adjacency lists are never
    collected: only the minimum neighbour is aggregated, and ``lookup`` avoids skew on high-degree nodes.
    """
    src, dst = (edges[name] for name in edges.columns)
    edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = checkpoint_to_shared_folder(edges.distinct())
    n_edges = edges.count()

    def checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint_to_shared_folder(coalesce_small_partitions(df, n_edges))

    edges = coalesce_small_partitions(edges, n_edges)
    while (
        not (nodes := checkpoint(_aggregate_neighbours(edges)))
        .filter(~col("in_star"))
        .isEmpty()
    ):
        edges = checkpoint(_large_star(edges, nodes))
        edges = checkpoint(
            _small_star(
                edges,
                checkpoint(edges.groupBy("high").agg(F.min("low").alias("least"))),
            )
        )
    return nodes.select("node", col("least").alias("component"))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether the node could be a star's centre or leaf."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    in_star = (F.min("low") == col("node")) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), in_star.alias("in_star")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.filter("least < node").selectExpr("node AS low", "least")
    return (
        lookup(edges, min_neighbours, ["low"])
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, min_neighbours, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
