"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.operators.joins import balanced_join
from farebook.sources.scratch import release, stash, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the minimum node of its ``component``.

    Nodes may be of any orderable type. Self-loops (``a == b``) are not allowed.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    Paths shrink geometrically and the edge count never grows. Each step is a per-node minimum
    followed by a balanced join, so even a high-degree node is spread across many tasks.
    """
    edges = stash(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    while True:
        endpoints = F.array(
            F.struct("high", "low"), F.struct(F.col("low").alias("high"), "low")
        )
        is_lower = F.col("low") < F.col("high")
        neighbourhoods = (
            edges.select(F.inline(endpoints))
            .groupBy(F.col("high").alias("node"))
            .agg(
                F.min("low").alias("component"),
                (F.bool_or(is_lower) & (F.count("*") > 1)).alias("is_open"),
            )
        )
        # Convergence check: in a star, a node with a lower neighbour has no other neighbour.
        labels, metrics = materialize_with_metrics(
            neighbourhoods, n_open=F.count_if("is_open")
        )
        if not metrics["n_open"]:
            release(edges)
            return labels.select("node", "component")
        large_star_edges = _large_star(edges, labels)
        release(edges, labels)
        edges = _small_star(large_star_edges)
        release(large_star_edges)


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = balanced_join(
        edges, labels.select(F.col("node").alias("low"), "component"), ["low"]
    )
    return stash(joined.select("high", F.col("component").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = stash(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = balanced_join(edges, min_neighbours, ["high"])
    new_edges = stash(joined.select(new_high, "lowest").toDF("high", "low").distinct())
    release(min_neighbours)
    return new_edges
