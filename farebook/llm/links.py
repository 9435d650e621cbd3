"""Similarity join helpers: bounded tiling of oversized cells, and clustering from edges."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import ceil_div
from farebook.operators.components import connected_components
from farebook.operators.joins import join_summary


def assign_tiles(
    members: DataFrame, cell: Column, is_probe: Column, shard_rows: int
) -> DataFrame:
    """Replicate each cell member to the tiles where it is compared, and add its ``shard``.

    Each pair of members is covered by exactly one tile (``low``, ``high``), except pairs of probe
    rows (``is_probe``), which need no comparison. A cell with up to ``shard_rows`` members is a
    single tile. Larger cells are hash-partitioned by ``node`` into shards of about that size, with
    non-probe shards numbered first, and each tile holds a pair of shards.
    """
    hashed = members.withColumns(
        {"cell_hash": F.xxhash64(cell), "is_visitor": is_probe}
    )
    oversized_cells = (
        hashed.groupBy("cell_hash")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_visitor").alias("n_visitors"))
        .filter(F.col("n_rows") > shard_rows)
        .select(
            "cell_hash",
            ceil_div(F.col("n_rows") - F.col("n_visitors"), shard_rows).alias("n_home"),
            ceil_div("n_visitors", shard_rows).alias("n_away"),
        )
    )
    n_primary = F.coalesce("n_home", F.lit(1))
    n_probe = F.coalesce("n_away", F.lit(0))
    node_hash = F.xxhash64("node")
    probe_shard = F.when(
        F.col("is_visitor") & (n_probe > 0), n_primary + F.pmod(node_hash, n_probe)
    )
    n_partners = F.when(F.col("shard") < n_primary, n_primary + n_probe).otherwise(
        n_primary
    )
    return (
        join_summary(hashed, oversized_cells, ["cell_hash"], "left")
        .filter(n_primary > 0)
        .withColumn("shard", probe_shard.otherwise(F.pmod(node_hash, n_primary)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
        )
        .select(*members.columns, "shard", "low", "high")
    )


class UnionFind:
    """Task-local disjoint sets, used to reduce a dense cluster's edges to a spanning tree."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of nodes, given as indices into the constructor's array."""
        left = self._ranks[left]
        right = self._ranks[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def least_nodes(self) -> np.ndarray:
        """Return the smallest node in each input node's set."""
        return self._nodes[self._roots[self._ranks]]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id`` to the materialized ``nodes`` (``node``, ``id``).

    A node's component is the smallest node reachable via ``edges`` (``a``, ``b``), itself included.
    """
    components = connected_components(edges.distinct())
    ids = nodes.select(
        F.col("node").alias("component"), F.col("id").alias("component_id")
    )
    roots = components.filter(F.col("node") == F.col("component"))
    labeled = join_summary(
        components, ids.join(roots, "component", "left_semi"), ["component"]
    )
    is_isolated = F.col("component").isNull()
    return nodes.join(labeled, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.when(is_isolated, F.col("id")).otherwise(
                F.col("component_id")
            ),
        }
    )
