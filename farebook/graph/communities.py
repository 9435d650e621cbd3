"""Community detection: group zones that are densely connected by trips into service areas.

Uses a parallel variant of Louvain modularity optimization (Blondel et al., 2008). ``edges`` holds
each undirected edge in both directions as ``node, peer, weight``, and an ``assignment`` maps each
``node`` to its ``degree`` and ``community``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.components import connected_components
from farebook.operators.zones import route_counts, zone_lookup
from farebook.schema import DESTINATION, ORIGIN
from farebook.sources.scratch import release, stash, materialize_with_metrics

# Modularity gains below this threshold are floating-point noise.
_EPSILON = 1e-12

# Computes each node's best alternative community, the gain from moving there, and its contribution
# to modularity. "pull" is the node's edge weight to a community's other members minus the weight
# expected under the null model, normalized by graph volume.
_BEST_MOVES_SQL = """
WITH ties AS (
    SELECT link.node, peer, weight, member.community AS target
    FROM {links} AS link JOIN {members} AS member ON member.node = link.peer
    UNION ALL
    -- An empty tie to its own community makes sure that each node weighs staying there.
    SELECT node, node, 0, community FROM {members}
),
options AS (
    SELECT node, target,
           sum(if(node = peer, 0, weight)) AS to_members,
           sum(if(node = peer, weight, 0)) AS to_itself
    FROM ties
    GROUP BY node, target
),
sizes AS (
    SELECT community AS target, sum(degree) AS size FROM {members} GROUP BY community
),
pulls AS (
    SELECT node, degree, community, target, to_itself,
           target = community AS is_home,
           (to_members - degree / :volume * (size - if(is_home, degree, 0))) / :volume AS pull
    FROM options JOIN sizes USING (target) JOIN {members} USING (node)
),
choices AS (
    SELECT node, degree, community,
           sum(to_itself) AS to_itself,
           sum(pull) FILTER (WHERE is_home) AS home_pull,
           max(struct(pull, target)) FILTER (WHERE NOT is_home) AS offer
    FROM pulls
    GROUP BY node, degree, community
)
SELECT node, degree, community, offer.target,
       greatest(2 * (offer.pull - home_pull), 0) AS gain,
       home_pull + to_itself / :volume - pow(degree / :volume, 2) AS part
FROM choices
"""


@dataclass(frozen=True)
class _ScoredAssignment:
    """A materialized community assignment with each node's best move (``target`` and ``gain``)."""

    division: DataFrame
    n_nodes: int
    modularity: float
    open_gain: float
    best_mover: int | None


def detect_zone_communities(
    trips: DataFrame, zones: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return each zone's community, labeled by its smallest zone ID, and the final ``modularity``.

    Every community is connected. No single zone move or merge of two communities improves
    modularity by more than ``tolerance``, and the result is at least as good as grouping by borough.
    """
    both_directions = F.stack(F.lit(2), ORIGIN, DESTINATION, DESTINATION, ORIGIN).alias(
        "node", "peer"
    )
    edges, metrics = materialize_with_metrics(
        route_counts(trips.filter(F.col(ORIGIN) != F.col(DESTINATION)))
        .select(both_directions, "n_trips")
        .groupBy("node", "peer")
        .agg(F.sum("n_trips").alias("weight")),
        volume=F.coalesce(F.sum("weight"), F.lit(1)),
    )
    optimizer = _ModularityOptimizer(metrics["volume"], tolerance)
    assignment, modularity = optimizer.climb(edges, _init_singleton_communities(edges))
    borough_baseline = optimizer.assess(edges, _assign_by_borough(assignment, zones))
    if borough_baseline.modularity > modularity + tolerance:
        assignment, modularity = optimizer.climb(edges, borough_baseline.division)
    return assignment.select(
        F.col("node").alias("locationid"),
        F.col("community").alias("community_id"),
        F.col("degree").alias("n_trips"),
        F.lit(modularity).alias("modularity"),
    )


@dataclass(frozen=True)
class _ModularityOptimizer:
    """Modularity optimizer for a graph whose weighted degrees sum to ``volume``."""

    volume: int
    tolerance: float

    def climb(self, edges: DataFrame, assignment: DataFrame) -> tuple[DataFrame, float]:
        """Move nodes, merge communities and split disconnected communities until convergence."""
        while True:
            moved = self.settle(edges, assignment)
            community_edges = stash(_contract_graph(edges, moved.division))
            merged = self.settle(
                community_edges, _init_singleton_communities(community_edges)
            )
            if merged.modularity > moved.modularity + _EPSILON:
                id_mapping = merged.division.select(
                    F.col("node").alias("old"), "community"
                )
                assignment = moved.division.withColumnRenamed("community", "old").join(
                    id_mapping, "old"
                )
                continue
            assignment, metrics = materialize_with_metrics(
                _split_disconnected_communities(edges, moved.division),
                n_pieces=F.count_if(F.col("node") == F.col("community")),
            )
            if metrics["n_pieces"] == merged.n_nodes:
                return assignment, moved.modularity

    def settle(self, edges: DataFrame, assignment: DataFrame) -> _ScoredAssignment:
        """Move nodes to their best communities while modularity improves (local moving phase).

        All moves are tried in parallel first. If they conflict, fall back to moves toward a lower
        community ID, which prevents swaps, and finally to the single best move.
        """
        current = self.assess(edges, assignment)
        while current.open_gain > self.tolerance:
            has_gain = F.col("gain") > 0
            moves_to_lower_id = has_gain & (F.col("target") < F.col("community"))
            candidates = [current]
            for should_move in (
                has_gain,
                moves_to_lower_id,
                F.col("node") == current.best_mover,
            ):
                candidates.append(
                    self.assess(edges, _apply_moves(current.division, should_move))
                )
                if candidates[-1].modularity > current.modularity + _EPSILON:
                    break
            current = candidates.pop()
            release(*[candidate.division for candidate in candidates])
        return current

    def assess(self, edges: DataFrame, assignment: DataFrame) -> _ScoredAssignment:
        """Compute the modularity of ``assignment`` and each node's best move in a single write."""
        members = assignment.select("node", "degree", "community")
        best_moves = edges.sparkSession.sql(
            _BEST_MOVES_SQL, {"volume": self.volume}, links=edges, members=members
        )
        scored, metrics = materialize_with_metrics(
            best_moves,
            n_nodes=F.count("*"),
            modularity=F.coalesce(F.sum("part"), F.lit(0.0)),
            open_gain=F.coalesce(F.sum("gain"), F.lit(0.0)),
            best_mover=F.max(F.struct("gain", "node"))["node"],
        )
        return _ScoredAssignment(scored, **metrics)


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    return degrees.withColumn("community", F.col("node"))


def _assign_by_borough(assignment: DataFrame, zones: DataFrame) -> DataFrame:
    boroughs = zone_lookup(zones, "node", borough="borough")
    nodes = assignment.select("node", "degree").join(boroughs, "node", "left")
    labels = nodes.groupBy(F.col("borough").alias("area")).agg(
        F.min("node").alias("community")
    )
    return nodes.join(labels, F.col("borough").eqNullSafe(F.col("area")))


def _apply_moves(assignment: DataFrame, should_move: Column) -> DataFrame:
    community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
    return assignment.withColumn("community", community)


def _with_communities(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    members = assignment.select("node", "community")
    return edges.join(members, "node").join(
        members.toDF("peer", "peer_community"), "peer"
    )


def _split_disconnected_communities(
    edges: DataFrame, assignment: DataFrame
) -> DataFrame:
    """Split each community into its connected components, which never decreases modularity."""
    is_internal = (F.col("community") == F.col("peer_community")) & (
        F.col("node") < F.col("peer")
    )
    internal_edges = (
        _with_communities(edges, assignment)
        .filter(is_internal)
        .select("node", "peer")
        .toDF("a", "b")
    )
    return assignment.join(connected_components(internal_edges), "node", "left").select(
        "node", "degree", F.coalesce("component", "node").alias("community")
    )


def _contract_graph(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Contract each community into a single node; its internal edges become a self-loop."""
    return (
        _with_communities(edges, assignment)
        .groupBy(
            F.col("community").alias("node"), F.col("peer_community").alias("peer")
        )
        .agg(F.sum("weight").alias("weight"))
    )
