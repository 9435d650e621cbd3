"""PageRank on the zone graph, with edges weighted by trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.operators.zones import route_counts
from farebook.schema import DESTINATION, ORIGIN
from farebook.sources.scratch import release, stash, materialize_with_metrics

# Number of power iterations run as a single Spark job between convergence checks.
_STEPS_PER_CHECK = 12

# Self-loop probability of the teleport hub, which prevents the random walk from oscillating.
_SELF_LOOP_PROBABILITY = 0.5


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each zone's PageRank ``score`` to within a relative ``tolerance``.

    With probability ``damping``, the random walk follows one of the zone's outgoing trips.
    Otherwise, or from a dangling node, it teleports to a random zone. Teleports go through a virtual
    hub node with a null ID, so each iteration is one join and one sum with no global aggregation.
    """
    routes = stash(route_counts(trips))
    n_trips = F.col("n_trips")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(
        F.lit(2), ORIGIN, n_trips, zero, DESTINATION, zero, n_trips
    ).alias("locationid", "out", "in")
    zones, zone_metrics = materialize_with_metrics(
        routes.select(endpoints)
        .groupBy("locationid")
        .agg(F.sum("out").alias("n_pickups"), F.sum("in").alias("n_dropoffs")),
        n_zones=F.count("*"),
    )
    n_zones = zone_metrics["n_zones"]
    if not n_zones:
        return zones.select(
            "locationid", F.lit(0.0).alias("score"), "n_pickups", "n_dropoffs"
        )

    transitions = stash(_build_transitions(routes, zones, n_zones, damping))
    ranks = zones.select("locationid", F.lit(1 / n_zones).alias("share"))
    share = F.col("share")
    is_hub = F.col("locationid").isNull()
    to_release = []
    while True:
        ranks, rank_metrics = materialize_with_metrics(
            _run_power_iterations(ranks, transitions, _STEPS_PER_CHECK),
            change=F.max(F.abs(share - F.col("previous"))),
            hub=F.sum(F.when(is_hub, share)),
            zones=F.sum(F.when(~is_hub, share)),
        )
        release(*to_release)
        to_release = [ranks]
        # The last change divided by the per-zone teleport mass bounds each zone's relative error.
        teleport_mass = rank_metrics["hub"] * (1 - _SELF_LOOP_PROBABILITY) / n_zones
        if 2 * rank_metrics["change"] <= tolerance * teleport_mass:
            break
    return zones.join(ranks, "locationid").select(
        "locationid",
        (share / rank_metrics["zones"]).alias("score"),
        "n_pickups",
        "n_dropoffs",
    )


def _build_transitions(
    routes: DataFrame, zones: DataFrame, n_zones: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``source`` to ``target``.

    Each node also has one self-loop flagged ``is_own``, used to carry forward its previous rank.
    """
    columns = ("source", "target", "chance", "is_own")
    zone = F.col("locationid")
    hub = F.lit(None).cast("bigint")
    false_lit = F.lit(False)
    true_lit = F.lit(True)
    trip_edges = routes.join(zones, F.col(ORIGIN) == zone).select(
        ORIGIN, DESTINATION, damping * F.col("n_trips") / F.col("n_pickups"), false_lit
    )
    to_hub = (
        zone,
        hub,
        F.when(F.col("n_pickups") > 0, 1 - damping).otherwise(1.0),
        false_lit,
    )
    from_hub = (hub, zone, F.lit((1 - _SELF_LOOP_PROBABILITY) / n_zones), false_lit)
    self_loop = (zone, zone, F.lit(0.0), true_lit)
    virtual_edges = zones.select(F.stack(F.lit(3), *to_hub, *from_hub, *self_loop))
    hub_self_loop = zones.sparkSession.range(1, numPartitions=1).select(
        hub, hub, F.lit(_SELF_LOOP_PROBABILITY), true_lit
    )
    return trip_edges.toDF(*columns).union(virtual_edges).union(hub_self_loop)


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, n_iterations: int
) -> DataFrame:
    """Return each node's rank (``share``) after ``n_iterations``, along with its ``previous`` rank."""
    join_condition = F.col("locationid").eqNullSafe(F.col("source"))
    target_node = F.col("target").alias("locationid")
    share = F.sum(F.col("share") * F.col("chance")).alias("share")
    previous = F.sum(F.when(F.col("is_own"), F.col("share"))).alias("previous")
    for _ in range(n_iterations):
        ranks = (
            ranks.join(transitions, join_condition)
            .groupBy(target_node)
            .agg(share, previous)
        )
    return ranks
