"""Test the graph algorithms against brute-force implementations and their invariants."""

import itertools
import math
import random

import numpy as np
import pytest

from farebook.graph import queries
from farebook.graph.communities import detect_zone_communities
from farebook.graph.paths import compute_shortest_times
from farebook.graph.rank import compute_zone_pagerank
from tests.awkward import COLUMNS
from tests.support import assert_same_rows, connect_duckdb, make_df, rows, make_trip


def count_trips_by_route(data_dir):
    query = (
        "SELECT pulocationid a, dolocationid b, count(*) FROM yellow_trips GROUP BY ALL"
    )
    return {
        (a, b): n
        for a, b, n in connect_duckdb(data_dir).sql(query).fetchall()
        if None not in (a, b)
    }


def make_route_trips_df(spark, route_counts):
    return make_df(
        spark,
        [make_trip(route=route) for route, n in route_counts.items() for _ in range(n)],
    )


def to_adjacency_matrix(route_counts):
    zones = sorted({zone for route in route_counts for zone in route})
    counts = np.zeros((len(zones), len(zones)))
    for (src, dst), n in route_counts.items():
        counts[zones.index(src), zones.index(dst)] = n
    return zones, counts


def assert_valid_pagerank(result_df, route_counts):
    zones, counts = to_adjacency_matrix(route_counts)
    actual = rows(result_df)
    assert [row[0] for row in actual] == zones
    if not zones:
        return
    damped_transitions = (
        0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    ranks = np.linalg.solve(
        np.eye(len(zones)) - damped_transitions.T, np.ones(len(zones))
    )
    assert [row[1] for row in actual] == pytest.approx(ranks / ranks.sum(), rel=1e-6)
    assert [row[2:] for row in actual] == list(
        zip(counts.sum(axis=1), counts.sum(axis=0))
    )


def test_pagerank_matches_exact_solution(spark, data_dir):
    assert_valid_pagerank(
        queries.zone_rank(spark, data_dir), count_trips_by_route(data_dir)
    )


@pytest.mark.parametrize(
    "routes",
    [
        {(1, 1): 2},
        {(1, 2): 1, (2, 1): 1, (3, 1): 5, (4, 4): 1},
        {(0, zone): zone for zone in range(1, 20)},
    ],
    ids=["one zone", "closed circuits", "mostly dead ends"],
)
def test_pagerank_handles_self_loops_cycles_and_dangling_nodes(spark, routes):
    assert_valid_pagerank(
        compute_zone_pagerank(make_route_trips_df(spark, routes)), routes
    )


def all_pairs_shortest_paths(edges):
    zones = sorted({zone for src, dst, _ in edges for zone in (src, dst)})
    cost = np.full((len(zones), len(zones)), math.inf)
    for src, dst, seconds in edges:
        cost[zones.index(src), zones.index(dst)] = seconds * 1000 + 1
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (src, dst, float(cost[i, j] // 1000), int(cost[i, j] % 1000))
        for (i, src), (j, dst) in itertools.permutations(enumerate(zones), 2)
        if cost[i, j] < math.inf
    ]


def test_shortest_times_match_floyd_warshall(spark, data_dir):
    edges = connect_duckdb(data_dir).sql("""
        SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[(count(*) + 1) // 2]
        FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds
              FROM yellow_trips)
        WHERE pulocationid <> dolocationid AND seconds BETWEEN 60 AND 21600
        GROUP BY ALL HAVING count(*) >= 3
    """)
    result_df = queries.zone_shortest_times(spark, data_dir)
    assert_same_rows(result_df.collect(), all_pairs_shortest_paths(edges.fetchall()))


def test_shortest_times_handle_long_paths_and_break_ties_by_hop_count(spark):
    ring = [(zone, (zone + 1) % 70, 60) for zone in range(70)]
    edges = [*ring, (0, 5, 300), (10, 40, 21_600), (20, 23, 179), (100, 101, 60)]
    edges_df = spark.createDataFrame(
        edges, "from_zone long, to_zone long, seconds long"
    )
    assert_same_rows(
        compute_shortest_times(edges_df).collect(), all_pairs_shortest_paths(edges)
    )


def assert_valid_communities(result_df, route_counts, borough_by_zone):
    zones, counts = to_adjacency_matrix(
        {route: n for route, n in route_counts.items() if route[0] != route[1]}
    )
    actual = rows(result_df)
    assert [row[0] for row in actual] == zones
    if not zones:
        return
    weights = counts + counts.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    labels = np.array([row[1] for row in actual])
    modularity = compute_modularity(labels)
    assert [row[2] for row in actual] == list(degrees)
    assert [row[3] for row in actual] == pytest.approx(
        [modularity] * len(zones), abs=1e-9
    )

    alt_labelings = [
        np.unique(
            [repr(borough_by_zone.get(zone)) for zone in zones], return_inverse=True
        )[1]
    ]
    for label in set(labels):
        members = np.flatnonzero(labels == label)
        assert zones[members[0]] == label
        adjacency = (weights[np.ix_(members, members)] > 0) | np.eye(
            len(members), dtype=bool
        )
        assert np.linalg.matrix_power(adjacency, len(members)).all()
        alt_labelings += [
            np.where(labels == other, label, labels) for other in set(labels)
        ]
        alt_labelings += [
            np.where(np.arange(len(zones)) == i, label, labels)
            for i in range(len(zones))
        ]
    assert max(map(compute_modularity, alt_labelings)) <= modularity + 1e-4


def test_communities_are_connected_and_locally_optimal(spark, data_dir):
    boroughs = dict(
        connect_duckdb(data_dir)
        .sql("SELECT locationid, borough FROM taxi_zones")
        .fetchall()
    )
    result_df = queries.zone_communities(spark, data_dir)
    assert_valid_communities(result_df, count_trips_by_route(data_dir), boroughs)


def make_zones_df(spark, borough_by_zone):
    zones = [
        {"locationid": zone, "borough": borough}
        for zone, borough in borough_by_zone.items()
    ]
    return make_df(spark, zones, COLUMNS["taxi_zones"])


def test_communities_recover_cliques_spanning_boroughs(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 18)]
    route_counts = {
        pair: 3 for clique in cliques for pair in itertools.combinations(clique, 2)
    }
    route_counts |= {(5, 6): 1, (11, 12): 1}
    boroughs = {zone: "ab"[zone % 2] for zone in range(18)}
    result_df = detect_zone_communities(
        make_route_trips_df(spark, route_counts), make_zones_df(spark, boroughs)
    )
    assert rows(result_df, "locationid", "community_id") == [
        (z, z // 6 * 6) for z in range(18)
    ]


def test_communities_on_uniform_ring_are_no_worse_than_optimal_borough_baseline(spark):
    ring = random.Random(1).sample(range(16), 16)
    route_counts = dict.fromkeys(zip(ring, ring[1:] + ring[:1]), 1)
    boroughs = {zone: str(index // 4) for index, zone in enumerate(ring)}
    result_df = detect_zone_communities(
        make_route_trips_df(spark, route_counts), make_zones_df(spark, boroughs)
    )
    assert_valid_communities(result_df, route_counts, boroughs)
