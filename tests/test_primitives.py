"""Compare the skew-safe primitives with naive in-memory reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from farebook.operators.components import connected_components
from farebook.operators.running import add_running_totals
from farebook.quality.duplicates import dedupe_trips
from farebook.quality.resent import cluster_near_duplicates
from farebook.schema import DROPOFF, PICKUP
from tests.support import assert_same_rows, make_df, rows, make_trip


def reference_component_ids(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_running_totals_span_blocks_and_include_ties(spark):
    rng = random.Random(0)
    values = [
        (rng.choice([None, 1, 2]), rng.randrange(-50, 50), rng.randrange(-2, 9))
        for _ in range(400)
    ]
    df = spark.createDataFrame(values, "grp int, place int, n long")
    actual = add_running_totals(
        df, ["grp"], ["place"], F.floor(F.col("place") / 7), ["n"]
    )
    expected = [
        (
            *row,
            sum(
                n
                for group, sort_key, n in values
                if group == row[0] and sort_key <= row[1]
            ),
            sum(n for group, _, n in values if group == row[0]),
        )
        for row in values
    ]
    assert_same_rows(actual.collect(), expected)


def _generate_graph_cases():
    rng = random.Random(0)
    yield pytest.param([], id="empty")
    yield pytest.param([(9, leaf) for leaf in range(9)] * 2, id="star with a high hub")
    yield pytest.param(list(itertools.pairwise(range(200))), id="ordered chain")
    shuffled = rng.sample(range(200), 200)
    yield pytest.param(list(itertools.pairwise(shuffled)), id="shuffled chain")
    yield pytest.param(
        [tuple(rng.sample(range(300), 2)) for _ in range(200)], id="sparse"
    )


@pytest.mark.parametrize("edges", list(_generate_graph_cases()))
def test_connected_components(spark, edges):
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(actual) == sorted(reference_component_ids(edges).items())


def test_near_duplicate_clusters_match_brute_force_on_hot_route(spark):
    rng = random.Random(0)
    random_offsets = {
        (rng.randrange(-60, 60), rng.randrange(3540, 3660)) for _ in range(130)
    }
    chained_offsets = {(900 + 5 * step, 2000 - 5 * step) for step in range(40)}
    records = [
        make_trip(start, end - start) for start, end in random_offsets | chained_offsets
    ]
    times = [(record[PICKUP], record[DROPOFF]) for record in records]
    edges = [
        (left, right)
        for left, right in itertools.combinations(times, 2)
        if all(abs(a - b).total_seconds() <= 5 for a, b in zip(left, right))
    ]
    cluster_by_key = reference_component_ids(edges)
    cluster_ids = list(cluster_by_key.values())
    expected = [
        (1, *key, 1, 2, *cluster_id, cluster_ids.count(cluster_id))
        for key, cluster_id in cluster_by_key.items()
    ]
    non_duplicates = [records[0] | {"vendorid": 2}, records[0] | {"dolocationid": None}]
    actual = cluster_near_duplicates(make_df(spark, records * 2 + non_duplicates))
    assert_same_rows(actual.collect(), expected)


def test_dedupe_counts_duplicates_when_months_exceed_one_bitmask(spark):
    months = [
        f"{year}-{month:02}" for year in range(2010, 2022) for month in range(1, 13)
    ]
    records = [make_trip(file_month=month) for month in months * 2]
    records += [
        make_trip(vendorid=2, file_month=months[index]) for index in (63, 64, 127, 128)
    ]
    actual = rows(
        dedupe_trips(make_df(spark, records)), "file_month", "n_copies", "n_file_months"
    )
    assert actual == [(months[0], 288, 144), (months[63], 4, 4)]
