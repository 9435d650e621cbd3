"""Tests comparing approximate aggregates and samples with exact results."""

import bisect
import math
from collections import Counter

import pytest

from farebook.reports import queries
from farebook.reports.estimates import (
    PERCENTILES,
    distinct_to_date,
    build_monthly_sketches,
)
from farebook.reports.sampling import stratified_sample
from tests.support import connect_duckdb, make_df, rows, make_trip


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT file_month, vendorid, list(total_amount ORDER BY total_amount)
        FROM yellow_trips WHERE isfinite(total_amount) GROUP BY ALL
    """)
    amounts_by_group = {
        (month, vendor): amounts for month, vendor, amounts in groups.fetchall()
    }
    actual = rows(queries.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*g, p) for g in amounts_by_group for p in PERCENTILES
    )
    for month, vendor, percentile, n, amount in actual:
        amounts = amounts_by_group[month, vendor]
        assert n == len(amounts) and amount in amounts
        assert bisect.bisect_left(amounts, amount) <= (percentile / 100 + 0.001) * n + 1
        assert (
            bisect.bisect_right(amounts, amount) >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH keyed AS (
            SELECT file_month AS filed, (pulocationid, dolocationid) AS route,
                   (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, route) AS trip
            FROM yellow_trips
        )
        SELECT file_month, count(*) FILTER (filed = file_month),
               count(DISTINCT trip) FILTER (filed = file_month),
               count(DISTINCT route) FILTER (filed = file_month),
               count(DISTINCT trip), count(DISTINCT route)
        FROM (SELECT DISTINCT file_month FROM yellow_trips) JOIN keyed ON filed <= file_month
        GROUP BY 1 ORDER BY 1
    """)
    actual = rows(queries.approx_distinct_trips(spark, data_dir))
    for estimate, expected in zip(actual, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.02)


def test_null_position_distinguishes_routes(spark):
    trips = make_df(
        spark,
        [make_trip(route=route) for route in [(1, None), (None, 1), (None, None)] * 2],
    )
    assert rows(distinct_to_date(build_monthly_sketches(trips))) == [
        ("2024-01", 6, 3, 3, 3, 3)
    ]


def test_sample_has_exact_stratum_sizes_and_is_subset_of_input(spark, data_dir):
    sample = queries.stratified_trip_sample(spark, data_dir)
    population = (
        connect_duckdb(data_dir)
        .table("yellow_trips")
        .select(*sample.columns[:-1])
        .fetchall()
    )
    sampled_rows = rows(sample)

    def count_occurrences(records):
        return Counter(
            repr([v + 0.0 if isinstance(v, float) else v for v in r]) for r in records
        )

    assert count_occurrences(row[:-1] for row in sampled_rows) <= count_occurrences(
        population
    )
    stratum_sizes = Counter(row[:2] for row in population)
    sample_sizes = {
        stratum: min(n, max(50, math.ceil(n / 100)))
        for stratum, n in stratum_sizes.items()
    }
    assert Counter(row[:2] for row in sampled_rows) == sample_sizes
    assert all(
        row[-1] == stratum_sizes[row[:2]] / sample_sizes[row[:2]]
        for row in sampled_rows
    )
    if sampled_rows:
        estimated_card_trips = sum(row[-1] for row in sampled_rows if row[6] == 1)
        error = abs(
            estimated_card_trips - sum(row[6] == 1 for row in population)
        ) / len(population)
        assert error < 3 / math.sqrt(len(sampled_rows))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 2 AS stratum", "id")
    baseline = rows(stratified_sample(df, ["stratum"]))
    assert rows(stratified_sample(df.repartition(13), ["stratum"])) == baseline
    reseeded = rows(stratified_sample(df, ["stratum"], seed=1))
    assert (
        len(reseeded) == len(baseline) == 200
        and len(set(reseeded) & set(baseline)) < 20
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(90_000).selectExpr(
        "0 AS stratum", "if(id < 30000, NULL, id) AS id"
    )
    sample_counts = Counter(rows(stratified_sample(df, ["stratum"], one_in=2), "id"))
    assert sample_counts.pop((None,)) == 15_000
    assert len(sample_counts) == sample_counts.total() == 30_000
