"""Edge-case tests for column expressions."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from farebook.functions.money import cents, sum_dollars
from farebook.functions.numbers import ceil_div, floor_div, magnitude_bucket
from farebook.functions.wallclock import from_seconds, to_seconds
from tests.support import NAN, at, make_df, rows, settings

few_examples = example_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, dtype="double"):
    input_df = make_df(spark, [{"x": value} for value in values], {"x": dtype})
    return [row[0] for row in input_df.select(expression).collect()]


def test_cents_rounds_half_away_from_zero_and_returns_null_for_invalid_amounts(spark):
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.004,
        999999999.99,
        -0.0,
        None,
        NAN,
        math.inf,
        -1e300,
    ]
    expected = [101, -101, 268, 0, 99999999999, 0, None, None, None, None]
    assert evaluate(spark, cents("x"), amounts) == expected


@few_examples
@given(st.lists(st.decimals(-(10**9), 10**9, places=3), min_size=50, max_size=200))
def test_cents_matches_decimal_arithmetic(spark, amounts):
    expected = [
        int((amount * 100).quantize(Decimal(1), ROUND_HALF_UP)) for amount in amounts
    ]
    assert evaluate(spark, cents("x"), list(map(float, amounts))) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sums_are_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(0, 100_001, numPartitions=partitions).selectExpr(
        "0.1D AS x"
    )
    assert rows(amounts_df.agg(sum_dollars("x"))) == [(10_000.1,)]


def test_integer_division_is_exact_beyond_double_precision(spark):
    values = [-7, -6, 0, 5, 2**62 + 1]
    assert evaluate(spark, floor_div("x", 6), values, "bigint") == [
        x // 6 for x in values
    ]
    assert evaluate(spark, ceil_div("x", 6), values[2:], "bigint") == [
        0,
        1,
        2**62 // 6 + 1,
    ]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=200
    )
)
def test_magnitude_bucket_is_monotonic(spark, values):
    buckets = evaluate(spark, magnitude_bucket("x"), sorted(values))
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_seconds_ignore_session_time_zone(spark, zone):
    times = [at("2024-03-10 02:30"), at("2023-11-05 01:30"), at("1969-12-31 23:59:59")]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        seconds = evaluate(spark, to_seconds("x"), times, "timestamp_ntz")
        assert seconds == [
            (time - datetime(1970, 1, 1)).total_seconds() for time in times
        ]
        assert evaluate(spark, from_seconds("x"), seconds, "bigint") == times
