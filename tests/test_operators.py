"""Test the cleaning, aggregation and SQL operators against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from farebook.operators import clean, totals
from farebook.operators.utc import add_utc_times
from farebook.operators.views import run_sql, vendor_then_day_totals
from farebook.schema import CLEAN_TRIP_SCHEMA, DROPOFF
from tests.support import NAN, assert_same_rows, at, make_df, rows, settings, make_trip

EDGE_CASE_TRIPS = [
    make_trip("2024-01-01 00:00", total_amount=10.1),
    make_trip("2024-01-01 23:55", passenger_count=2.75, total_amount=20.2),
    make_trip(
        "2024-01-31 23:59:59", vendorid=2, passenger_count=None, total_amount=30.3
    ),
    make_trip(
        "2023-12-31 23:50", 720, vendorid=2, passenger_count=0.0, total_amount=5.0
    ),
    make_trip("2024-01-15 12:00", vendorid=2, total_amount=-7.5),
    make_trip(
        "2024-01-20 08:00", -3600, vendorid=6, passenger_count=NAN, total_amount=None
    ),
    make_trip(
        "2024-01-15 09:00", None, vendorid=None, passenger_count=3e9, total_amount=2.5
    ),
    make_trip(None, total_amount=100.0, **{DROPOFF: at("2024-01-10 10:00")}),
    make_trip("2024-01-01 00:00", total_amount=10.1),
]


@pytest.fixture(
    params=[
        {"spark.sql.session.timeZone": "UTC"},
        {"spark.sql.session.timeZone": "America/New_York"},
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.caseSensitive": "true"},
    ],
    ids=["utc", "city time", "no ansi", "case-sensitive"],
)
def raw(request, spark):
    with settings(spark, request.param):
        yield make_df(spark, EDGE_CASE_TRIPS)


def test_cleaning_keeps_every_row(raw):
    trips_df = clean.clean_trips(raw)
    assert trips_df.dtypes == list(CLEAN_TRIP_SCHEMA.items())
    cleaned_rows = trips_df.collect()
    assert [row.passenger_count for row in cleaned_rows] == [
        1,
        2,
        None,
        0,
        1,
        None,
        None,
        1,
        1,
    ]
    assert [row.pickup_day for row in cleaned_rows] == [
        1,
        1,
        31,
        31,
        15,
        20,
        15,
        None,
        1,
    ]
    assert [row.dropoff_day for row in cleaned_rows] == [
        1,
        2,
        1,
        1,
        15,
        20,
        None,
        10,
        1,
    ]


def test_cleaning_normalizes_column_case_order_and_types(raw):
    reversed_columns = raw.columns[::-1]
    strings_df = raw.select(
        [F.col(name).cast("string").alias(name.upper()) for name in reversed_columns]
    )
    assert clean.clean_trips(strings_df).dtypes == list(CLEAN_TRIP_SCHEMA.items())
    assert_same_rows(
        clean.clean_trips(strings_df).collect(), clean.clean_trips(raw).collect()
    )


def test_totals_by_vendor_and_day(raw):
    trips_df = clean.clean_trips(raw)
    expected_by_day = [(1, 40.4), (15, -5.0), (20, None), (31, 35.3)]
    assert rows(totals.amount_by_vendor(trips_df)) == [
        (None, 2.5),
        (1, 140.4),
        (2, 27.8),
        (6, None),
    ]
    assert rows(totals.amount_by_day(trips_df)) == expected_by_day
    assert rows(totals.amount_by_day(trips_df, lo=15, hi=20)) == expected_by_day[1:3]
    assert (
        rows(vendor_then_day_totals(trips_df), "day", "sum_amount_by_day")
        == expected_by_day
    )
    vendor_day_df = totals.amount_by_vendor_day(trips_df)
    assert (
        rows(totals.amount_by_day(vendor_day_df, "day", "sum_amount_by_vendor"))
        == expected_by_day
    )


def test_cleaning_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="mta_tax, total_amount"):
        clean.clean_trips(
            make_df(spark, EDGE_CASE_TRIPS).drop("total_amount", "mta_tax")
        )


@pytest.mark.parametrize("mapping", [{"vendorid": "EXTRA"}, {"absent": "present"}])
def test_rename_rejects_name_collisions_and_unknown_columns(spark, mapping):
    with pytest.raises(ValueError):
        clean.rename(make_df(spark, EDGE_CASE_TRIPS), mapping)


def test_unparseable_timestamps_become_null(spark):
    records = [
        {"time": text}
        for text in ("junk", "2024-02-30 00:00:00", "2024-03-10 02:30:00.25")
    ]
    parsed_df = clean.cast_timestamps(
        make_df(spark, records, {"time": "string"}), ["time"]
    )
    assert rows(clean.add_day_of_month(parsed_df, {"day": "time"})) == [
        (None, None),
        (None, None),
        (at("2024-03-10 02:30:00.25"), 10),
    ]


def test_instants_and_epoch_seconds_are_cast_in_utc(spark):
    source_df = spark.sql(
        "SELECT 1710037800 AS epoch, timestamp_millis(1710037800125) AS instant"
    )
    assert rows(clean.cast_timestamps(source_df, source_df.columns)) == [
        (at("2024-03-10 02:30"), at("2024-03-10 02:30:00.125"))
    ]
    tz_aware_df = clean.cast_timestamps(source_df, ["epoch"], to="timestamp")
    assert rows(tz_aware_df.select(F.unix_seconds("epoch"))) == [(1710037800,)]


def test_run_sql_binds_parameters_and_replaces_views(spark):
    query = "SELECT count(*) FROM rides WHERE store_and_fwd_flag = :flag"
    trips_df = make_df(spark, EDGE_CASE_TRIPS)
    assert rows(run_sql(spark, query, {"rides": trips_df}, {"flag": "N"})) == [(9,)]
    assert rows(
        run_sql(spark, query, {"rides": trips_df}, {"flag": "' OR '1' = '1"})
    ) == [(0,)]
    assert rows(run_sql(spark, query, {"rides": trips_df.limit(2)}, {"flag": "N"})) == [
        (2,)
    ]


@pytest.mark.parametrize(
    ("pickup", "wall_minutes", "pickup_utc", "true_minutes"),
    [
        ("2024-03-10 01:50", 80, "2024-03-10 06:50", 20),
        ("2024-03-10 02:30", 40, "2024-03-10 07:30", -20),
        ("2023-11-05 01:50", -40, "2023-11-05 05:50", 20),
        ("2023-11-05 01:10", 40, "2023-11-05 05:10", 40),
        ("2023-11-05 01:10", -20, "2023-11-05 05:10", -20),
        ("2081-06-01 12:00", 5, "2081-06-01 16:00", 5),
    ],
)
def test_utc_conversion_handles_dst_transitions(
    spark, pickup, wall_minutes, pickup_utc, true_minutes
):
    utc_df = add_utc_times(make_df(spark, [make_trip(pickup, wall_minutes * 60)]))
    assert rows(utc_df, "pickup_utc", "elapsed_seconds") == [
        (at(pickup_utc), true_minutes * 60)
    ]
