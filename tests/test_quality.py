"""Tests for the data quality checks, using small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from farebook.quality import consistency, duplicates, outliers, profile, vendors, volume
from farebook.quality.validation import with_rejection_reasons
from farebook.schema import AMENDMENT_SCHEMA
from tests.support import NAN, make_amendment, at, make_df, rows, make_trip


def test_refund_offsets_one_charge_of_same_amount(spark):
    totals = [10.0, -10.0, -10.0, 4.0, -4.0, 3.0, 0.0, NAN]
    trips = make_df(
        spark, [make_trip(vendorid=None, total_amount=total) for total in totals]
    )
    assert [row[5:] for row in rows(duplicates.net_refunds(trips))] == [
        (400, 1, 1, 1, 0, 0.0),
        (1000, 1, 2, 1, 1, -10.0),
    ]


@pytest.mark.parametrize(
    ("record", "reasons"),
    [
        (
            make_trip(
                seconds=6 * 3600,
                passenger_count=None,
                trip_distance=500.0,
                total_amount=-1.0,
            ),
            "",
        ),
        (make_trip(seconds=6 * 3600 + 1, passenger_count=1.5), "duration,passengers"),
        (
            make_trip("2023-12-31 23:59:59", seconds=0, vendorid=None),
            "vendor,duration,month",
        ),
        (
            make_trip(None, trip_distance=NAN, total_amount=math.inf),
            "time,distance,amount",
        ),
    ],
)
def test_rejection_reasons_list_every_failed_rule(spark, record, reasons):
    assert rows(with_rejection_reasons(make_df(spark, [record])), "reasons") == [
        (reasons,)
    ]


def test_scorecard_counts_record_with_multiple_faults_once(spark):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(seconds=0, trip_distance=-1.0),
        make_trip(total_amount=NAN),
    ]
    (row,) = vendors.fault_scorecard(make_df(spark, trips)).collect()
    assert (row.n_trips, row.n_faulty, row.faulty_share, row.faulty_amount) == (
        4,
        2,
        0.5,
        10.0,
    )
    assert (row.n_bad_duration, row.n_bad_distance, row.n_bad_amount) == (1, 1, 1)


def test_delays_count_each_amendment_once(spark):
    def make_message(amendment_id, time):
        return make_amendment(
            amendment_id, make_trip(), received_at=at(f"2024-01-15 {time}")
        )

    messages = [
        make_message(1, "12:10"),
        make_message(2, "12:11"),
        make_message(4, "12:09"),
    ]
    delays = vendors.amendment_delays(
        make_df(spark, messages + [make_message(3, "13:10")] * 5, AMENDMENT_SCHEMA)
    )
    assert rows(delays) == [(1, 3, 60, 3600, 3600)]


def test_totals_are_reconciled_in_whole_cents(spark):
    charges = {"fare_amount": 0.1, "extra": 0.2, "airport_fee": NAN}
    trips = make_df(
        spark,
        [make_trip(**charges, total_amount=total) for total in (0.3, 0.31, -2.0, None)],
    )
    assert rows(consistency.reconcile_totals(trips)) == [
        ("2024-01", 1, 1, 1, 1, 1, -2.29, 2.3)
    ]


def test_reporting_gap_pickup_count_excludes_boundaries(spark):
    sparse_trips = [make_trip(second) for second in (0, 100, 1000)]
    dense_trips = [
        make_trip(second, vendorid=2) for second in (*range(0, 1101, 50), 101, 101, 999)
    ]
    gaps = volume.find_reporting_gaps(
        make_df(spark, [*sparse_trips, *dense_trips, make_trip(500, vendorid=None)]),
        100,
    )
    assert rows(gaps) == [
        (1, at("2024-01-15 12:01:40"), at("2024-01-15 12:16:40"), 900.0, 20)
    ]


def test_date_without_trips_is_a_volume_anomaly(spark):
    monday_trips = [
        make_trip(f"2024-01-{day:02}") for day in (1, 8, 15, 22) for _ in range(15)
    ]
    anomalies = volume.find_volume_anomalies(
        make_df(spark, [*monday_trips, make_trip("2024-01-30", route=(2, 1))])
    )
    assert rows(anomalies) == [(1, date(2024, 1, 29), 0, 15.0, -3.75)]


def test_fare_at_iqr_bound_is_not_an_outlier(spark):
    fares = [6.99, 7.0, 10.0, 10.0, 10.0, 11.0, 11.0, 11.0, 14.0, 14.01]
    low_volume_trips = [make_trip(route=(2, 1), fare_amount=fare) for fare in fares[1:]]
    trips = make_df(
        spark, [make_trip(fare_amount=fare) for fare in fares] + low_volume_trips
    )
    actual = rows(outliers.find_fare_outliers(trips), "fare_amount", "q1", "q3", "side")
    assert actual == [(6.99, 10.0, 11.0, "low"), (14.01, 10.0, 11.0, "high")]


def test_column_profile_counts_distinct_values_exactly(spark):
    values = [
        (0.0, 2**53, "N"),
        (-0.0, 2**53 + 1, "n"),
        (NAN, None, ""),
        (None, None, "NaN"),
    ]
    trips = [
        make_trip(extra=extra, vendorid=vendor, store_and_fwd_flag=flag)
        for extra, vendor, flag in values
    ]
    stats = {
        row[1]: row[2:] for row in rows(profile.column_profile(make_df(spark, trips)))
    }
    assert stats["extra"] == (4, 1, 1, 1, 0.0, 0.0)
    assert stats["vendorid"] == (4, 2, 0, 2, 2.0**53, 2.0**53)
    assert stats["store_and_fwd_flag"] == (4, 0, 0, 4, None, None)


def test_month_drift_computes_ks_statistic(spark):
    tips = {"2023-11": [1.0, 2.0, 2.0, 3.0], "2024-01": [2.0, 9.0], "2024-02": [NAN]}
    trips = [
        make_trip(file_month=month, tip_amount=tip)
        for month in tips
        for tip in tips[month]
    ]
    assert rows(profile.month_drift(make_df(spark, trips), ["tip_amount"])) == [
        ("2024-01", "tip_amount", "2023-11", 2, 4, 0.5),
        ("2024-02", "tip_amount", "2024-01", 0, 2, None),
    ]
