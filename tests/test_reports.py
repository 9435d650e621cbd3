"""Tests for the reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from farebook.reports import daily, demand, fares, revenue, routes, timeline
from tests.support import at, make_df, rows, collect_stage_metrics, make_trip


def test_revenue_trend_fills_missing_dates_and_resets_running_total_monthly(spark):
    trips = [
        make_trip("2024-01-30", total_amount=6.0),
        make_trip("2024-02-01", file_month="2024-02"),
    ]
    assert rows(
        daily.revenue_trend(make_df(spark, [*trips, make_trip("2081-01-01")]))
    ) == [
        (date(2024, 1, 30), 1, 6.0, 6.0, 6.0, None),
        (date(2024, 1, 31), 0, 0.0, 6.0, 3.0, None),
        (date(2024, 2, 1), 1, 10.0, 10.0, pytest.approx(16 / 3), None),
    ]


def test_overnight_split_assigns_rounding_remainder_to_pickup_date(spark):
    trips = make_df(
        spark, [make_trip("2024-01-15 23:50", seconds=1800, total_amount=-10.0)]
    )
    assert rows(daily.overnight_split(trips)) == [
        (date(2024, 1, 15), 1, -10.0, 0.0, -3.34),
        (date(2024, 1, 16), 0, 0.0, -10.0, -6.66),
    ]


def test_tied_vendors_share_rank_and_growth_requires_previous_month(spark):
    revenues = [
        ("2024-01", 1, 10.0),
        ("2024-01", 2, 10.0),
        ("2024-02", 1, 15.0),
        ("2024-04", 1, 5.0),
    ]
    trips = [
        make_trip(file_month=month, vendorid=v, total_amount=total)
        for month, v, total in revenues
    ]
    assert [row[3:] for row in rows(revenue.vendor_shares(make_df(spark, trips)))] == [
        (0.5, 1, None),
        (0.5, 1, None),
        (1.0, 1, 0.5),
        (1.0, 1, None),
    ]


def test_revenue_concentration_splits_ties_across_buckets(spark):
    trips = make_df(
        spark,
        [make_trip(total_amount=total) for total in (1.0, 2.0, 2.0, 2.0, 13.0, -5.0)],
    )
    assert rows(revenue.revenue_concentration(trips, buckets=2)) == [
        (1, 3, 1.0, 2.0, 5.0, 0.25),
        (2, 2, 2.0, 13.0, 15.0, 1.0),
    ]


def test_tip_percentiles_are_interpolated(spark):
    trips = [make_trip(tip_amount=tip) for tip in (0.0, 1.0, 2.0, 6.0)] + [
        make_trip(payment_type=2)
    ]
    (actual,) = rows(fares.tip_rates(make_df(spark, trips)))
    assert actual == pytest.approx((12, 4, 0.75, 0.225, 0.15, 0.48))


def test_travel_time_percentiles_are_discrete(spark):
    trips = make_df(
        spark, [make_trip(seconds=seconds) for seconds in (59, 60, 100, 200, 640)]
    )
    assert rows(routes.travel_times(trips)) == [(1, 2, 12, 4, 100.0, 640.0, 250.0)]


def test_running_net_flow_resets_daily(spark):
    dropoffs = [
        make_trip(f"2024-01-15 {time}", route=(None, 2))
        for time in ("21:00", "22:00", "23:55")
    ]
    flow = demand.net_flow(make_df(spark, dropoffs))
    assert [net for _, net in rows(flow, "hour_start", "running_net")] == [1, 2, 1]


def test_peak_concurrency_counts_overnight_trips_but_not_duplicate_or_back_to_back_trips(
    spark,
):
    overnight = [
        make_trip("2024-01-15 23:55"),
        make_trip("2024-01-15 23:55"),
        make_trip("2024-01-15 23:58"),
    ]
    trips = make_df(spark, [*overnight, make_trip("2024-01-16 00:05")])
    assert rows(timeline.peak_concurrency(trips)) == [
        (date(2024, 1, 15), 2, at("2024-01-15 23:58")),
        (date(2024, 1, 16), 2, at("2024-01-16 00:00")),
    ]


def test_pickup_wait_can_cross_midnight_but_not_exceed_one_hour(spark):
    dropoffs = [
        make_trip(f"2024-01-15 {time}", route=(None, 2))
        for time in ("23:19:59", "23:20")
    ]
    pickups = [
        make_trip(time, route=(2, None))
        for time in ("2024-01-15 23:29:59", "2024-01-16 00:30")
    ]
    waits = timeline.next_pickup_wait(make_df(spark, dropoffs + pickups))
    assert rows(waits) == [(2, 23, 2, 1, 3600.0, 3600.0)]


def test_pickup_wait_shuffles_each_pickup_and_dropoff_once(spark):
    trips = make_df(spark, [make_trip(second) for second in range(1000)])
    stages = collect_stage_metrics(
        spark, lambda: timeline.next_pickup_wait(trips).collect()
    )
    assert 2000 < sum(stage.shuffleWriteRecords() for stage in stages) < 2100


def make_edge_case_trips_df(spark):
    """Build trips with six drop-offs in zone 2, covering duplicates, ties, nulls and pre-epoch times."""
    dropoffs = [
        make_trip(0),
        make_trip(0),
        make_trip(0, route=(None, 2)),
        make_trip(30),
        make_trip("1969-12-31 23:45"),
    ]
    pickups = [
        make_trip(start, route=(2, None))
        for start in (600, 600, 630, "1970-01-01 00:05")
    ]
    negative_duration_trip = make_trip("2024-01-15 18:30", seconds=-60, route=(2, 2))
    null_time_trips = [
        make_trip(None, route=(2, 2)),
        make_trip(610, seconds=None, route=(None, 2)),
    ]
    return make_df(
        spark, [*pickups, *dropoffs, negative_duration_trip, *null_time_trips]
    )


EXPECTED_EDGE_CASE_WAITS = [
    (2, 12, 4, 3, 30.0, 30.0),
    (2, 18, 1, 1, 60.0, 60.0),
    (2, 23, 1, 1, 600.0, 600.0),
]


def test_pickup_wait_counts_duplicates_and_skips_nulls_and_same_second_pickups(spark):
    assert (
        rows(timeline.next_pickup_wait(make_edge_case_trips_df(spark)))
        == EXPECTED_EDGE_CASE_WAITS
    )
    assert rows(timeline.next_pickup_wait(make_df(spark, []))) == []


@pytest.mark.parametrize("most_listed", [0, 10])
def test_pickup_wait_preaggregates_hot_keys_before_shuffle(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(timeline, "MOST_CROWDED_DAYS", most_listed)
    n_copies = 2 * timeline.HOT_DAY_EVENT_THRESHOLD
    single_trip = make_df(spark, [make_trip(0)]).hint("broadcast")
    duplicates = (
        spark.range(n_copies, numPartitions=4).crossJoin(single_trip).drop("id")
    )
    trips = make_edge_case_trips_df(spark).union(duplicates)
    waits = []
    stages = collect_stage_metrics(
        spark, lambda: waits.extend(rows(timeline.next_pickup_wait(trips)))
    )
    assert waits == [
        (2, 12, 4 + n_copies, 3 + n_copies, 30.0, 30.0),
        *EXPECTED_EDGE_CASE_WAITS[1:],
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_shareable_pairs_cross_midnight_and_count_once(spark):
    simultaneous_trips = [
        make_trip("2024-01-15 23:58", vendorid=vendor) for vendor in (1, 1, 2)
    ]
    later_trips = [make_trip("2024-01-16 00:03"), make_trip("2024-01-16 00:08:01")]
    assert rows(
        timeline.shareable_trips(make_df(spark, simultaneous_trips + later_trips))
    ) == [(1, 4, 3, 3, 0.75)]
