"""Edge-case tests for each report, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from farebook.catalog import named_queries
from tests.awkward import COLUMNS, write_empty_tables
from tests.support import NAN, at, rows, make_trip, write_file

ZONES = [
    (1, "North", "Mill", "Core"),
    (2, "north", "Mill", "Airport"),
    (3, None, "", "airport"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given yellow trips, the three test zones and any additional tables."""

    def run_query(name, trips, **tables):
        write_empty_tables(tmp_path)
        zones = [dict(zip(COLUMNS["taxi_zones"], zone)) for zone in ZONES]
        for table, records in (
            {"yellow_trips": trips, "taxi_zones": zones} | tables
        ).items():
            write_file(tmp_path / f"{table}.parquet", records, COLUMNS[table])
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def make_trips_for_routes(*routes):
    return [make_trip(route=route) for route in routes]


def issues(*reissues):
    """Build January's file manifest (one issue per consecutive day) and the reissued trips."""
    manifest = [
        {"file_month": "2024-01", "issue_no": n, "published_at": at(f"2024-02-0{n}")}
        for n in range(1, len(reissues) + 2)
    ]
    reissued_trips = [
        record | {"issue_no": n}
        for n, records in enumerate(reissues, 2)
        for record in records
    ]
    return {"trip_files": manifest, "yellow_reissues": reissued_trips}


def test_cube_distinguishes_null_vendor_from_grand_total(run):
    trips = [
        make_trip(vendorid=None),
        make_trip(total_amount=4.0, route=(2, 2)),
        make_trip(total_amount=NAN),
    ]
    cube = run("revenue_cube", trips).filter(
        "coalesce(length(file_month), vendorid, payment_type) IS NULL"
    )
    actual = rows(cube, "rollup_level", "n_trips", "avg_amount", "n_zones")
    assert actual == [(5, 1, 10.0, 1), (7, 3, 7.0, 2)]


def test_charge_breakdown_assigns_invalid_charges_to_other_and_separates_refunds(run):
    trips = [
        make_trip(tip_amount=NAN, total_amount=12.5),
        make_trip(fare_amount=-4.0, total_amount=-5.0),
    ]
    breakdown = run("charge_breakdown", [*trips, make_trip(total_amount=None)])
    assert rows(breakdown, "component", "n_charged", "charged", "refunded", "net") == [
        ("fare", 1, 10.0, -4.0, 6.0),
        ("other", 1, 2.5, -1.0, 1.5),
        *[(name, 0, 0.0, 0.0, 0.0) for name in ("tax", "tip", "tolls")],
    ]


def test_card_share_includes_trips_with_null_amount(run):
    trips = [
        make_trip(total_amount=None),
        *[make_trip(payment_type=code) for code in (None, 2**32 + 1, 4)],
    ]
    actual = rows(run("payment_mix_by_date", [*trips, make_trip(None)]))
    assert actual == [(date(2024, 1, 15), 4, 0.0, 0.0, 0.0, 10.0, 20.0, 0.25)]


def test_top_trips_rank_duplicates_separately_and_break_ties_nulls_last(run):
    trips = [make_trip(vendorid=vendor) for vendor in (None, 3, 2, 2)]
    trips += [
        make_trip(-1, vendorid=9),
        make_trip(total_amount=NAN),
        make_trip(total_amount=9.0),
    ]
    actual = rows(run("top_trips_per_day", trips), "place", "vendorid")
    assert actual == [(1, 9), (2, 2), (3, 2), (4, 3), (5, None)]


def test_band_rates_are_ratios_of_sums_and_lower_bounds_are_inclusive(run):
    trips = [
        make_trip(passenger_count=1.9),
        make_trip(seconds=3000, trip_distance=4.0, fare_amount=8.0),
    ]
    trips += [
        make_trip(seconds=3600, trip_distance=5.0, passenger_count=NAN),
        make_trip(seconds=59),
    ]
    assert rows(run("distance_band_economics", trips)) == [
        (2, "solo", 2, 9.0, 3.0, 18.0, 6.0),
        (5, "unknown", 1, 10.0, 2.0, 10.0, 5.0),
    ]


def test_missing_unlisted_and_unnamed_origins_group_under_null_borough(run):
    flows = run(
        "borough_flow_matrix", make_trips_for_routes((None, 1), (99, 1), (3, 1), (3, 2))
    )
    assert rows(flows) == [
        (None, "North", 3, 30.0, 0.75),
        (None, "north", 1, 10.0, 0.25),
    ]


def test_top_routes_break_ties_by_id_and_compute_share_before_limit(run):
    trips = make_trips_for_routes((1, 9), (1, 9), (1, 3), (1, 2), (1, 1), (1, None))
    actual = rows(
        run("top_routes_per_zone", trips),
        "place",
        "dolocationid",
        "dropoff_zone",
        "share_of_zone",
    )
    assert actual == [(1, 9, None, 0.4), (2, 1, "Mill", 0.2), (3, 2, "Mill", 0.2)]


def test_fleet_share_groups_null_zone_across_fleets(run):
    green_trips = make_trips_for_routes((None, 1), (None, 1), (None, 1), (2, 1))
    assert rows(
        run(
            "fleet_share_by_zone",
            make_trips_for_routes((None, 1)),
            green_trips=green_trips,
        )
    ) == [
        ("2024-01", None, None, 1, 3, 10.0, 30.0, 0.75),
        ("2024-01", 2, "north", 0, 1, None, 10.0, 1.0),
    ]


def test_weekday_hour_demand_counts_dates_without_trips(run):
    monday_trips = [
        make_trip("2024-01-01 12:00", passenger_count=9.5),
        make_trip(passenger_count=10.0),
        make_trip(),
    ]
    demand = run("weekday_hour_demand", [*monday_trips, make_trip("2023-12-25 12:00")])
    assert demand.count() == 168 and rows(demand.filter("n_trips > 0")) == [
        (1, 12, 3, 10, 30.0, 1.0)
    ]


def test_heavy_route_threshold_is_inclusive(run):
    trips = (
        make_trips_for_routes((1, 1)) * 1995
        + make_trips_for_routes((1, 2)) * 4
        + make_trips_for_routes((2, 1), (None, 1))
    )
    assert rows(run("approx_heavy_routes", trips)) == [
        (1, 1, 1995, 2000),
        (1, 2, 4, 2000),
    ]


def test_lateness_is_counted_in_calendar_months_across_years(run):
    trips = [
        make_trip("2023-12-31 23:59"),
        make_trip("2024-02-01"),
        make_trip("1970-01-01"),
        make_trip(None),
    ]
    actual = rows(run("out_of_month_rows", trips), "months_late", "share_of_file")
    assert actual == [(None, 0.25), (-1, 0.25), (1, 0.25), (648, 0.25)]


def test_zone_check_reports_only_first_violation_per_zone_and_side(run):
    assert rows(
        run(
            "zone_reference_check",
            make_trips_for_routes((3, 1), (None, 2), (1, 9), (2, 9)),
        )
    ) == [
        ("dropoff", 3, "unused", 0, None),
        ("dropoff", 9, "unlisted", 2, 20.0),
        ("pickup", None, "missing", 1, 10.0),
        ("pickup", 3, "unnamed", 1, 10.0),
    ]


def test_reissue_diff_detects_count_and_case_changes_and_treats_nans_as_equal(run):
    unchanged_trip = make_trip(None, total_amount=NAN)
    lowercase_trip = make_trip(store_and_fwd_flag="n")
    changes = run(
        "reissue_diff",
        [unchanged_trip, make_trip(), make_trip()],
        **issues([unchanged_trip, make_trip(), lowercase_trip]),
    )
    assert rows(changes, "store_and_fwd_flag", "n_old", "n_new") == [
        ("N", 2, 1),
        ("n", 0, 1),
    ]


def test_deleted_then_reinserted_day_starts_new_version(run):
    unchanged_trip = make_trip("2024-01-01", total_amount=None)
    reinserted_trip = make_trip("2024-01-02")
    history = run(
        "daily_totals_history",
        [unchanged_trip, reinserted_trip],
        **issues([unchanged_trip], [unchanged_trip, reinserted_trip]),
    )
    assert [row[1:] for row in rows(history)] == [
        (1, 1, None, at("2024-02-01"), None),
        (2, 1, 10.0, at("2024-02-01"), at("2024-02-02")),
        (2, 3, 10.0, at("2024-02-03"), None),
    ]


def test_trip_facts_use_wall_clock_durations_and_exact_airport_match(run):
    trips = [
        make_trip("2024-03-10 01:30", 7200, (None, 2)),
        make_trip(seconds=-5, route=(3, 99)),
        make_trip(None, route=(1, None)),
    ]
    actual = rows(
        run("trip_fact_load", trips), "duration_seconds", "pickup_zone", "is_airport"
    )
    assert actual == [(None, "Mill", False), (-5.0, "", False), (7200.0, None, True)]
