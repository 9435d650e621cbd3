"""Test per-meter shifts, empty moves and failure risk scores."""

import pytest
from pyspark.sql import functions as F

from farebook.models import queries
from farebook.models.meters import score_meter_risk
from farebook.reports import cabs
from farebook.reports.cabs import empty_moves, shifts
from tests.awkward import COLUMNS
from tests.support import at, make_df, rows, collect_stage_metrics, make_trip


def make_meter_trips_df(spark, records):
    return make_df(
        spark, [{"meter_id": 1} | record for record in records], COLUMNS["meter_trips"]
    )


def test_shifts_measure_gaps_from_latest_dropoff_and_count_overlaps_once(spark):
    long_trip = make_trip(0, 7200)
    nested_trip = make_trip(3700, 60)
    at_gap_limit = make_trip(21_600, 600)
    past_gap_limit = make_trip(36_601, 60)
    meter_trips_df = make_meter_trips_df(
        spark,
        [
            long_trip,
            long_trip,
            nested_trip,
            at_gap_limit,
            past_gap_limit,
            make_trip(50, 0),
        ],
    )
    assert rows(
        shifts(meter_trips_df, make_df(spark, [long_trip, long_trip, nested_trip]))
    ) == [
        (1, at("2024-01-15 12:00"), at("2024-01-15 18:10"), 3, 7800.0, 14_400.0, 30.0),
        (1, at("2024-01-15 22:10:01"), at("2024-01-15 22:11:01"), 1, 60.0, 0.0, None),
    ]


def test_empty_moves_link_consecutive_trips_within_and_across_hours(spark):
    pickup_offsets = [0, 700, 4000, 4500, 19_500, 34_501]
    meter_trips_df = make_meter_trips_df(
        spark,
        [make_trip(offset) for offset in pickup_offsets]
        + [make_trip(650) | {"meter_id": 2}],
    )
    assert rows(empty_moves(meter_trips_df)) == [
        (2, 1, 3, 1.0, 100.0 + 2700 + 14_400, 2700.0)
    ]


@pytest.mark.parametrize("report", ["shifts", "moves"])
def test_rows_per_task_stay_bounded_on_large_input(spark, monkeypatch, report):
    monkeypatch.setattr(cabs, "ROWS_PER_TASK", 1000)
    n_cabs = 1000 * spark.sparkContext.defaultParallelism
    base_trips_df = make_df(spark, [make_trip(hour * 3600) for hour in range(3)])
    trips_df = base_trips_df.withColumn(
        "vendorid", F.explode(F.sequence(F.lit(1), F.lit(n_cabs)))
    )
    meter_trips_df = trips_df.withColumn("meter_id", F.col("vendorid"))

    def run_report():
        if report == "shifts":
            assert (
                rows(shifts(meter_trips_df, trips_df), "n_trips", "amount")
                == [(3, 30.0)] * n_cabs
            )
        else:
            assert rows(empty_moves(meter_trips_df), "n_moves") == [(2 * n_cabs,)]

    rows_per_task = [
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in collect_stage_metrics(spark, run_report)
    ]
    assert 0 < max(rows_per_task) <= 1000


def test_duplicate_trips_are_aggregated_before_shuffle(spark):
    n_copies = F.when(F.col("vendorid") == 1, 20_000).otherwise(1)
    base_trips_df = make_df(spark, [make_trip(), make_trip(3600, vendorid=2)])
    trips_df = base_trips_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), n_copies))
    )
    meter_trips_df = trips_df.withColumn("meter_id", F.lit(1))

    def run_reports():
        assert rows(shifts(meter_trips_df, trips_df), "n_trips", "amount") == [
            (2, 200_010.0)
        ]
        assert rows(empty_moves(meter_trips_df), "n_moves", "idle_seconds") == [
            (1, 3000.0)
        ]

    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, run_reports)
        )
        < 1000
    )


def test_risk_scores_rank_failed_meters_above_passed_meters(spark, sample_dir):
    scored_df = queries.meter_failure_risk(spark, sample_dir).filter("segment = 'test'")
    failed_risks, passed_risks = (
        rows(scored_df.filter(condition), "risk")
        for condition in ("failed", "NOT failed")
    )
    assert sum(a > b for a in failed_risks for b in passed_risks) > 0.8 * len(
        failed_risks
    ) * len(passed_risks)


@pytest.mark.parametrize("early", [{}, {1: False}, {1: False, 2: True}])
def test_risk_model_trains_only_on_inspections_before_cutoff(spark, early):
    records = [
        make_trip(1, trip_distance=0.0),
        make_trip(2),
        make_trip(3, trip_distance=0.0),
        make_trip(4),
    ]
    meter_trips_df = make_meter_trips_df(
        spark, [record | {"meter_id": n} for n, record in enumerate(records, 1)] * 2
    )
    inspection_rows = [
        (n, at("2024-04-30 23:59"), passed) for n, passed in (early | {4: None}).items()
    ]
    inspection_rows += [(2, at("2024-05-01"), False), (3, at("2024-05-01"), True)]
    inspections_df = spark.createDataFrame(
        inspection_rows, "meter_id long, inspected_at timestamp_ntz, passed boolean"
    )
    scored_rows = rows(
        score_meter_risk(
            meter_trips_df,
            make_df(spark, records[:3] * 2),
            inspections_df,
            queries.INSPECTION_CUTOFF,
        )
    )
    assert [row[:4] for row in scored_rows[2:]] == [
        (3, 2, "test", False),
        (4, 0, "uninspected", None),
    ]
    risks = [row[4] for row in scored_rows]
    if len(early) < 2:
        assert risks == [1.0 if early else None] * 4
    else:
        assert (
            scored_rows[1][2:4] == ("train", False)
            and risks[0] == risks[2] > 0.5 > risks[1]
        )
