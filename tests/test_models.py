"""Test the models against exact solutions, held-out trips and injected anomalies."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebook.models import queries, training
from farebook.models.anomalies import score_anomalies
from farebook.models.duration import backtest_durations
from farebook.models.forecast import backtest_forecast
from farebook.models.profiles import cluster_profiles, build_hourly_profiles
from farebook.models.queries import FORECAST_START, TRAINING_CUTOFF
from farebook.models.tariff import fit_tariffs
from farebook.models.tips import backtest_tip_model, estimate_cash_tips
from farebook.schema import DROPOFF, PICKUP
from farebook.sources.dataset import taxi_zones, yellow_trips
from tests.support import (
    NAN,
    assert_same_rows,
    connect_duckdb,
    make_df,
    rows,
    make_trip,
)

LATER_PICKUP_TIME = "2024-03-05 09:00"


def is_pickup_on_or_after(cutoff=TRAINING_CUTOFF):
    return F.col(PICKUP).cast("date") >= cutoff


def test_tariff_matches_least_squares(spark, data_dir):
    trips_by_month = connect_duckdb(data_dir).sql("""
        SELECT file_month, list([1, trip_distance, minutes, fare_amount])
        FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes
              FROM yellow_trips)
        WHERE ratecodeid = 1 AND trip_distance > 0 AND trip_distance <= 100
          AND fare_amount > 0 AND fare_amount <= 500 AND minutes BETWEEN 1 AND 360
        GROUP BY 1 ORDER BY 1
    """)
    fits = rows(queries.fare_regression(spark, data_dir))
    for fit, (month, trips) in zip(fits, trips_by_month.fetchall(), strict=True):
        features = np.array(trips)[:, :3]
        fares = np.array(trips)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = math.sqrt(np.mean((features @ coefficients - fares) ** 2))
        assert fit[:2] == (month, len(trips))
        assert fit[2:] == pytest.approx((*coefficients, rmse), rel=1e-8)


def test_tariff_is_null_with_too_few_trips_or_collinear_features(spark):
    def make_month_trips(file_month, n_trips, distance_fn):
        return [
            make_trip(
                seconds=60 * n,
                trip_distance=distance_fn(n),
                fare_amount=3 + 2 * distance_fn(n) + 0.5 * n,
                file_month=file_month,
            )
            for n in range(1, n_trips + 1)
        ]

    trips = make_month_trips("2024-01", 30, lambda n: 1.0 + n % 7)
    trips += make_month_trips("2024-02", 29, lambda n: 1.0 + n % 7)
    trips += make_month_trips("2024-03", 90, lambda n: 0.1) + make_month_trips(
        "2024-04", 90, lambda n: 0.3 * n + 0.1
    )
    exact_fit, *null_fits = rows(fit_tariffs(make_df(spark, trips).repartition(7)))
    assert exact_fit == pytest.approx(("2024-01", 30, 3, 2, 0.5, 0), abs=1e-6)
    assert [row[1:] for row in null_fits] == [
        (n, None, None, None, None) for n in (29, 90, 90)
    ]


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_dir):
    scored_pdf = queries.trip_duration_model(spark, sample_dir).toPandas()
    train_median, n_holdout = connect_duckdb(sample_dir).execute("""
        SELECT median(seconds) FILTER (early), count(*) FILTER (early IS NOT TRUE)
        FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds,
                     tpep_pickup_datetime < '2024-03-01' AS early FROM yellow_trips)
        WHERE trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 21600
    """).fetchone()
    assert len(scored_pdf) == n_holdout
    mae = (scored_pdf.predicted_seconds - scored_pdf.actual_seconds).abs().mean()
    assert mae < 0.45 * (scored_pdf.actual_seconds - train_median).abs().mean()


def test_holdout_durations_do_not_leak_into_model(spark, sample_dir):
    trips_df = yellow_trips(spark, sample_dir).where(
        f"{DROPOFF} - {PICKUP} < INTERVAL 2 HOURS"
    )
    trips_df = trips_df.where(f"{DROPOFF} - {PICKUP} >= INTERVAL 1 MINUTE")
    delayed_dropoff = F.when(
        is_pickup_on_or_after(), F.col(DROPOFF) + F.expr("INTERVAL 1 HOUR")
    )
    perturbed_df = trips_df.withColumn(
        DROPOFF, delayed_dropoff.otherwise(F.col(DROPOFF))
    )
    before_df, after_df = (
        backtest_durations(df, TRAINING_CUTOFF).drop("actual_seconds")
        for df in (trips_df, perturbed_df)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_duration_model_handles_edge_cases_and_unseen_inputs(spark):
    edge_case_trips = [
        make_trip(LATER_PICKUP_TIME, route=(None, 999)),
        make_trip(LATER_PICKUP_TIME, trip_distance=1e-300),
    ]
    invalid_trips = [
        make_trip(LATER_PICKUP_TIME, trip_distance=NAN),
        make_trip(LATER_PICKUP_TIME, seconds=59),
    ]
    scored_df = backtest_durations(
        make_df(spark, [make_trip(), *edge_case_trips, *invalid_trips]), TRAINING_CUTOFF
    )
    assert [row[0] for row in rows(scored_df, "predicted_seconds")] == pytest.approx(
        [60, 600]
    )
    untrained_df = backtest_durations(make_df(spark, edge_case_trips), TRAINING_CUTOFF)
    assert rows(untrained_df, "predicted_seconds") == [(None,), (None,)]


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    scored_pdf = queries.tip_classifier(spark, sample_dir).toPandas()
    n_tipped = scored_pdf.tipped.sum()
    n_untipped = (~scored_pdf.tipped).sum()
    mann_whitney_u = (
        scored_pdf.tip_probability.rank()[scored_pdf.tipped].sum()
        - n_tipped * (n_tipped + 1) / 2
    )
    assert mann_whitney_u / (n_tipped * n_untipped) > 0.68
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.015
    )


def test_holdout_tips_do_not_leak_into_model(spark, awkward_dir):
    trips_df = yellow_trips(spark, awkward_dir).where("tip_amount BETWEEN 0 AND 1000")
    perturbed_df = trips_df.withColumn(
        "tip_amount", F.when(is_pickup_on_or_after(), 0).otherwise(F.col("tip_amount"))
    )
    before_df, after_df = (
        backtest_tip_model(df, taxi_zones(spark, awkward_dir), TRAINING_CUTOFF).drop(
            "tipped"
        )
        for df in (trips_df, perturbed_df.withColumn("total_amount", F.lit(1.0)))
    )
    assert_same_rows(after_df.collect(), before_df.collect())
    assert all(
        0 <= probability <= 1 for (probability,) in rows(after_df, "tip_probability")
    )


@pytest.mark.parametrize(("tips", "chance"), [([], None), ([0.0, 0.0], 0), ([2.0], 1)])
def test_tip_model_handles_empty_or_single_class_training_set(
    spark, empty_dir, tips, chance
):
    trips_df = make_df(
        spark,
        [
            make_trip(LATER_PICKUP_TIME, vendorid=None),
            *[make_trip(tip_amount=tip) for tip in tips],
        ],
    )
    scored_df = backtest_tip_model(
        trips_df, taxi_zones(spark, empty_dir), TRAINING_CUTOFF
    )
    assert rows(scored_df, "tip_probability") == [(chance,)]


def test_cash_tip_estimates_generalize_to_holdout_card_trips(spark, sample_dir):
    bands = {
        row[:2]: row[2:] for row in rows(queries.cash_tip_estimation(spark, sample_dir))
    }
    large_bands = {key: stats for key, stats in bands.items() if stats[0] >= 500}
    assert {segment for segment, _ in large_bands} == {
        "cash",
        "card_train",
        "card_test",
    }
    for (segment, band), (n_trips, recorded, estimated) in large_bands.items():
        if segment == "cash":
            n_card, card_tips, _ = bands["card_train", band]
            assert estimated / n_trips == pytest.approx(card_tips / n_card, rel=0.1)
        else:
            assert estimated == pytest.approx(recorded, rel=0.05)


def test_cash_tip_model_fits_only_on_training_trips(spark):
    non_training_trips = [
        make_trip(payment_type=2, fare_amount=250.0, tip_amount=9.0),
        make_trip(LATER_PICKUP_TIME, tip_amount=7.0),
    ]
    assert rows(
        estimate_cash_tips(make_df(spark, non_training_trips), TRAINING_CUTOFF)
    ) == [
        ("card_test", 10, 1, 7.0, 0.0),
        ("cash", 100, 1, 9.0, 0.0),
    ]
    estimates_df = estimate_cash_tips(
        make_df(spark, [make_trip(tip_amount=2.0), *non_training_trips]),
        TRAINING_CUTOFF,
    )
    assert [row[-1] for row in rows(estimates_df)] == pytest.approx([2.0, 2.0, 50.0])


def test_forecast_reports_correct_actual_and_baseline_counts(spark, data_dir):
    counts = connect_duckdb(data_dir).sql("""
        SELECT pulocationid, tpep_pickup_datetime::DATE, count(*) FROM yellow_trips
        WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month AND pulocationid IS NOT NULL
        GROUP BY ALL
    """)
    pickups = {(zone, day): n for zone, day, n in counts.fetchall()}
    day_pairs = [(date(2024, 3, 18 + n), date(2024, 3, 11 + n % 7)) for n in range(14)]
    expected = [
        (zone, day, pickups.get((zone, day), 0), pickups.get((zone, baseline_day), 0))
        for zone in {zone for zone, day in pickups if day < FORECAST_START}
        for day, baseline_day in day_pairs
    ]
    forecast_rows = rows(queries.zone_demand_forecast(spark, data_dir))
    assert [row[:4] for row in forecast_rows] == sorted(expected)
    assert all(0 <= row[4] < math.inf for row in forecast_rows)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    trips_df = yellow_trips(spark, sample_dir)
    forecast_rows = rows(backtest_forecast(trips_df, FORECAST_START))
    total_abs_error = sum(
        abs(forecast - actual) for *_, actual, _, forecast in forecast_rows
    )
    assert total_abs_error < 0.9 * sum(
        abs(naive - actual) for *_, actual, naive, _ in forecast_rows
    )
    history_only_rows = rows(
        backtest_forecast(
            trips_df.where(~is_pickup_on_or_after(FORECAST_START)), FORECAST_START
        )
    )
    assert [row[4] for row in history_only_rows] == pytest.approx(
        [row[4] for row in forecast_rows]
    )


def test_forecast_is_robust_to_spike_of_duplicate_trips(spark, sample_dir):
    trips_df = yellow_trips(spark, sample_dir)
    busiest_zone = (
        trips_df.groupBy("pulocationid").count().orderBy(F.desc("count")).first()[0]
    )

    def compute_mean_forecast(df):
        forecast_df = backtest_forecast(df, FORECAST_START).where(
            F.col("pulocationid") == busiest_zone
        )
        return forecast_df.agg(F.avg("forecast_trips")).first()[0]

    baseline = compute_mean_forecast(trips_df)
    for day in ("2024-01-15", "2024-03-16"):
        duplicates_df = make_df(
            spark,
            [make_trip(day, route=(busiest_zone, busiest_zone), file_month=day[:7])]
            * 16_000,
        )
        assert compute_mean_forecast(
            trips_df.unionByName(duplicates_df)
        ) == pytest.approx(baseline, rel=0.1)


def make_saturday_trips(n_weeks, n_trips, **overrides):
    """Build `n_trips` trips for each of the `n_weeks` Saturdays ending on 2024-03-30."""
    days = [
        str(date(2024, 3, 30) - timedelta(weeks=offset)) for offset in range(n_weeks)
    ]
    return [make_trip(day, file_month=day[:7], **overrides) for day in days] * n_trips


@pytest.mark.parametrize("n_weeks", [22, 6])
def test_forecast_captures_weekly_spike_in_low_volume_zone(spark, sample_dir, n_weeks):
    trips_df = yellow_trips(spark, sample_dir)
    low_volume_zone = (
        trips_df.groupBy("pulocationid")
        .count()
        .where("count > 20")
        .orderBy("count")
        .first()[0]
    )
    spikes_df = make_df(
        spark, make_saturday_trips(n_weeks, 1000, route=(low_volume_zone, 1))
    )
    forecast_rows = rows(
        backtest_forecast(trips_df.unionByName(spikes_df), FORECAST_START)
    )
    total_abs_error = sum(
        abs(forecast - actual) for *_, actual, _, forecast in forecast_rows
    )
    assert total_abs_error < 0.95 * sum(
        abs(naive - actual) for *_, actual, naive, _ in forecast_rows
    )


def test_duplicate_trips_count_toward_tip_probability(spark, sample_dir):
    trips_df = yellow_trips(spark, sample_dir).unionByName(
        make_df(spark, make_saturday_trips(22, 100))
    )
    scored_pdf = backtest_tip_model(
        trips_df, taxi_zones(spark, sample_dir), TRAINING_CUTOFF
    ).toPandas()
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.015
    )


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(training, "_MOST_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        queries.trip_duration_model(spark, sample_dir)


def test_profile_clusters_converge(spark, data_dir):
    zone_hours = connect_duckdb(data_dir).sql("""
        SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM yellow_trips
        WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 50
    """)
    hours_by_zone = dict(zone_hours.fetchall())
    profiles = {
        zone: np.bincount(hours, minlength=24) / len(hours)
        for zone, hours in hours_by_zone.items()
    }
    cluster_rows = rows(queries.zone_profile_clusters(spark, data_dir))
    assert [row[:2] for row in cluster_rows] == sorted(
        (zone, len(hours)) for zone, hours in hours_by_zone.items()
    )

    members = {
        row[2]: [other[0] for other in cluster_rows if other[2] == row[2]]
        for row in cluster_rows
    }
    assert len(members) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    centroids = {
        cluster_id: np.mean([profiles[z] for z in zones], axis=0)
        for cluster_id, zones in members.items()
    }
    for zone, _, cluster_id, distance in cluster_rows:
        assert cluster_id == min(members[cluster_id])
        assert distance == pytest.approx(
            math.dist(profiles[zone], centroids[cluster_id]), abs=1e-9
        )
        assert (
            distance
            <= min(math.dist(profiles[zone], c) for c in centroids.values()) + 1e-9
        )


def test_zones_with_equal_profiles_share_a_cluster(spark):
    hours_by_zone = {
        1: [0, 1, 1],
        2: [0, 1, 1] * 7,
        3: [5],
        4: [5, 5],
        5: [0, 1, 1] * 3,
    }
    trips = [
        make_trip(hour * 3600, route=(zone, 1))
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]
    clusters_df = cluster_profiles(
        build_hourly_profiles(make_df(spark, trips), min_trips=1)
    )
    assert rows(clusters_df, "pulocationid", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 1),
    ]


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scores = rows(
        queries.trip_anomaly_scores(spark, data_dir), "anomaly_score", "main_signal"
    )
    assert len(scores) == yellow_trips(spark, data_dir).count()
    assert all(0 <= score < math.inf and signal for score, signal in scores)


def test_injected_anomalies_score_higher_than_all_normal_trips(spark, awkward_dir):
    rng = random.Random(3)

    def make_noisy_trip(
        vendor, route, miles, seconds_per_mile=240, fare_per_mile=3.0, markup=1.2
    ):
        miles *= rng.uniform(0.9, 1.1)
        fare = round(miles * fare_per_mile, 2)
        seconds = int(miles * seconds_per_mile * rng.uniform(0.8, 1.2))
        amounts = {"fare_amount": fare, "total_amount": round(fare * markup, 2)}
        return make_trip(
            seconds=seconds,
            route=route,
            vendorid=vendor,
            trip_distance=miles,
            **amounts,
        )

    normal_trips = [
        make_noisy_trip(0, *spec)
        for spec in [((1, 1), 2), ((1, 2), 15)]
        for _ in range(200)
    ]
    refund = make_noisy_trip(0, (1, 2), 15, fare_per_mile=-3.0)
    anomalous_trips = [
        make_noisy_trip(1, (1, 1), 15),
        make_noisy_trip(2, (1, 1), 2, fare_per_mile=9.0),
        make_noisy_trip(3, (1, 2), 15, seconds_per_mile=20),
        make_noisy_trip(4, (1, 2), 15, markup=5),
    ]
    trips_df = make_df(spark, [*normal_trips, refund, *anomalous_trips])
    scored_df = score_anomalies(trips_df, taxi_zones(spark, awkward_dir))
    scored_rows = rows(scored_df, "vendorid", "anomaly_score", "main_signal")
    assert max(score for vendor, score, _ in scored_rows if vendor == 0) < 2
    assert min(score for vendor, score, _ in scored_rows if vendor > 0) > 4
    assert scored_rows[-1][2] == "extras"
