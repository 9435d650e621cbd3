"""Queries that run each model on the tables in a data directory, evaluating on held-out trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebook.models import (
    anomalies,
    duration,
    forecast,
    meters,
    profiles,
    tariff,
    tips,
)
from farebook.sources.dataset import (
    meter_inspections,
    meter_trips,
    taxi_zones,
    yellow_trips,
)

TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 18)
INSPECTION_CUTOFF = date(2024, 5, 1)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, per-mile rate and per-minute rate from metered trips."""
    return tariff.fit_tariffs(yellow_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual durations for trips after the training period."""
    return duration.backtest_durations(yellow_trips(spark, data_dir), cutoff)


def tip_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the tip probability and actual outcome for card trips after the training period."""
    return tips.backtest_tip_model(
        yellow_trips(spark, data_dir), taxi_zones(spark, data_dir), cutoff
    )


def cash_tip_estimation(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate unrecorded cash tips from the tip rates of card trips."""
    return tips.estimate_cash_tips(yellow_trips(spark, data_dir), cutoff)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual pickups per zone."""
    return forecast.backtest_forecast(yellow_trips(spark, data_dir), start)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return profiles.cluster_profiles(
        profiles.build_hourly_profiles(yellow_trips(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip's distance, duration and charges are for its route."""
    return anomalies.score_anomalies(
        yellow_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def meter_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: date = INSPECTION_CUTOFF
) -> DataFrame:
    """Estimate each meter's probability of failing inspection, to help prioritize inspections."""
    meter_log = meter_trips(spark, data_dir)
    inspections = meter_inspections(spark, data_dir)
    return meters.score_meter_risk(
        meter_log, yellow_trips(spark, data_dir), inspections, cutoff
    )
