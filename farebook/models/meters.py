"""Inspection failure risk for meters, based on the fault rates in their trip records."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.trips import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    duration_seconds,
    has_plausible_duration,
)
from farebook.functions.wallclock import HOUR, MINUTE
from farebook.models.tariff import METERED_RATE_CODE, fit_tariffs
from farebook.models.training import fit_to_convergence
from farebook.operators.joins import join_summary
from farebook.schema import METER, MONTH, TRIP_KEY
from farebook.sources.scratch import materialize_with_metrics

# Fault thresholds: the ratio of metered fare to tariff, and the maximum plausible average speed.
_OVERCHARGE_THRESHOLD = 1.5
_MAX_MPH = 80

# Smooth fault rates with this many fault-free trips per meter, so small samples carry less weight.
_PRIOR_TRIPS = 20


def score_meter_risk(
    meter_log: DataFrame, trips: DataFrame, inspections: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``n_records``, ``segment``, ``failed`` and ``risk`` for every logged meter.

    A logistic regression predicts failure from the rates of overcharges, zero distances and
    implausible durations and speeds. It is fitted on meters inspected before ``cutoff`` (the
    ``train`` segment). Later inspections are used only for the ``test`` segment. If there are no
    training meters, every risk is null.
    """
    has_failed = ~F.col("passed")
    is_before_cutoff = F.col("inspected_at").cast("date") < cutoff
    outcomes = (
        inspections.filter(has_failed.isNotNull())
        .groupBy(METER)
        .agg(
            F.when(F.bool_or(is_before_cutoff), "train")
            .otherwise("test")
            .alias("segment"),
            F.coalesce(
                F.bool_or(F.when(is_before_cutoff, has_failed)), F.bool_or(has_failed)
            ).alias("failed"),
        )
    )
    is_training = F.col("segment") == "train"
    with_outcomes = _compute_fault_rates(meter_log, trips).join(outcomes, METER, "left")
    meters, metrics = materialize_with_metrics(
        with_outcomes.fillna("uninspected", "segment"),
        n_training=F.count_if(is_training),
        n_failed=F.count_if(is_training & F.col("failed")),
    )
    if 0 < metrics["n_failed"] < metrics["n_training"]:
        risk = _fit_risk_expression(meters.filter(is_training))
    else:
        risk = F.try_divide(F.lit(metrics["n_failed"]), F.lit(metrics["n_training"]))
    return meters.select(METER, "n_records", "segment", "failed", risk.alias("risk"))


def _compute_fault_rates(meter_log: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute ``rates`` per meter: the smoothed fraction of its distinct trips with each fault."""
    miles = F.col("trip_distance")
    seconds = duration_seconds()
    expected_fare = (
        F.col("base_fare")
        + F.col("per_mile") * miles
        + F.col("per_minute") * seconds / MINUTE
    )
    is_metered = (
        (F.col("ratecodeid") == METERED_RATE_CODE)
        & (miles > 0)
        & has_plausible_duration()
    )
    faults = {
        "overcharged": is_metered
        & (F.col("fare_amount") > _OVERCHARGE_THRESHOLD * expected_fare),
        "motionless": miles <= 0,
        "too_short": seconds < MIN_TRIP_SECONDS,
        "too_long": seconds > MAX_TRIP_SECONDS,
        "too_fast": has_plausible_duration() & (miles * HOUR > _MAX_MPH * seconds),
    }
    trip_faults = (
        join_summary(trips, fit_tariffs(trips), [MONTH], "left")
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("n_records"),
            *[F.bool_or(condition).alias(name) for name, condition in faults.items()],
        )
    )
    rates = [
        F.count_if(name) / (F.count("n_records") + _PRIOR_TRIPS) for name in faults
    ]
    return (
        meter_log.select(METER, *TRIP_KEY)
        .distinct()
        .join(trip_faults, list(TRIP_KEY), "left")
        .groupBy(METER)
        .agg(
            F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
            F.array(*rates).alias("rates"),
        )
    )


def _fit_risk_expression(train_df: DataFrame) -> Column:
    label = F.col("failed").cast("double").alias("label")
    examples = train_df.select(array_to_vector(F.col("rates")).alias("features"), label)
    model = fit_to_convergence(
        LogisticRegression(family="binomial", regParam=0.01), examples
    )
    terms = [
        F.col("rates")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
