"""Trip duration prediction from distance, zones and pickup time."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import is_positive
from farebook.functions.trips import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    duration_seconds,
    has_plausible_duration,
)
from farebook.models.training import (
    fit_on_aggregates,
    hour_of_day_type,
    picked_up_before,
)
from farebook.schema import DESTINATION, ORIGIN, PICKUP, ROUTE


def fit_durations(trips: DataFrame) -> PipelineModel | None:
    """Fit a linear model of log seconds per mile on distance bucket, hour and both zones.

    Traffic has a multiplicative effect on travel time, and the log scale also limits the influence
    of outliers from stuck meters.
    """
    features = _categorical_features()
    aggregates = trips.groupBy(
        *[expr.alias(name) for name, expr in features.items()]
    ).agg(
        F.avg(F.log(duration_seconds() / _clamped_miles())).alias("label"),
        F.count("*").alias("weight"),
    )
    estimator = LinearRegression(weightCol="weight", solver="l-bfgs", regParam=0.01)
    return fit_on_aggregates(aggregates, list(features), estimator)


def predict_durations(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the plausible range, or null if ``model`` is None."""
    if model is None:
        return trips.withColumn("predicted_seconds", F.lit(None).cast("double"))
    seconds = F.exp("prediction") * _clamped_miles()
    clamped = F.least(
        F.greatest(seconds, F.lit(MIN_TRIP_SECONDS)), F.lit(MAX_TRIP_SECONDS)
    )
    scored = model.transform(trips.withColumns(_categorical_features()))
    return scored.select(*trips.columns, clamped.alias("predicted_seconds"))


def backtest_durations(
    trips: DataFrame, cutoff: date, max_miles: float = 100
) -> DataFrame:
    """Train on valid trips before ``cutoff`` and predict durations for the remaining valid ones."""
    valid_trips = trips.filter(
        is_positive("trip_distance", max_miles) & has_plausible_duration()
    )
    test_trips = valid_trips.filter(~picked_up_before(cutoff)).select(
        PICKUP,
        *ROUTE,
        "trip_distance",
        duration_seconds().cast("double").alias("actual_seconds")
    )
    return predict_durations(
        fit_durations(valid_trips.filter(picked_up_before(cutoff))), test_trips
    )


def _clamped_miles() -> Column:
    """Return the trip distance, clamped to at least the minimum a meter can measure."""
    return F.greatest("trip_distance", F.lit(0.1))


def _categorical_features() -> dict[str, Column]:
    return {
        "length": F.floor(F.log2(_clamped_miles()) * 2),
        "hour": hour_of_day_type(PICKUP),
        "origin": F.col(ORIGIN),
        "destination": F.col(DESTINATION),
    }
