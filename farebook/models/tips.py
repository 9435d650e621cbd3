"""Tip classification for card trips and tip estimation for cash trips."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents
from farebook.functions.trips import CARD, CASH, has_usable_tip
from farebook.models.training import fit_on_aggregates, picked_up_before
from farebook.operators.zones import with_zone
from farebook.schema import DESTINATION, ORIGIN, PICKUP, TRIP_KEY, VENDOR

_CATEGORICAL_FEATURES = (
    VENDOR,
    "ratecodeid",
    "hour",
    "fare_size",
    "pickup_borough",
    "pickup_service",
    "dropoff_service",
)

FARE_BAND_WIDTH = 10
TOP_FARE_BAND = 100

# Trip count at which a group's tip rate gets the same weight as its parent group's rate.
_SMOOTHING_TRIPS = 30


def fit_tip_model(trips: DataFrame, zones: DataFrame) -> PipelineModel | None:
    """Fit a logistic model of whether a card trip is tipped by vendor, hour, fare and zone type."""
    label = (F.col("tip_amount") > 0).cast("double").alias("label")
    weight = F.count("*").alias("weight")
    aggregates = (
        _with_categorical_features(trips, zones)
        .groupBy(*_CATEGORICAL_FEATURES, label)
        .agg(weight)
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.001
    )
    return fit_on_aggregates(aggregates, _CATEGORICAL_FEATURES, estimator)


def predict_tip_probability(
    model: PipelineModel | None, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``tip_probability``, which is null if ``model`` is None."""
    if model is None:
        return trips.withColumn("tip_probability", F.lit(None).cast("double"))
    scored = model.transform(_with_categorical_features(trips, zones))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def backtest_tip_model(trips: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Train on card trips before ``cutoff`` and return predictions and actuals for the rest."""
    card_trips = trips.filter((F.col("payment_type") == CARD) & has_usable_tip())
    model = fit_tip_model(card_trips.filter(picked_up_before(cutoff)), zones)
    return predict_tip_probability(
        model, card_trips.filter(~picked_up_before(cutoff)), zones
    ).select(
        *TRIP_KEY,
        "fare_amount",
        (F.col("tip_amount") > 0).alias("tipped"),
        "tip_probability"
    )


def estimate_cash_tips(
    trips: DataFrame, cutoff: date, max_fare: float = 500
) -> DataFrame:
    """Return recorded and estimated tips per fare band for cash, card train and card test trips.

    A trip's estimate is its fare times the tip rate of card trips before ``cutoff`` in the same
    band and hour. Rates of small groups are smoothed toward the band and overall rates. The
    estimate is linear in the fare, so one aggregation covers both training and prediction. The
    later card trips serve as a holdout set.
    """
    payment_type = F.col("payment_type")
    segment = (
        F.when(payment_type == CASH, "cash")
        .when(picked_up_before(cutoff), "card_train")
        .otherwise("card_test")
    )
    band = F.floor(F.col("fare_amount") / FARE_BAND_WIDTH).cast("int") * FARE_BAND_WIDTH
    # At most 3 segments x 11 bands x 24 hours, so the windows below process very few rows.
    aggregates = (
        trips.filter(payment_type.isin(CARD, CASH) & has_usable_tip(max_fare))
        .groupBy(
            segment.alias("segment"),
            F.least(band, F.lit(TOP_FARE_BAND)).alias("fare_band"),
            F.hour(PICKUP).alias("hour"),
        )
        .agg(
            F.count("*").alias("n_trips"),
            sum_cents("fare_amount").alias("fares"),
            sum_cents("tip_amount").alias("tips"),
        )
    )
    rate = F.coalesce(
        F.try_divide(_training_sum("tips"), _training_sum("fares")), F.lit(0.0)
    )
    for group_cols in (["fare_band"], ["fare_band", "hour"]):
        n_trips = _training_sum("n_trips", *group_cols)
        group_rate = F.try_divide(
            _training_sum("tips", *group_cols), _training_sum("fares", *group_cols)
        )
        weight = n_trips / (n_trips + _SMOOTHING_TRIPS)
        rate = F.coalesce(weight * group_rate + (1 - weight) * rate, rate)
    return (
        aggregates.withColumn("estimate", rate * F.col("fares"))
        .groupBy("segment", "fare_band")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            to_dollars(F.sum("tips")).alias("recorded_tips"),
            to_dollars(F.sum("estimate")).alias("estimated_tips"),
        )
    )


def _training_sum(column: str, *group_cols: str) -> Column:
    training_value = F.when(F.col("segment") == "card_train", F.col(column))
    return F.sum(training_value).over(Window.partitionBy(*group_cols))


def _with_categorical_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    trips = with_zone(
        trips, zones, ORIGIN, pickup_borough="borough", pickup_service="service_zone"
    )
    trips = with_zone(trips, zones, DESTINATION, dropoff_service="service_zone")
    return trips.withColumns(
        {"hour": F.hour(PICKUP), "fare_size": F.floor(F.log2("fare_amount"))}
    )
