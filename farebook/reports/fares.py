"""Fare and tip metrics by trip distance and time of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import sum_cents, sum_dollars
from farebook.functions.numbers import is_positive, magnitude_bucket, trunc_div
from farebook.functions.trips import (
    CARD,
    MAX_TRIP_MILES,
    duration_seconds,
    has_plausible_duration,
    has_usable_tip,
    valid_passenger_count,
)
from farebook.functions.wallclock import HOUR
from farebook.operators.running import add_running_totals, value_at
from farebook.schema import PICKUP

# Lower bound of each distance band, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def tip_rates(trips: DataFrame) -> DataFrame:
    """Compute tip rates for card trips by pickup hour, including the exact median and p90.

    Spark's ``percentile`` would hold all distinct rates of an hour in one task's memory. Counting
    by rate and ranking the counts in blocks gives the same interpolated result at any scale.
    """
    rate = F.col("tip_amount") / F.col("fare_amount")
    rate_counts = (
        trips.filter((F.col("payment_type") == CARD) & has_usable_tip())
        .groupBy(F.hour(PICKUP).alias("pickup_hour"), rate.alias("rate"))
        .agg(
            F.count("*").alias("n"),
            sum_cents("tip_amount").alias("tips"),
            sum_cents("fare_amount").alias("fares"),
        )
    )
    ranked = add_running_totals(
        rate_counts,
        ["pickup_hour"],
        ["rate"],
        magnitude_bucket("rate"),
        ["n", "tips", "fares"],
    )

    def percentile(percent: int) -> Column:
        scaled_index = (F.col("n_total") - 1) * percent
        position = trunc_div(scaled_index, 100) + 1
        lower = value_at("rate", position)
        upper = F.coalesce(value_at("rate", position + 1), lower)
        return lower + (upper - lower) * F.max(scaled_index % 100) / 100

    # Both running totals are non-decreasing, so their max is the sum. Using them makes both
    # consumers of the counts require the same columns, so Spark scans the trips only once.
    pooled_rate = F.try_divide(F.max("tips_through"), F.max("fares_through"))
    n_tipped = F.sum(F.when(F.col("rate") > 0, F.col("n")).otherwise(0))
    return ranked.groupBy("pickup_hour").agg(
        F.sum("n").alias("n_trips"),
        (n_tipped / F.sum("n")).alias("tipped_share"),
        pooled_rate.alias("pooled_rate"),
        percentile(50).alias("median_rate"),
        percentile(90).alias("p90_rate"),
    )


def distance_band_economics(trips: DataFrame) -> DataFrame:
    """Compute fare per mile, fare per hour and speed (ratios of sums) by distance and party size."""
    distance = F.col("trip_distance")
    band = F.greatest(*[F.when(distance >= miles, miles) for miles in DISTANCE_BANDS])
    party = (
        F.when(valid_passenger_count() == 1, "solo")
        .when(valid_passenger_count() > 1, "group")
        .otherwise("unknown")
    )
    fares = sum_dollars("fare_amount")
    miles = F.sum(distance)
    hours = F.sum(duration_seconds()) / HOUR
    is_valid = is_positive(distance, MAX_TRIP_MILES) & is_positive("fare_amount")
    return (
        trips.filter(is_valid & has_plausible_duration())
        .groupBy(band.alias("band_from"), party.alias("party"))
        .agg(
            F.count("*").alias("n_trips"),
            (fares / F.count("*")).alias("avg_fare"),
            (fares / miles).alias("fare_per_mile"),
            (fares / hours).alias("fare_per_hour"),
            (miles / hours).alias("mph"),
        )
    )
