"""Taxi demand reports by time and zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars_or_zero, sum_cents
from farebook.functions.numbers import all_not_null, floor_div, trunc_div
from farebook.functions.trips import in_file_month, pickup_date, valid_passenger_count
from farebook.functions.wallclock import HOUR, from_seconds, to_seconds
from farebook.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP, TOTAL


def demand_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Aggregate trips, riders and revenue for all 168 hours of the week, with Monday as weekday 1.

    Trips outside their file month are excluded. ``trips_per_date`` averages over every occurrence
    of the weekday from the first pickup date to the last, including dates with no trips.
    """
    hour_of_week = (F.weekday(pickup_date()) * 24 + F.hour(PICKUP)).alias("id")
    hourly_totals = (
        trips.filter(in_file_month())
        .groupBy(hour_of_week)
        .agg(
            F.count("*").alias("n_trips"),
            F.sum(valid_passenger_count()).alias("n_riders"),
            sum_cents(TOTAL).alias("cents"),
            F.min(pickup_date()).alias("first"),
            F.max(pickup_date()).alias("last"),
        )
    )
    global_window = Window.partitionBy()
    min_date = F.min("first").over(global_window)
    max_date = F.max("last").over(global_window)
    days_from_monday = trunc_div("id", 24).cast("int")
    first_occurrence = F.date_add(
        min_date, F.pmod(days_from_monday - F.weekday(min_date), F.lit(7))
    )
    n_dates = floor_div(F.datediff(max_date, first_occurrence), 7) + 1
    n_trips = F.coalesce("n_trips", F.lit(0))
    all_hours = trips.sparkSession.range(7 * 24, numPartitions=1)
    return all_hours.join(hourly_totals, "id", "left").select(
        (days_from_monday + 1).alias("weekday"),
        (F.col("id") % 24).cast("int").alias("pickup_hour"),
        n_trips.alias("n_trips"),
        F.coalesce("n_riders", F.lit(0)).alias("n_riders"),
        to_dollars_or_zero("cents").alias("amount"),
        F.try_divide(n_trips, n_dates).alias("trips_per_date"),
    )


def zone_events(trips: DataFrame) -> DataFrame:
    """Unpivot trips into ``locationid, second, is_pickup`` events, dropping null zones or times."""
    pickup = (F.col(ORIGIN), to_seconds(PICKUP), F.lit(True))
    dropoff = (F.col(DESTINATION), to_seconds(DROPOFF), F.lit(False))
    events = F.stack(F.lit(2), *pickup, *dropoff).alias(
        "locationid", "second", "is_pickup"
    )
    return trips.select(events).filter(all_not_null(["locationid", "second"]))


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per zone and hour, with a running total since midnight."""
    is_pickup = F.col("is_pickup")
    net = F.col("n_dropoffs") - F.col("n_pickups")
    day_window = Window.partitionBy("locationid", floor_div("hour", 24)).orderBy("hour")
    return (
        zone_events(trips)
        .groupBy("locationid", floor_div("second", HOUR).alias("hour"))
        .agg(
            F.count_if(is_pickup).alias("n_pickups"),
            F.count_if(~is_pickup).alias("n_dropoffs"),
        )
        .select(
            "locationid",
            from_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "n_pickups",
            "n_dropoffs",
            net.alias("net"),
            F.sum(net).over(day_window).alias("running_net"),
        )
    )
