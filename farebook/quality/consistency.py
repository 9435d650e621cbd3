"""Consistency checks for trip totals, pickup dates and zone references."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars, sum_cents, sum_dollars
from farebook.functions.numbers import all_not_null
from farebook.functions.trips import pickup_month
from farebook.functions.wallclock import month_start
from farebook.schema import DESTINATION, MONTH, ORIGIN, TOTAL, VENDOR

# Itemized charges that should sum to the total amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per month and vendor.

    Null charges are treated as zero. Rows without a finite total are counted as unchecked.
    """
    charge_sum = reduce(
        add, [F.coalesce(cents(name), F.lit(0)) for name in CHARGE_COLUMNS]
    )
    gap = F.col("gap")
    return (
        trips.select(MONTH, VENDOR, (cents(TOTAL) - charge_sum).alias("gap"))
        .groupBy(MONTH, VENDOR)
        .agg(
            F.count_if(gap.isNull()).alias("n_unchecked"),
            F.count_if(gap == 0).alias("n_equal"),
            F.count_if(gap > 0).alias("n_over"),
            F.count_if(gap < 0).alias("n_under"),
            to_dollars(F.sum(gap)).alias("net_gap"),
            to_dollars(F.max(F.abs(gap))).alias("max_gap"),
        )
    )


def summarize_pickup_months_by_file(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue by file month and actual pickup month."""
    file_month = month_start(MONTH)
    trip_month = F.col("trip_month")
    months_late = (
        (F.year(file_month) - F.year(trip_month)) * 12
        + F.month(file_month)
        - F.month(trip_month)
    )
    file_trip_count = F.sum("n_trips").over(Window.partitionBy(MONTH))
    return (
        trips.groupBy(MONTH, pickup_month().alias("trip_month"))
        .agg(F.count("*").alias("n_trips"), sum_dollars(TOTAL).alias("amount"))
        .select(
            MONTH,
            trip_month,
            months_late.alias("months_late"),
            "n_trips",
            (F.col("n_trips") / file_trip_count).alias("share_of_file"),
            "amount",
        )
    )


def check_zone_integrity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report pickup and drop-off zone IDs that are null, not in the lookup, unused or unnamed."""
    endpoints = F.stack(
        F.lit(2), F.lit("pickup"), ORIGIN, F.lit("dropoff"), DESTINATION
    )
    zone_usage = (
        trips.select(endpoints.alias("side", "locationid"), TOTAL)
        .groupBy("side", "locationid")
        .agg(F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents"))
    )
    zone_lookup = zones.select(
        F.explode(F.lit(["pickup", "dropoff"])).alias("side"),
        "locationid",
        all_not_null(["borough", "zone_name"]).alias("is_named"),
    )
    problem = (
        F.when(F.col("locationid").isNull(), "missing")
        .when(F.col("is_named").isNull(), "unlisted")
        .when(F.col("n_trips").isNull(), "unused")
        .when(~F.col("is_named"), "unnamed")
    )
    return (
        zone_usage.join(zone_lookup, ["side", "locationid"], "full")
        .select(
            "side",
            "locationid",
            problem.alias("problem"),
            F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
            to_dollars("cents").alias("amount"),
        )
        .filter(F.col("problem").isNotNull())
    )
