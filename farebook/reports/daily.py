"""Daily revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars, to_dollars_or_zero, sum_cents
from farebook.functions.numbers import is_finite, trunc_div
from farebook.functions.trips import (
    CARD,
    CASH,
    DISPUTE,
    NO_CHARGE,
    duration_seconds,
    in_file_month,
    pickup_date,
)
from farebook.functions.wallclock import DAY, to_seconds
from farebook.schema import DROPOFF, MONTH, PICKUP, ROUTE, TOTAL, TRIP_KEY, VENDOR

PAYMENT_NAMES = {CARD: "card", CASH: "cash", NO_CHARGE: "no_charge", DISPUTE: "dispute"}


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue with month-to-date total, 7-day average and week-over-week change.

    Trips outside their file month are excluded, and missing dates are zero-filled. The windows run
    over one row per date, regardless of trip volume.
    """
    date = F.col("pickup_date")
    date_window = Window.orderBy("pickup_date")
    fill_end_date = F.coalesce(F.date_sub(F.lead(date).over(date_window), 1), date)
    has_trips = F.col("date") == date
    daily_totals = (
        trips.filter(in_file_month())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents"))
        .withColumn("until", fill_end_date)
        .withColumn(
            "date", F.explode(F.sequence(F.unix_date(date), F.unix_date("until")))
        )
        .withColumn("date", F.date_from_unix_date("date"))
        .select(
            F.col("date").alias("pickup_date"),
            F.when(has_trips, F.col("n_trips")).otherwise(0).alias("n_trips"),
            F.coalesce(F.when(has_trips, F.col("cents")), F.lit(0)).alias("cents"),
        )
    )
    month_window = Window.partitionBy(F.trunc(date, "month")).orderBy(date)
    return daily_totals.select(
        date,
        "n_trips",
        to_dollars("cents").alias("amount"),
        to_dollars(F.sum("cents").over(month_window)).alias("month_to_date"),
        to_dollars(F.avg("cents").over(date_window.rowsBetween(-6, 0))).alias("avg_7d"),
        to_dollars(F.col("cents") - F.lag("cents", 7).over(date_window)).alias(
            "week_change"
        ),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute revenue by payment type and the share of trips paid by card, per pickup date."""
    payment = F.col("payment_type")
    conditions = {name: payment == code for code, name in PAYMENT_NAMES.items()}
    conditions["other"] = payment.isNull() | ~payment.isin(*PAYMENT_NAMES)
    amounts = [
        to_dollars_or_zero(sum_cents(TOTAL, where=condition)).alias(f"{name}_amount")
        for name, condition in conditions.items()
    ]
    return (
        trips.filter(F.col(PICKUP).isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count("*").alias("n_trips"),
            *amounts,
            (F.count_if(conditions["card"]) / F.count("*")).alias("card_trip_share"),
        )
    )


def overnight_split(trips: DataFrame) -> DataFrame:
    """Attribute daily revenue by pickup, by drop-off, and prorated by duration across midnight.

    Trips longer than a day are excluded. The drop-off date's share is truncated to whole cents and
    the pickup date gets the remainder, so all three methods have the same grand total.
    """
    seconds_after_midnight = F.pmod(to_seconds(DROPOFF), F.lit(DAY))
    is_overnight = F.col(DROPOFF).cast("date") > pickup_date()
    next_day_share = F.when(
        is_overnight,
        trunc_div(cents(TOTAL) * seconds_after_midnight, duration_seconds()),
    )
    date_pair_totals = (
        trips.filter(cents(TOTAL).isNotNull() & duration_seconds().between(1, DAY))
        .groupBy(
            pickup_date().alias("starts"), F.col(DROPOFF).cast("date").alias("ends")
        )
        .agg(
            F.count_if(is_overnight).alias("n_crossing"),
            sum_cents(TOTAL).alias("cents"),
            F.sum(next_day_share.otherwise(0)).alias("later"),
        )
    )
    columns = ("trip_date", "n_overnight", "by_pickup", "by_dropoff", "prorated")
    total_cents = F.col("cents")
    next_day_cents = F.col("later")
    zero = F.lit(0).cast("bigint")
    pickup_row = (
        F.col("starts"),
        F.col("n_crossing"),
        total_cents,
        zero,
        total_cents - next_day_cents,
    )
    dropoff_row = (F.col("ends"), zero, zero, total_cents, next_day_cents)
    return (
        date_pair_totals.select(
            F.stack(F.lit(2), *pickup_row, *dropoff_row).alias(*columns)
        )
        .groupBy("trip_date")
        .agg(
            F.sum("n_overnight").alias("n_overnight"),
            *[to_dollars(F.sum(name)).alias(name) for name in columns[2:]],
        )
    )


def top_trips(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` trips by total per file month and pickup day, ranked in ``place``.

    Spark pushes the row-number filter down as a per-group limit in each scan task, so only each
    task's top rows are shuffled.
    """
    tie_breakers = [
        F.asc_nulls_last(name) for name in (PICKUP, DROPOFF, VENDOR, *ROUTE)
    ]
    rank_window = Window.partitionBy(MONTH, "day").orderBy(F.desc(TOTAL), *tie_breakers)
    return (
        trips.filter(F.col(PICKUP).isNotNull() & is_finite(TOTAL))
        .withColumn("day", F.dayofmonth(PICKUP))
        .select(
            MONTH,
            "day",
            F.row_number().over(rank_window).alias("place"),
            *TRIP_KEY,
            TOTAL,
        )
        .filter(F.col("place") <= top_n)
    )
