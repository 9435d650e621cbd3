"""UTC timestamps and elapsed durations for trips recorded in local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.wallclock import (
    earliest_utc,
    from_seconds,
    latest_utc,
    to_seconds,
)
from farebook.schema import DROPOFF, PICKUP

CITY_TIME_ZONE = "America/New_York"


def add_utc_times(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Append ``pickup_utc``, ``dropoff_utc`` and the ``elapsed_seconds`` between them.

    An ambiguous local time at the end of DST resolves to the earlier instant, except for a
    drop-off that would then precede its pickup, which means the trip spanned the transition.
    """
    start, end = F.col("_start"), F.col("_end")
    resolved_end = F.when(
        end < start, latest_utc(to_seconds(DROPOFF), time_zone)
    ).otherwise(end)
    return (
        trips.withColumn("_start", earliest_utc(to_seconds(PICKUP), time_zone))
        .withColumn("_end", earliest_utc(to_seconds(DROPOFF), time_zone))
        .withColumn("_end", resolved_end)
        .select(
            *trips.columns,
            from_seconds(start).alias("pickup_utc"),
            from_seconds(end).alias("dropoff_utc"),
            (end - start).cast("double").alias("elapsed_seconds"),
        )
    )
