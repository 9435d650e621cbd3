"""Detection of vendor reporting gaps and trip volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import floor_div
from farebook.functions.trips import in_file_month
from farebook.functions.wallclock import DAY, HOUR, from_seconds, to_seconds
from farebook.operators.joins import balanced_join
from farebook.operators.running import add_running_totals
from farebook.operators.zones import daily_pickups
from farebook.schema import ORIGIN, PICKUP, VENDOR
from farebook.sources.scratch import stash, materialize_with_metrics


def find_reporting_gaps(
    trips: DataFrame, threshold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find vendor pickup gaps over ``threshold_seconds`` and count other vendors' trips in each.

    Trips outside their file month are excluded. Time buckets are too short to contain a whole gap,
    so the first pass finds gaps from one row per vendor and bucket. Other vendors' trips are the
    difference in the cumulative pickup count between a gap's boundaries. The second pass computes
    that count per second in buckets that contain a boundary, and per bucket elsewhere.
    """
    second = F.col("second")
    bucket_seconds = threshold_seconds + 1
    bucket = floor_div(second, bucket_seconds)
    pickups = (
        trips.filter(in_file_month() & F.col(VENDOR).isNotNull())
        .select(VENDOR, to_seconds(PICKUP).alias("second"))
        .withColumn("slot", bucket)
    )
    gaps = stash(
        _find_pickup_gaps(pickups).filter(
            F.col("end") - F.col("start") > threshold_seconds
        )
    )

    stacked_bounds = F.stack(F.lit(2), "start", F.lit(-1), F.col("end") - 1, F.lit(1))
    boundaries = gaps.select(
        "*", stacked_bounds.alias("second", "sign"), F.lit(0).alias("n")
    )
    boundary_buckets = boundaries.select(
        bucket.alias("slot"), F.lit(True).alias("is_cut")
    ).distinct()
    bucketed_second = F.when(F.col("is_cut"), second).otherwise(
        F.col("slot") * bucket_seconds
    )
    timeline = (
        balanced_join(pickups, boundary_buckets, ["slot"], "left")
        .groupBy(bucketed_second.alias("second"))
        .agg(F.count("*").alias("n"))
        .unionByName(boundaries, allowMissingColumns=True)
    )
    return (
        add_running_totals(timeline, [], ["second"], floor_div(second, DAY), ["n"])
        .filter(F.col("sign").isNotNull())
        .groupBy(VENDOR, "start", "end")
        .agg(F.sum(F.col("sign") * F.col("n_through")).alias("n_other_trips"))
        .select(
            VENDOR,
            from_seconds("start").alias("gap_start"),
            from_seconds("end").alias("gap_end"),
            (F.col("end") - F.col("start")).cast("double").alias("gap_seconds"),
            "n_other_trips",
        )
    )


def _find_pickup_gaps(pickups: DataFrame) -> DataFrame:
    """Pair a vendor's last pickup in each bucket (``start``) with its next pickup (``end``)."""
    next_pickup = F.lead("first").over(Window.partitionBy(VENDOR).orderBy("slot"))
    return (
        pickups.groupBy(VENDOR, "slot")
        .agg(F.min("second").alias("first"), F.max("second").alias("start"))
        .select(VENDOR, "start", next_pickup.alias("end"))
    )


def find_volume_anomalies(
    trips: DataFrame, lookback_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Find dates on which a zone's pickup count deviates from its trailing same-weekday mean.

    The score is the deviation scaled by Poisson noise. Each daily count is exploded to the later
    dates that use it as a baseline, so dates with no trips are also scored.
    """
    date = F.col("pickup_date")
    daily_counts, date_bounds = materialize_with_metrics(
        daily_pickups(trips), first=F.min(date), last=F.max(date)
    )
    min_date, max_date = (
        F.lit(date_bounds[bound]).cast("date") for bound in ("first", "last")
    )
    is_current_week = F.col("weeks_on") == 0
    score = (F.col("n_trips") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    return (
        daily_counts.withColumn(
            "weeks_on", F.explode(F.lit(list(range(lookback_weeks + 1))))
        )
        .withColumn("pickup_date", F.date_add(date, F.col("weeks_on") * 7))
        .filter(date.between(F.date_add(min_date, 7 * lookback_weeks), max_date))
        .groupBy(ORIGIN, date)
        .agg(
            F.sum(F.when(is_current_week, F.col("n_trips")).otherwise(0)).alias(
                "n_trips"
            ),
            (
                F.sum(F.when(~is_current_week, F.col("n_trips")).otherwise(0))
                / lookback_weeks
            ).alias("expected"),
        )
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
    )
