"""Daily pickup forecasts per zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.zones import daily_pickups
from farebook.schema import ORIGIN
from farebook.sources.scratch import stash

# Lookback windows for a zone's baseline demand and its recent demand.
_BASELINE_WEEKS = 16
_RECENT_WEEKS = 5

# A finer estimate is ignored unless it differs from the coarser one by this many standard errors.
_NOISE_STD_ERRORS = 2


def forecast_pickups(history: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return ``forecast_trips`` for each zone in ``history`` for ``days`` days from ``start``.

    ``history`` has ``n_trips`` per zone and ``pickup_date``; missing dates count as zero. Three
    estimates are combined, from coarse to fine: the zone's level times citywide weekly seasonality,
    the zone's trimmed mean for that weekday, and its recent median for that weekday. Each adjusts
    the previous one only to the extent that their difference exceeds sampling noise. Low-volume
    zones therefore follow citywide seasonality, real local patterns such as a stadium's Saturday
    peak are preserved, and one-off spikes are ignored.
    """
    days_back = F.datediff(F.lit(start), "pickup_date")
    n_days = min(
        max(history.agg(F.max(days_back)).first()[0] or 0, 7), 7 * _BASELINE_WEEKS
    )
    entry = F.when(days_back <= n_days, F.struct(days_back, "n_trips"))
    # Weekdays are encoded as day offsets from the weekday of the start date.
    weekday_lags = F.sequence(7 - F.col("weekday"), F.lit(n_days), F.lit(7))
    counts = F.transform(
        weekday_lags, lambda lag: F.coalesce(F.col("by_day")[lag], F.lit(0))
    )
    zone_window = Window.partitionBy(ORIGIN)
    weekday_window = Window.partitionBy("weekday")
    lift = F.try_divide("usual", "typical")
    seasonality = F.percentile(lift, 0.5, F.ceil("typical")).over(weekday_window)
    level = F.median(F.try_divide("usual", "pattern")).over(zone_window)
    weekly = (
        history.groupBy(ORIGIN)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_day"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .select(ORIGIN, "weekday", counts.alias("counts"))
        .withColumn("usual", _trimmed_mean(F.col("counts"), 1))
        .withColumn(
            "recent", _trimmed_mean(F.slice("counts", 1, _RECENT_WEEKS), _RECENT_WEEKS)
        )
        .withColumn("typical", F.median("usual").over(zone_window))
        .withColumn("pattern", F.coalesce(seasonality, F.lit(1.0)))
        .withColumn("estimate", F.coalesce(level * F.col("pattern"), "usual"))
        .withColumn("estimate", _shrinkage_estimate("estimate", "usual", n_days / 7))
        # A median is about as precise as a mean with two thirds of the sample size.
        .withColumn(
            "estimate", _shrinkage_estimate("estimate", "recent", _RECENT_WEEKS * 2 / 3)
        )
    )
    days_ahead = F.filter(
        F.lit(list(range(days))), lambda day: day % 7 == F.col("weekday")
    )
    return weekly.withColumn("ahead", F.explode(days_ahead)).select(
        ORIGIN,
        F.date_add(F.lit(start), "ahead").alias("forecast_date"),
        F.col("estimate").alias("forecast_trips"),
    )


def backtest_forecast(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast from the pickups before ``start``, and join the actuals and a naive forecast.

    The naive forecast repeats the last week before ``start``.
    """
    daily = stash(daily_pickups(trips))
    day = F.col("pickup_date")
    weeks_ahead = F.floor(F.datediff("forecast_date", F.lit(start)) / 7).cast("int") + 1
    return (
        forecast_pickups(daily.filter(day < start), start, days)
        .withColumn("naive_date", F.date_sub("forecast_date", weeks_ahead * 7))
        .join(
            daily.toDF(ORIGIN, "forecast_date", "actual"),
            [ORIGIN, "forecast_date"],
            "left",
        )
        .join(daily.toDF(ORIGIN, "naive_date", "naive"), [ORIGIN, "naive_date"], "left")
        .select(
            ORIGIN,
            "forecast_date",
            F.coalesce("actual", F.lit(0)).alias("actual_trips"),
            F.coalesce("naive", F.lit(0)).alias("naive_trips"),
            "forecast_trips",
        )
    )


def _trimmed_mean(values: Column, n_trimmed: int) -> Column:
    """Return the mean without ``n_trimmed`` values per tail, or the median if there are too few."""
    n_per_tail = F.least(F.lit(n_trimmed), F.floor((F.size(values) - 1) / 2)).cast(
        "int"
    )
    trimmed = F.slice(
        F.sort_array(values), n_per_tail + 1, F.size(values) - 2 * n_per_tail
    )
    return F.aggregate(trimmed, F.lit(0.0), lambda acc, x: acc + x) / F.size(trimmed)


def _shrinkage_estimate(coarse: str, fine: str, n_days: float) -> Column:
    """Shrink ``fine``, a mean of ``n_days`` counts, toward ``coarse`` based on sampling noise."""
    diff = F.col(fine) - F.col(coarse)
    threshold = _NOISE_STD_ERRORS**2 * F.greatest(coarse, fine) / n_days
    return F.col(coarse) + F.when(
        diff * diff > threshold, diff - threshold / diff
    ).otherwise(0)
