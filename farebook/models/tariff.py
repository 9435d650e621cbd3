"""Tariff estimation from metered fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import is_positive
from farebook.functions.trips import duration_seconds, has_plausible_duration
from farebook.functions.wallclock import MINUTE
from farebook.schema import MONTH

METERED_RATE_CODE = 1

# Within this tolerance of perfect correlation, miles and minutes are collinear in double precision.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    trips: DataFrame, max_miles: float = 100, max_fare: float = 500, min_trips: int = 30
) -> DataFrame:
    """Fit each month's base fare, per-mile rate and per-minute rate by least squares, with RMSE.

    A single aggregation computes the means and covariances for the closed-form solution. The fit is
    null for a month with fewer than ``min_trips`` trips or without a unique solution.
    """
    metered = trips.filter(
        (F.col("ratecodeid") == METERED_RATE_CODE)
        & is_positive("trip_distance", max_miles)
        & is_positive("fare_amount", max_fare)
        & has_plausible_duration()
    )
    x = F.col("trip_distance")
    z = duration_seconds() / MINUTE
    y = F.col("fare_amount")
    pairs = {
        "xx": (x, x),
        "xz": (x, z),
        "zz": (z, z),
        "xy": (x, y),
        "zy": (z, y),
        "yy": (y, y),
    }
    moments = metered.groupBy(MONTH).agg(
        F.count("*").alias("n_trips"),
        ((F.min(x) < F.max(x)) & (F.min(z) < F.max(z))).alias("both_vary"),
        F.avg(x).alias("miles"),
        F.avg(z).alias("minutes"),
        F.avg(y).alias("fare"),
        *[F.covar_pop(*pair).alias(name) for name, pair in pairs.items()],
    )

    xx, xz, zz, xy, zy, yy = map(F.col, pairs)
    raw_determinant = xx * zz - xz * xz
    is_full_rank = F.col("both_vary") & (
        raw_determinant > _COLLINEARITY_TOLERANCE * xx * zz
    )
    determinant = F.when(
        (F.col("n_trips") >= min_trips) & is_full_rank, raw_determinant
    )
    per_mile = (xy * zz - zy * xz) / determinant
    per_minute = (zy * xx - xy * xz) / determinant
    base_fare = (
        F.col("fare") - per_mile * F.col("miles") - per_minute * F.col("minutes")
    )
    mse = yy - per_mile * xy - per_minute * zy
    return moments.select(
        MONTH,
        "n_trips",
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(mse < 0, 0.0).otherwise(F.sqrt(mse)).alias("rmse"),
    )
