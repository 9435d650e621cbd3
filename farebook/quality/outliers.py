"""Per-route fare outlier detection using the interquartile range (IQR)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars
from farebook.functions.numbers import is_positive
from farebook.functions.trips import has_route
from farebook.operators.joins import join_summary
from farebook.operators.running import exact_quantiles
from farebook.schema import ROUTE, TRIP_KEY


def find_fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` IQRs outside their route's quartiles.

    Routes with fewer than ``min_trips`` positive fares are skipped. The input is scanned twice:
    once to compute each route's quartiles, and once to compare fares against them.
    """
    fares = trips.filter(has_route() & is_positive("fare_amount"))
    fare = cents("fare_amount")
    quartiles = exact_quantiles(fares, ROUTE, fare, {"q1": (1, 4), "q3": (3, 4)})
    eligible_routes = quartiles.filter(F.col("n_values") >= min_trips).select(
        *ROUTE, "q1", "q3"
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        join_summary(fares, eligible_routes, ROUTE)
        .filter(side.isNotNull())
        .select(
            *TRIP_KEY,
            "fare_amount",
            to_dollars(q1).alias("q1"),
            to_dollars(q3).alias("q3"),
            side.alias("side"),
        )
    )
