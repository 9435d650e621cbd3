"""Route volume and travel time reports. Trips are aggregated before joining the zone lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents, sum_dollars
from farebook.functions.trips import duration_seconds, has_plausible_duration, has_route
from farebook.operators.running import exact_quantiles
from farebook.operators.zones import zone_lookup
from farebook.schema import DESTINATION, MONTH, ORIGIN, PICKUP, ROUTE, TOTAL


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips and revenue per borough pair, with each pair's share of its origin's trips.

    Null IDs, unmatched IDs and zones without a borough are grouped under a single null borough.
    """
    origin_total = F.sum("n_trips").over(Window.partitionBy("pickup_borough"))
    return (
        _route_totals(trips)
        .join(zone_lookup(zones, ORIGIN, pickup_borough="borough"), ORIGIN, "left")
        .join(
            zone_lookup(zones, DESTINATION, dropoff_borough="borough"),
            DESTINATION,
            "left",
        )
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            to_dollars(F.sum("cents")).alias("amount"),
        )
        .withColumn("share_of_origin", F.col("n_trips") / origin_total)
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent destinations per pickup zone, breaking ties by lowest zone ID."""
    origin_window = Window.partitionBy(ORIGIN)
    metrics = {
        "place": F.row_number().over(
            origin_window.orderBy(F.desc("n_trips"), DESTINATION)
        ),
        "share_of_zone": F.col("n_trips") / F.sum("n_trips").over(origin_window),
        "amount": to_dollars("cents"),
    }
    return (
        _route_totals(trips.filter(has_route()))
        .withColumns(metrics)
        .filter(F.col("place") <= top_n)
        .join(
            zone_lookup(zones, DESTINATION, dropoff_zone="zone_name"),
            DESTINATION,
            "left",
        )
        .select(
            ORIGIN,
            "place",
            DESTINATION,
            "dropoff_zone",
            "n_trips",
            "share_of_zone",
            "amount",
        )
    )


def travel_times(trips: DataFrame, hours_per_period: int = 6) -> DataFrame:
    """Compute the median, p90 and mean trip duration per route and period of the day."""
    hour = F.hour(PICKUP)
    valid_trips = trips.filter(has_route() & has_plausible_duration())
    valid_trips = valid_trips.withColumn("from_hour", hour - hour % hours_per_period)
    quantiles = {"median_seconds": (1, 2), "p90_seconds": (9, 10)}
    group_cols = [*ROUTE, "from_hour"]
    return exact_quantiles(
        valid_trips, group_cols, duration_seconds(), quantiles, few_values=True
    ).select(
        *group_cols,
        F.col("n_values").alias("n_trips"),
        *[F.col(name).cast("double") for name in quantiles],
        F.col("mean").alias("mean_seconds"),
    )


def fleet_shares(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare yellow and green pickups and revenue per month and zone served by either fleet."""

    def select_pickups(trips: DataFrame, is_green: bool) -> DataFrame:
        return trips.select(MONTH, ORIGIN, TOTAL, F.lit(is_green).alias("is_green"))

    is_green = F.col("is_green")
    metrics = {
        "n_yellow": F.count_if(~is_green),
        "n_green": F.count_if(is_green),
        "yellow_amount": sum_dollars(TOTAL, where=~is_green),
        "green_amount": sum_dollars(TOTAL, where=is_green),
        "green_share": F.count_if(is_green) / F.count("*"),
    }
    zone_totals = (
        select_pickups(yellow, False)
        .unionByName(select_pickups(green, True))
        .groupBy(MONTH, ORIGIN)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    with_borough = zone_totals.join(
        zone_lookup(zones, ORIGIN, borough="borough"), ORIGIN, "left"
    )
    return with_borough.select(MONTH, ORIGIN, "borough", *metrics)


def _route_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE).agg(
        F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents")
    )
