"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farebook.reports import (
    cabs,
    daily,
    demand,
    estimates,
    fares,
    revenue,
    routes,
    sampling,
    timeline,
)
from farebook.schema import MONTH, TOTAL, TRIP_KEY, VENDOR
from farebook.sources.dataset import green_trips, meter_trips, taxi_zones, yellow_trips
from farebook.sources.parquet import overwrite_table
from farebook.sources.scratch import create_scratch_dir


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and tips by month, vendor and payment type, with all subtotals."""
    return revenue.revenue_cube(yellow_trips(spark, data_dir))


def vendor_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per vendor, with market share, rank and growth."""
    return revenue.vendor_shares(yellow_trips(spark, data_dir))


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break revenue down into fares, tax, tips, tolls and other, reporting refunds separately."""
    return revenue.charge_breakdown(yellow_trips(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per percentile bucket of trips, ranked by ascending total amount."""
    return revenue.revenue_concentration(yellow_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar date, with running and weekly comparisons."""
    return daily.revenue_trend(yellow_trips(spark, data_dir))


def payment_mix_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue pivoted by payment type."""
    return daily.payment_mix(yellow_trips(spark, data_dir))


def overnight_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue under three attribution methods for trips that cross midnight."""
    return daily.overnight_split(yellow_trips(spark, data_dir))


def top_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trips by amount that contribute to each daily total."""
    return daily.top_trips(yellow_trips(spark, data_dir))


def tip_rates_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip frequency and tip rates for card trips by hour of day."""
    return fares.tip_rates(yellow_trips(spark, data_dir))


def distance_band_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare per mile, fare per hour and speed by distance band and party size."""
    return fares.distance_band_economics(yellow_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by pickup and drop-off borough."""
    return routes.borough_flows(
        yellow_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def top_routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return routes.top_routes(yellow_trips(spark, data_dir), taxi_zones(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median, p90 and mean travel time per route and six-hour period of the day."""
    return routes.travel_times(yellow_trips(spark, data_dir))


def fleet_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow and green fleet pickups and revenue per zone and month."""
    yellow = yellow_trips(spark, data_dir)
    green = green_trips(spark, data_dir)
    return routes.fleet_shares(yellow, green, taxi_zones(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, passengers and revenue for each hour of a typical week."""
    return demand.demand_by_hour_of_week(yellow_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs per zone and hour."""
    return demand.net_flow(yellow_trips(spark, data_dir))


def concurrent_trips_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per date, which is the minimum number of cabs required."""
    return timeline.peak_concurrency(yellow_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait from a drop-off to the next pickup in each zone."""
    return timeline.next_pickup_wait(yellow_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips from each zone that could have shared a cab."""
    return timeline.shareable_trips(yellow_trips(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the total amount per month and vendor."""
    return estimates.amount_quantiles(yellow_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct trip and route counts from stored sketches."""
    sketches = estimates.build_monthly_sketches(yellow_trips(spark, data_dir))
    stored = overwrite_table(
        sketches, f"{create_scratch_dir(spark, 'sketches')}/months", MONTH
    )
    return estimates.distinct_to_date(stored)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes that each account for at least 0.2% of trips."""
    return estimates.heavy_hitter_routes(yellow_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted 1% audit sample of trips, stratified by month and vendor."""
    trips = yellow_trips(spark, data_dir).select(
        MONTH, *TRIP_KEY, "payment_type", TOTAL
    )
    return sampling.stratified_sample(trips, [MONTH, VENDOR], seed=seed)


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab's shifts, with occupied time, idle time and revenue."""
    return cabs.shifts(meter_trips(spark, data_dir), yellow_trips(spark, data_dir))


def cab_empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that cabs drive without a passenger and the time spent on them."""
    return cabs.empty_moves(meter_trips(spark, data_dir))
