"""Zone lookups and trip counts per zone or route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.trips import has_route, in_file_month, pickup_date
from farebook.operators.joins import balanced_join
from farebook.schema import ORIGIN, ROUTE


def zone_lookup(zones: DataFrame, zone_id: str, **attributes: str) -> DataFrame:
    """Build a lookup keyed by ``zone_id``, with attributes given as ``new_name="source_column"``.

    Aggregates per zone or route have no hot keys, so they can be joined to it directly.
    """
    attribute_cols = [F.col(source).alias(name) for name, source in attributes.items()]
    return zones.select(F.col("locationid").alias(zone_id), *attribute_cols)


def with_zone(
    trips: DataFrame, zones: DataFrame, zone_id: str, **attributes: str
) -> DataFrame:
    """Enrich trips with zone attributes (see :func:`zone_lookup`) using a skew-resistant join.

    Attributes are null for a null or unknown zone id. No rows are dropped or duplicated.
    """
    enriched = balanced_join(
        trips, zone_lookup(zones, zone_id, **attributes), [zone_id], "left"
    )
    return enriched.select(*trips.columns, *attributes)


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone and ``pickup_date``, excluding any outside their file's month."""
    return (
        trips.filter(in_file_month() & F.col(ORIGIN).isNotNull())
        .groupBy(ORIGIN, pickup_date().alias("pickup_date"))
        .agg(F.count("*").alias("n_trips"))
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per origin-destination zone pair."""
    return trips.filter(has_route()).groupBy(*ROUTE).agg(F.count("*").alias("n_trips"))
