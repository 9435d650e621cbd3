"""Alternative layouts for raw trips: partitioned by pickup date, and as a warehouse fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents
from farebook.functions.trips import duration_seconds, pickup_date
from farebook.operators.zones import with_zone
from farebook.schema import DESTINATION, MONTH, ORIGIN, TOTAL, TRIP_KEY
from farebook.sources.parquet import read_table, overwrite_table
from farebook.sources.paths import require_disjoint_paths
from farebook.sources.warehouse import WarehouseTable


def store_by_pickup_date(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite raw trips partitioned by pickup date, including null, and return the new table.

    The rebalance hint avoids small files while still splitting skewed dates across tasks.
    """
    require_disjoint_paths(spark, source, target)
    trips_with_date = read_table(spark, source).withColumn("pickup_date", pickup_date())
    return overwrite_table(
        trips_with_date.hint("rebalance", "pickup_date"), target, "pickup_date"
    )


def describe_dates(trips_with_date: DataFrame) -> DataFrame:
    """Summarise the trip count, dollar amount and source file months for each pickup date."""
    return (
        trips_with_date.groupBy("pickup_date", MONTH)
        .agg(F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents"))
        .groupBy("pickup_date")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.count("*").alias("n_file_months"),
            F.max(MONTH).alias("last_file_month"),
            to_dollars(F.sum("cents")).alias("amount"),
        )
    )


def trip_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip with its pickup date, duration, zone names and airport flag."""
    for prefix, zone_id_column in (("pickup", ORIGIN), ("dropoff", DESTINATION)):
        zone_columns = {
            "borough": "borough",
            "zone": "zone_name",
            "service": "service_zone",
        }
        attributes = {
            f"{prefix}_{name}": source for name, source in zone_columns.items()
        }
        trips = with_zone(trips, zones, zone_id_column, **attributes)
    is_airport = F.lit("Airport").isin(
        F.col("pickup_service"), F.col("dropoff_service")
    )
    return trips.select(
        *TRIP_KEY,
        pickup_date().alias("pickup_date"),
        duration_seconds().cast("double").alias("duration_seconds"),
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        F.coalesce(is_airport, F.lit(False)).alias("is_airport"),
        TOTAL,
        MONTH,
    )


def load_trip_facts(trips: DataFrame, zones: DataFrame, table: WarehouseTable) -> int:
    """Overwrite ``table`` with the trip facts, provided the staged row count matches ``trips``."""
    n_trips = trips.count()

    def validate_row_count(staged: DataFrame) -> None:
        if (n_rows := staged.count()) != n_trips:
            raise RuntimeError(
                f"{table.name} would hold {n_rows} rows for {n_trips} trips"
            )

    table.replace(trip_facts(trips, zones), validate_row_count)
    return n_trips
