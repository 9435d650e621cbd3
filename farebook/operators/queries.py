"""Queries that apply each cleaning and aggregation step to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farebook.operators import clean, totals
from farebook.operators.shape import summarize_stage_shapes
from farebook.operators.utc import add_utc_times
from farebook.operators.views import vendor_then_day_totals
from farebook.schema import DROPOFF, PICKUP, VENDOR
from farebook.sources.dataset import yellow_trips


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips using the schema stored in their files."""
    return yellow_trips(spark, data_dir)


def _cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_trips(yellow_trips(spark, data_dir))


def project_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 11 raw columns required to build the trip table."""
    return clean.project(yellow_trips(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 required columns, renamed to match the trip table."""
    return clean.rename(project_trip_columns(spark, data_dir))


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger counts and payment codes cast to 32-bit integers."""
    return clean.cast_integers(
        clean.project(yellow_trips(spark, data_dir), clean.INTEGER_COLUMNS)
    )


def derive_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off timestamps with their days of month."""
    timestamps = rename_columns(spark, data_dir).select(*clean.DAY_COLUMNS.values())
    return clean.add_day_of_month(timestamps)


def filter_day_range(
    spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 20
) -> DataFrame:
    """Return cleaned trips whose pickup day of month is between ``lo`` and ``hi`` inclusive."""
    return clean.filter_days(_cleaned_trips(spark, data_dir), lo, hi)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns at each stage from raw trips to daily totals."""
    raw = yellow_trips(spark, data_dir)
    trips = clean.clean_trips(raw)
    return summarize_stage_shapes(
        {
            "raw": raw,
            "projected": clean.project(raw),
            "transformed": trips,
            "computed": totals.amount_by_day(trips),
        }
    )


def amount_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount charged per vendor."""
    return totals.amount_by_vendor(_cleaned_trips(spark, data_dir))


def amount_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount charged per vendor and day of month."""
    return totals.amount_by_vendor_day(_cleaned_trips(spark, data_dir))


def amount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount charged per day of month."""
    return totals.amount_by_day(_cleaned_trips(spark, data_dir))


def sql_cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount per day of month, using chained CTEs that aggregate by vendor first."""
    trips = _cleaned_trips(spark, data_dir)
    return vendor_then_day_totals(trips).select("day", "sum_amount_by_day")


def sql_over_view(
    spark: SparkSession, data_dir: str, lo: int = 5, hi: int = 25
) -> DataFrame:
    """Return total and top-vendor fares per drop-off day, using SQL with named parameters."""
    trips = _cleaned_trips(spark, data_dir)
    return vendor_then_day_totals(trips, "dropoff_day", "fare_amount", lo, hi)


def utc_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip times in UTC, with durations that are correct across DST transitions."""
    return add_utc_times(yellow_trips(spark, data_dir).select(VENDOR, PICKUP, DROPOFF))
