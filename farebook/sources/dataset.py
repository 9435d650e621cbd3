"""Readers for the published tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from farebook.sources.issues import Issues
from farebook.sources.parquet import read_table


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow fleet's meter records as originally published."""
    return _table(spark, data_dir, "yellow_trips")


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green fleet's meter records, whose column names and types differ slightly."""
    return _table(spark, data_dir, "green_trips")


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table: one row per zone, with its borough, name and service type."""
    return _table(spark, data_dir, "taxi_zones")


def trip_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vendor corrections and voids of yellow trips. Messages may be duplicated."""
    return _table(spark, data_dir, "trip_amendments")


def meter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regulator's log of which meter recorded each yellow trip."""
    return _table(spark, data_dir, "meter_trips")


def meter_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read meter inspections, one row per bench test."""
    return _table(spark, data_dir, "meter_inspections")


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the older months that were delivered as CSV, one row per line."""
    return _table(spark, data_dir, "trip_csv_lines")


def yellow_issues(spark: SparkSession, data_dir: str) -> Issues:
    """Read all issues (published versions) of the yellow fleet's monthly files."""
    return Issues(
        listing=_table(spark, data_dir, "trip_files"),
        first=yellow_trips(spark, data_dir),
        later=_table(spark, data_dir, "yellow_reissues"),
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))
