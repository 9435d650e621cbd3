"""Validate raw trips and quarantine invalid rows with their rejection reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.numbers import all_not_null, finite_or_null
from farebook.functions.trips import (
    MAX_TRIP_SECONDS,
    MAX_TRIP_MILES,
    MAX_PASSENGERS,
    duration_seconds,
    in_file_month,
)
from farebook.operators.shape import report
from farebook.schema import DROPOFF, PICKUP, TOTAL, VENDOR
from farebook.sources.parquet import Shape, read_table, write_table
from farebook.sources.paths import require_disjoint_paths


def validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null result is not a failure."""
    passengers = F.col("passenger_count")
    distance = F.col("trip_distance")
    return {
        "vendor": F.col(VENDOR).isNull(),
        "time": ~all_not_null([PICKUP, DROPOFF]),
        "duration": ~duration_seconds().between(1, MAX_TRIP_SECONDS),
        "month": ~in_file_month(),
        "passengers": ~passengers.between(0, MAX_PASSENGERS)
        | (passengers != F.rint(passengers)),
        "distance": distance.isNull() | ~distance.between(0, MAX_TRIP_MILES),
        "amount": finite_or_null(TOTAL).isNull(),
    }


def with_rejection_reasons(trips: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed rules, empty for valid rows."""
    reasons = [
        F.when(condition, name) for name, condition in validation_rules().items()
    ]
    return trips.withColumn("reasons", F.concat_ws(",", *reasons))


def validate_trips(
    spark: SparkSession, source_path: str, accepted_path: str, quarantine_path: str
) -> dict[str, Shape]:
    """Apply :func:`split_trips` to the raw trips at ``source_path``."""
    require_disjoint_paths(spark, source_path, accepted_path, quarantine_path)
    return split_trips(read_table(spark, source_path), accepted_path, quarantine_path)


def split_trips(
    trips: DataFrame, accepted_path: str, quarantine_path: str
) -> dict[str, Shape]:
    """Split trips into accepted and quarantine tables, overwriting both, and verify row counts."""
    validated = with_rejection_reasons(trips)
    is_valid = F.col("reasons") == ""
    write_stats = report(
        accepted=write_table(validated.filter(is_valid).drop("reasons"), accepted_path),
        quarantined=write_table(validated.filter(~is_valid), quarantine_path),
    )
    n_read = trips.count()
    n_written = sum(shape.n_rows for shape in write_stats.values())
    if n_written != n_read:
        raise RuntimeError(f"validation read {n_read} trips, but wrote {n_written}")
    return write_stats
