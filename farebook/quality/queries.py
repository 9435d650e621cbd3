"""Entry points that run each data quality check on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farebook.quality import (
    consistency,
    duplicates,
    outliers,
    profile,
    resent,
    validation,
    vendors,
    volume,
)
from farebook.schema import DROPOFF, MONTH, PICKUP, TOTAL, VENDOR
from farebook.sources.dataset import (
    table_path,
    taxi_zones,
    trip_amendments,
    yellow_trips,
)
from farebook.sources.parquet import read_table, overwrite_table
from farebook.sources.scratch import create_scratch_dir


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips and write them partitioned by their earliest file month."""
    deduplicated = duplicates.dedupe_trips(yellow_trips(spark, data_dir))
    return overwrite_table(
        deduplicated, f"{create_scratch_dir(spark, 'dedupe')}/trips", MONTH
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips resent with shifted timestamps and pick each cluster's canonical record."""
    return resent.cluster_near_duplicates(yellow_trips(spark, data_dir))


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net refunds against matching charges and count unmatched refunds."""
    return duplicates.net_refunds(yellow_trips(spark, data_dir))


def trip_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips and return the quarantined rows with their rejection reasons."""
    root = create_scratch_dir(spark, "validation")
    source = table_path(data_dir, "yellow_trips")
    validation.validate_trips(spark, source, f"{root}/accepted", f"{root}/quarantine")
    return read_table(spark, f"{root}/quarantine").select(
        MONTH,
        VENDOR,
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        TOTAL,
        "reasons",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and value ranges per column and monthly file."""
    return profile.column_profile(yellow_trips(spark, data_dir))


def month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in distances, fares, tips and totals between consecutive monthly files."""
    return profile.month_drift(yellow_trips(spark, data_dir))


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per month and vendor."""
    return consistency.reconcile_totals(yellow_trips(spark, data_dir))


def out_of_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's trips and revenue by pickup month to identify out-of-month rows."""
    return consistency.summarize_pickup_months_by_file(yellow_trips(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between trips and the zone lookup table."""
    return consistency.check_zone_integrity(
        yellow_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a vendor reported no pickups."""
    return volume.find_reporting_gaps(yellow_trips(spark, data_dir))


def zone_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous daily pickup counts per zone against a trailing four-week baseline."""
    return volume.find_volume_anomalies(yellow_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips to audit because their fare is an outlier for the route."""
    return outliers.find_fare_outliers(yellow_trips(spark, data_dir))


def vendor_fault_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each validation rule, per month and vendor."""
    return vendors.fault_scorecard(yellow_trips(spark, data_dir))


def vendor_amendment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amendment delays per vendor to help decide when a month can be closed."""
    return vendors.amendment_delays(trip_amendments(spark, data_dir))
