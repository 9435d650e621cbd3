"""Entry points that run each batch job on a data directory, writing to a new scratch directory.

The functions return the job's output, read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from farebook.operators.clean import clean_trips
from farebook.operators.totals import amount_by_day, daily_totals
from farebook.plans import (
    amendments,
    backfill,
    csv_import,
    layout,
    nightly,
    reissues,
    restart,
)
from farebook.plans.curation import curate_trips
from farebook.plans.monthly import run_months
from farebook.plans.publishing import publish_issues
from farebook.plans.stages import run_compute, run_ingest, run_load, run_transform
from farebook.schema import (
    CLEAN_TRIP_SCHEMA,
    DAILY_TOTAL_SCHEMA,
    FLEET_TIMES,
    MONTH,
    TRIP_KEY,
    to_ddl,
)
from farebook.sources import dataset
from farebook.sources.lake import Lake
from farebook.sources.months import get_distinct_months, replace_months
from farebook.sources.parquet import (
    empty_table,
    read_or_empty,
    read_table,
    overwrite_table,
    write_table,
)
from farebook.sources.scratch import create_scratch_dir, unique_name
from farebook.sources.warehouse import CatalogTable

_MONTH_SCHEMA = {MONTH: "string"}


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(create_scratch_dir(spark, "lake"))


def _new_table(
    spark: SparkSession, lake: Lake, name: str = "daily_totals"
) -> CatalogTable:
    return CatalogTable(spark, unique_name(name), f"{lake.root}/warehouse/{name}")


def _yellow_source(data_dir: str) -> str:
    return dataset.table_path(data_dir, "yellow_trips")


def ingest_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered months of the yellow fleet into the raw zone, unchanged."""
    lake = _new_lake(spark)
    trips = dataset.yellow_trips(spark, data_dir)
    run_ingest(spark, _yellow_source(data_dir), lake.root, get_distinct_months(trips))
    return read_or_empty(spark, lake.raw, trips.schema)


def ingest_raw_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the green fleet's files one month at a time, preserving earlier partitions."""
    lake = _new_lake(spark)
    trips = dataset.green_trips(spark, data_dir)
    for month in get_distinct_months(trips):
        run_ingest(spark, dataset.table_path(data_dir, "green_trips"), lake.root, month)
    return read_or_empty(spark, lake.raw, trips.schema)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first issues' daily totals, then overwrite them with the latest issues' totals."""
    export_path = _new_lake(spark).compute
    issues = dataset.yellow_issues(spark, data_dir)
    write_table(daily_totals(issues.first), export_path)
    return overwrite_table(daily_totals(issues.current_trips()), export_path)


def period_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips partitioned by month, then reprocess only the reissued months."""
    target = _new_lake(spark).transform
    issues = dataset.yellow_issues(spark, data_dir)
    write_table(clean_trips(issues.first, [MONTH]), target, MONTH)
    latest = issues.latest_reissues()
    replace_months(clean_trips(issues.trips_of(latest), [MONTH]), target, latest.keys())
    return read_or_empty(spark, target, to_ddl(CLEAN_TRIP_SCHEMA | _MONTH_SCHEMA))


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips and write the 13-column table to the transform zone."""
    lake = _new_lake(spark)
    run_transform(spark, _yellow_source(data_dir), lake.transform)
    return read_or_empty(spark, lake.transform, to_ddl(CLEAN_TRIP_SCHEMA))


def compute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips, then aggregate them by day of month into the compute zone."""
    lake = _new_lake(spark)
    run_transform(spark, _yellow_source(data_dir), lake.transform)
    run_compute(spark, lake.transform, lake.compute)
    return read_table(spark, lake.compute)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the totals per day of month from Parquet into a new warehouse table."""
    lake = _new_lake(spark)
    table = _new_table(spark, lake)
    write_table(
        amount_by_day(clean_trips(dataset.yellow_trips(spark, data_dir))), lake.compute
    )
    run_load(spark, lake.compute, table)
    return table.read()


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every month's totals to a warehouse table, then append the last month again."""
    lake = _new_lake(spark)
    trips = dataset.yellow_trips(spark, data_dir)
    table = _new_table(spark, lake)
    totals = daily_totals(trips)
    months = get_distinct_months(trips)
    if not months:
        return empty_table(spark, totals.schema)
    replace_months(totals, lake.compute, months)
    run_load(spark, lake.compute, table, months)
    run_load(spark, lake.compute, table, months[-1])
    return table.read().select(*DAILY_TOTAL_SCHEMA)


def monthly_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for all months, then rerun the last month as a daily schedule would."""
    lake = _new_lake(spark)
    months = get_distinct_months(dataset.yellow_trips(spark, data_dir))
    table = _new_table(spark, lake)
    run_months(spark, _yellow_source(data_dir), lake.root, months, table)
    run_months(spark, _yellow_source(data_dir), lake.root, months[-1:], table)
    return table.read().select(*DAILY_TOTAL_SCHEMA)


def monthly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after the transform stage, resume it, rerun it and return the journal."""
    lake = _new_lake(spark)
    months = get_distinct_months(dataset.yellow_trips(spark, data_dir))
    source = _yellow_source(data_dir)
    table = _new_table(spark, lake)
    journal_path = f"{lake.root}/journal"
    for last_stage in ("transform", "load", "load"):
        restart.resume_months(
            spark,
            source,
            lake.root,
            months,
            table,
            journal_path,
            last_stage,
            retry_pause=1,
        )
    return restart.read_journal(spark, journal_path)


def scheduled_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load for every run date with a new issue and return the load log."""
    lake = _new_lake(spark)
    issues = dataset.yellow_issues(spark, data_dir)
    table = _new_table(spark, lake)
    load_log_path = f"{lake.root}/load_log"
    for run_date in nightly.get_run_dates_with_new_issues(issues.listing):
        nightly.run_nightly(run_date, issues, table, load_log_path)
    return nightly.read_load_log(spark, load_log_path)


def month_overwrite_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first issues to the raw zone, then overwrite the reissued and withdrawn months."""
    lake = _new_lake(spark)
    issues = dataset.yellow_issues(spark, data_dir)
    original_trips = issues.first_trips()
    write_table(original_trips, lake.raw, MONTH)
    reissues.replace_reissued_months(issues, lake.raw)
    return read_or_empty(spark, lake.raw, original_trips.schema)


def warehouse_upsert_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissued months into a table of first-issue totals and return each day's outcome."""
    table = _new_table(spark, _new_lake(spark))
    issues = dataset.yellow_issues(spark, data_dir)
    table.append(daily_totals(issues.first))
    return reissues.merge_reissued_totals(issues, table)


def warehouse_audited_publish(
    spark: SparkSession, data_dir: str, schema: str = "PUBLIC"
) -> DataFrame:
    """Audit all issues, publish those that pass to a new table in ``schema`` and return the log."""
    root = _new_lake(spark).root
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema})
    table_name = f"{schema}.{unique_name('daily_totals')}"
    table = CatalogTable(spark, table_name, f"{root}/warehouse/{schema}/daily_totals")
    return publish_issues(
        dataset.yellow_issues(spark, data_dir), table, f"{root}/audit_log"
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed by each month's latest issue."""
    return reissues.reissue_diff(dataset.yellow_issues(spark, data_dir))


def daily_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every published version of the daily totals."""
    history = reissues.totals_history(dataset.yellow_issues(spark, data_dir))
    return overwrite_table(history, f"{_new_lake(spark).root}/history")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns and invalid line counts of each delivered CSV file."""
    return csv_import.validate_files(dataset.trip_csv_lines(spark, data_dir))


def csv_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the months delivered as CSV into the cleaned trip table."""
    lake = _new_lake(spark)
    lines = dataset.trip_csv_lines(spark, data_dir)
    csv_import.import_csv(
        lines, lake.transform, f"{lake.root}/quarantine", get_distinct_months(lines)
    )
    return read_or_empty(spark, lake.transform, csv_import.CSV_TRIP_SCHEMA).drop(MONTH)


def fleet_union_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both fleets' trips and union them into one table."""
    target = _new_lake(spark).transform
    sources = {
        fleet: dataset.table_path(data_dir, f"{fleet}_trips") for fleet in FLEET_TIMES
    }
    backfill.union_fleets(spark, sources, target)
    return read_or_empty(
        spark, target, to_ddl({"fleet": "string"} | CLEAN_TRIP_SCHEMA | _MONTH_SCHEMA)
    )


def relayout_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the trips by actual pickup date and return a summary of each partition."""
    target = f"{_new_lake(spark).root}/by_pickup_date"
    partitioned_trips = layout.store_by_pickup_date(
        spark, _yellow_source(data_dir), target
    )
    return layout.describe_dates(partitioned_trips)


def trip_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip fact table with dates, durations, and pickup and dropoff zone names."""
    table = _new_table(spark, _new_lake(spark), "trip_facts")
    trips = dataset.yellow_trips(spark, data_dir)
    zones = dataset.taxi_zones(spark, data_dir)
    layout.load_trip_facts(trips, zones, table)
    return table.read().drop(MONTH)


def amendments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the vendors' corrections and voids into the stored trips."""
    lake = _new_lake(spark)
    changes = dataset.trip_amendments(spark, data_dir)
    write_table(dataset.yellow_trips(spark, data_dir), lake.raw, MONTH)
    target = f"{lake.root}/amended"
    quarantine_path = f"{lake.root}/quarantine"
    merged = amendments.merge_amendments(changes, lake.raw, target, quarantine_path)
    return merged.select(
        *TRIP_KEY, *amendments.AMENDABLE_COLUMNS, MONTH, "amendment_id"
    )


def curated_trips_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals across reissues, deduplication, amendments and validation."""
    changes = dataset.trip_amendments(spark, data_dir)
    return curate_trips(
        dataset.yellow_issues(spark, data_dir), changes, _new_lake(spark).root
    )
