"""Nightly incremental load of new and reissued monthly files."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents
from farebook.schema import ISSUE, MONTH, PICKUP, TOTAL
from farebook.sources.issues import Issues, is_issue_in
from farebook.sources.parquet import read_or_empty
from farebook.sources.scratch import stash
from farebook.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = f"{MONTH} string, {ISSUE} int, run_date date, n_trips bigint, n_days bigint, amount double"


def read_load_log(spark: SparkSession, load_log_path: str) -> DataFrame:
    """Read the load log: one row per loaded issue, with its run date, counts and amount."""
    return read_or_empty(spark, load_log_path, LOAD_LOG_SCHEMA)


def run_nightly(
    run_date: date, issues: Issues, table: WarehouseTable, load_log_path: str
) -> dict[str, int]:
    """Load each month's latest issue published before ``run_date``, unless already loaded.

    Only the trips of those issues are read. The log is written last, so the next run retries a
    failed load, and rerunning an earlier date never restores an older issue.
    Returns the issue number loaded for each month.
    """
    pending = _get_pending_issues(run_date, issues.listing, load_log_path)
    log.info("issues due on %s: %s", run_date, pending or "none")
    if not pending:
        return pending

    daily_stats = stash(
        issues.trips_of(pending)
        .groupBy(MONTH, ISSUE, F.dayofmonth(PICKUP).alias("day"))
        .agg(F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents"))
    )
    has_day = F.col("day").isNotNull()
    totals = daily_stats.filter(has_day).select(
        MONTH, "day", to_dollars("cents").alias("sum_amount_by_day")
    )
    table.replace_months(totals, pending.keys())

    # Add placeholder rows from the listing so that issues with no trips are still logged.
    placeholders = issues.listing.filter(is_issue_in(pending)).select(
        MONTH, ISSUE, F.lit(0).alias("n_trips")
    )
    log_entries = (
        daily_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(MONTH, ISSUE, F.lit(run_date).alias("run_date"))
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.count("day").alias("n_days"),
            to_dollars(F.sum(F.when(has_day, F.col("cents")))).alias("amount"),
        )
    )
    log_entries.write.mode("append").parquet(load_log_path)
    return pending


def get_run_dates_with_new_issues(listing: DataFrame) -> list[date]:
    """Return the run dates on which an issue first becomes available; other runs are no-ops."""
    return sorted(
        row[0] for row in listing.select(_first_run_date()).distinct().collect()
    )


def _first_run_date() -> Column:
    return F.date_add(F.col("published_at").cast("date"), 1)


def _get_pending_issues(
    run_date: date, listing: DataFrame, load_log_path: str
) -> dict[str, int]:
    available = listing.filter(_first_run_date() <= run_date).select(
        MONTH, F.col(ISSUE).alias("seen")
    )
    loaded = read_load_log(listing.sparkSession, load_log_path).withColumnRenamed(
        ISSUE, "loaded"
    )
    pending = (
        available.unionByName(loaded.select(MONTH, "loaded"), allowMissingColumns=True)
        .groupBy(MONTH)
        .agg(F.max("seen").alias("seen"), F.max("loaded").alias("loaded"))
        .filter(F.col("seen") > F.coalesce("loaded", F.lit(0)))
    )
    return {row[MONTH]: row.seen for row in pending.collect()}
