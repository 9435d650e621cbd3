"""Audit each issue of a monthly file before publishing its daily totals to the warehouse."""

import logging
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import sum_dollars
from farebook.functions.trips import in_file_month
from farebook.schema import DAILY_TOTAL_SCHEMA, ISSUE, MONTH, PICKUP, TOTAL, to_ddl
from farebook.sources.issues import Issues
from farebook.sources.months import in_months
from farebook.sources.parquet import empty_table, read_or_empty
from farebook.sources.scratch import release, stash
from farebook.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

LOADED = "loaded"
WITHDRAWN = "withdrawn"
MISLABELLED = "mislabelled"
SHORT = "short"

_AUDIT_RESULT_SCHEMA = {
    MONTH: "string",
    ISSUE: "int",
    "n_trips": "bigint",
    "outcome": "string",
    "live_issue": "int",
}


def read_audit_log(spark: SparkSession, audit_log_path: str) -> DataFrame:
    """Read the audit log: each issue's outcome and the resulting warehouse totals for its month."""
    return read_or_empty(
        spark,
        audit_log_path,
        to_ddl(_AUDIT_RESULT_SCHEMA | {"n_days": "bigint", "amount": "double"}),
    )


def publish_issues(
    issues: Issues, table: WarehouseTable, audit_log_path: str
) -> DataFrame:
    """Audit new issues in order, publish the accepted ones to ``table`` and return the audit log.

    An issue with no trips withdraws its month. An issue is rejected as mislabelled if fewer than
    half of its pickups fall in its month, or as short if it has fewer than half the trips of the
    live issue. Rejected issues leave the table unchanged. Any other issue overwrites the month's
    daily totals once the staged rows are validated against the computed ones. Issues up to and
    including a month's last logged issue are skipped.
    """
    spark = issues.listing.sparkSession
    table.create_if_missing(empty_table(spark, to_ddl(DAILY_TOTAL_SCHEMA)))
    # Safe to collect: the log and the listing have one row per published file.
    log_entries = sorted(read_audit_log(spark, audit_log_path).collect())
    last_audited = {entry[MONTH]: entry[ISSUE] for entry in log_entries}
    accepted = [entry for entry in log_entries if entry.live_issue == entry[ISSUE]]
    live_issues = {entry[MONTH]: (entry[ISSUE], entry.n_trips) for entry in accepted}
    available = sorted(issues.listing.select(ISSUE, MONTH).collect())
    pending = [
        (issue_no, month)
        for issue_no, month in available
        if issue_no > last_audited.get(month, 0)
    ]
    # Months are independent, so issues with the same number are loaded in one batch.
    for issue_no, batch in groupby(pending, key=lambda issue: issue[0]):
        new_entries = _audit_and_load(
            {month: issue_no for _, month in batch}, issues, table, live_issues
        )
        new_entries.write.mode("append").parquet(audit_log_path)
    return read_audit_log(spark, audit_log_path)


def _audit_and_load(
    issue_by_month: Mapping[str, int],
    issues: Issues,
    table: WarehouseTable,
    live_issues: dict[str, tuple[int, int]],
) -> DataFrame:
    """Audit one issue per month, load those that pass and update ``live_issues`` in place."""
    daily_stats = stash(
        issues.trips_of(issue_by_month)
        .groupBy(MONTH, F.dayofmonth(PICKUP).alias("day"))
        .agg(
            sum_dollars(TOTAL).alias("sum_amount_by_day"),
            F.count("*").alias("n_trips"),
            F.count_if(in_file_month()).alias("n_in_month"),
        )
    )
    count_rows = daily_stats.groupBy(MONTH).sum("n_trips", "n_in_month").collect()
    counts_by_month = {
        month: (n_trips, n_in_month) for month, n_trips, n_in_month in count_rows
    }
    results, accepted_months = [], []
    for month, issue_no in issue_by_month.items():
        n_trips, n_in_month = counts_by_month.get(month, (0, 0))
        outcome = _get_audit_outcome(
            n_trips, n_in_month, n_live=live_issues.get(month, (None, 0))[1]
        )
        if outcome in (LOADED, WITHDRAWN):
            live_issues[month] = issue_no, n_trips
            accepted_months.append(month)
        else:
            log.warning("issue %s of %s is refused as %s", issue_no, month, outcome)
        results.append(
            (month, issue_no, n_trips, outcome, live_issues.get(month, (None, 0))[0])
        )

    totals = daily_stats.filter(
        in_months(accepted_months) & F.col("day").isNotNull()
    ).select(*DAILY_TOTAL_SCHEMA)

    def validate_staged_totals(staged: DataFrame) -> None:
        if _collect_daily_totals(staged) != _collect_daily_totals(totals):
            raise RuntimeError(
                f"the rows staged for {table.name} differ from the computed totals"
            )

    table.replace_months(totals, accepted_months, validate_staged_totals)
    release(daily_stats)
    warehouse_by_month = table.read().filter(in_months(issue_by_month)).groupBy(MONTH)
    warehouse_stats = warehouse_by_month.agg(
        F.count("*").alias("n_days"), sum_dollars("sum_amount_by_day").alias("amount")
    )
    result_structs = [
        F.struct(*map(F.lit, result)).cast(f"struct<{to_ddl(_AUDIT_RESULT_SCHEMA)}>")
        for result in results
    ]
    results_df = daily_stats.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*result_structs))
    )
    return results_df.join(warehouse_stats, MONTH, "left").fillna(0, "n_days")


def _get_audit_outcome(n_trips: int, n_in_month: int, n_live: int) -> str:
    if not n_trips:
        return WITHDRAWN
    if 2 * n_in_month < n_trips:
        return MISLABELLED
    return SHORT if 2 * n_trips < n_live else LOADED


def _collect_daily_totals(totals: DataFrame) -> list[Row]:
    """Collect the daily totals (at most 31 rows per month), sorted by month and day."""
    return sorted(totals.select(*DAILY_TOTAL_SCHEMA).collect(), key=lambda row: row[:2])
