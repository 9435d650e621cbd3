"""Handle reissued months: partition overwrites, merges, diffs and version history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.totals import daily_totals
from farebook.schema import ISSUE, MONTH
from farebook.sources.issues import Issues
from farebook.sources.months import in_months, replace_months
from farebook.sources.scratch import materialize_with_metrics
from farebook.sources.warehouse import WarehouseTable

AMOUNT = "sum_amount_by_day"


def replace_reissued_months(issues: Issues, raw_zone: str) -> dict[str, int]:
    """Overwrite each reissued month in the raw zone with its latest issue, even an empty one."""
    latest = issues.latest_reissues()
    replace_months(issues.trips_of(latest), raw_zone, latest.keys())
    return latest


def merge_daily_totals(
    table: WarehouseTable, totals: DataFrame, months: Collection[str]
) -> DataFrame:
    """Insert, update and delete daily rows in ``table`` so that ``months`` match ``totals``.

    Only changed months are rewritten. Returns one row for every day in the table before or after
    the merge, with ``old_amount``, ``new_amount`` and ``outcome``.
    """
    marker = F.lit(True)
    existing = table.read().select(
        MONTH, "day", F.col(AMOUNT).alias("old_amount"), marker.alias("was")
    )
    incoming = totals.filter(in_months(months)).select(
        MONTH, "day", AMOUNT, marker.alias("comes")
    )
    is_out_of_scope = ~in_months(months)
    outcome = (
        F.when(is_out_of_scope, "unchanged")
        .when(F.col("was").isNull(), "inserted")
        .when(F.col("comes").isNull(), "deleted")
        .when(F.col("old_amount").eqNullSafe(F.col(AMOUNT)), "unchanged")
        .otherwise("updated")
    )
    new_amount = F.when(is_out_of_scope, F.col("old_amount")).otherwise(F.col(AMOUNT))
    diff = existing.join(incoming, [MONTH, "day"], "full").select(
        MONTH,
        "day",
        "old_amount",
        new_amount.alias("new_amount"),
        outcome.alias("outcome"),
    )

    changed_month = F.when(F.col("outcome") != "unchanged", F.col(MONTH))
    changes, metrics = materialize_with_metrics(
        diff, months=F.collect_set(changed_month)
    )
    merged = changes.filter(F.col("outcome") != "deleted").withColumnRenamed(
        "new_amount", AMOUNT
    )
    table.replace_months(merged.select(MONTH, "day", AMOUNT), metrics["months"])
    return changes


def merge_reissued_totals(issues: Issues, table: WarehouseTable) -> DataFrame:
    """Recompute only the reissued months, merge them into ``table`` and return the outcomes."""
    latest = issues.latest_reissues()
    return merge_daily_totals(
        table, daily_totals(issues.trips_of(latest)), latest.keys()
    )


def reissue_diff(issues: Issues) -> DataFrame:
    """Return the records whose occurrence count differs between a month's first and latest issues.

    Both issues are counted in one aggregation. This avoids a join, treats null as equal to null
    and NaN as equal to NaN, and pre-aggregates duplicate records before the shuffle.
    """
    latest = issues.latest_reissues()
    original_trips = issues.trips_of(dict.fromkeys(latest, 1))
    is_first_issue = F.col(ISSUE) == 1
    return (
        original_trips.unionByName(issues.trips_of(latest))
        .groupBy(*issues.first.columns)
        .agg(
            F.count_if(is_first_issue).alias("n_old"),
            F.count_if(~is_first_issue).alias("n_new"),
        )
        .filter(F.col("n_old") != F.col("n_new"))
    )


def totals_history(issues: Issues) -> DataFrame:
    """Build the SCD Type 2 history of each day's total, with ``valid_from`` and ``valid_to``.

    Consecutive issues with the same amount for a day form one version. The windows operate on
    aggregated data, so each partition has only one row per issue.
    """
    month_window = Window.partitionBy(MONTH).orderBy(ISSUE)
    issue_periods = issues.listing.select(
        MONTH,
        ISSUE,
        "published_at",
        F.row_number().over(month_window).alias("position"),
        F.lead("published_at").over(month_window).alias("replaced_at"),
    )
    totals = daily_totals(issues.all_trips(), per=[MONTH, ISSUE]).join(
        issue_periods, [MONTH, ISSUE]
    )

    day_window = Window.partitionBy(MONTH, "day").orderBy("position")
    is_consecutive = (
        F.lag("position").over(day_window).eqNullSafe(F.col("position") - 1)
    )
    is_same_amount = F.lag(AMOUNT).over(day_window).eqNullSafe(F.col(AMOUNT))
    return (
        totals.withColumn(
            "starts", F.when(~(is_consecutive & is_same_amount), F.col(ISSUE))
        )
        .withColumn("from_issue", F.max("starts").over(day_window))
        .groupBy(MONTH, "day", "from_issue", AMOUNT)
        .agg(
            F.min_by("published_at", "position").alias("valid_from"),
            F.max_by("replaced_at", "position").alias("valid_to"),
        )
    )
