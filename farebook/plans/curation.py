"""Build the curated trip table and a ledger that reconciles it with the published files.

The monthly pipeline aggregates every record as delivered. Accounting needs the trips that actually
took place, and an explanation of any difference between the two totals.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents
from farebook.plans.amendments import merge_amendments
from farebook.quality.duplicates import keep_earliest_records
from farebook.quality.validation import split_trips
from farebook.schema import MONTH, TOTAL
from farebook.sources.issues import Issues
from farebook.sources.parquet import read_table, overwrite_table
from farebook.sources.scratch import create_scratch_dir


def curate_trips(issues: Issues, amendments: DataFrame, root: str) -> DataFrame:
    """Rebuild the curated trips at ``root/trips`` and return the ledger written to ``root/ledger``.

    The latest issue of each month is deduplicated, amended and then validated. Validation runs last
    so that an amendment can fix an invalid record. Rejected records go under ``root/quarantine``,
    including trips that appear only in an amendment, since they have no distance.
    """
    spark = amendments.sparkSession
    scratch_dir = create_scratch_dir(spark, "curation")
    quarantine_path = f"{root}/quarantine/amendments"
    latest = issues.current_trips().select(*issues.first.columns)
    deduplicated = overwrite_table(
        keep_earliest_records(latest), f"{scratch_dir}/unique", MONTH
    )
    amended = merge_amendments(
        amendments, f"{scratch_dir}/unique", f"{scratch_dir}/amended", quarantine_path
    )
    split_trips(amended, f"{root}/trips", f"{root}/quarantine/trips")
    totals_by_step = {
        "published": _month_totals(issues.first),
        "reissued": _month_totals(latest),
        "deduplicated": _month_totals(deduplicated),
        "amended": _month_totals(amended),
        "validated": _month_totals(read_table(spark, f"{root}/trips")),
    }
    return overwrite_table(_build_ledger(totals_by_step), f"{root}/ledger")


def _month_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(MONTH).agg(
        F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents")
    )


def _build_ledger(totals_by_step: Mapping[str, DataFrame]) -> DataFrame:
    """Return totals per month and step (zero if no trips) and the change from the previous step."""
    labelled = [
        df.withColumn("after", F.lit(step)) for step, df in totals_by_step.items()
    ]
    matches_step = F.col("after") == F.col("step")
    month_window = Window.partitionBy(MONTH).orderBy("step_no")
    return (
        reduce(DataFrame.unionByName, labelled)
        .select("*", F.posexplode(F.lit(list(totals_by_step))).alias("step_no", "step"))
        .groupBy(MONTH, "step_no", "step")
        .agg(
            F.coalesce(F.sum(F.when(matches_step, F.col("n_trips"))), F.lit(0)).alias(
                "n_trips"
            ),
            F.coalesce(F.sum(F.when(matches_step, F.col("cents"))), F.lit(0)).alias(
                "cents"
            ),
        )
        .select(
            MONTH,
            "step_no",
            "step",
            "n_trips",
            to_dollars("cents").alias("amount"),
            (F.col("n_trips") - F.lag("n_trips").over(month_window)).alias(
                "trips_change"
            ),
            to_dollars(F.col("cents") - F.lag("cents").over(month_window)).alias(
                "amount_change"
            ),
        )
    )
