"""Resumable monthly pipeline that records completed stages in a journal."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import sum_dollars
from farebook.plans.monthly import STAGES, MonthlyPipeline
from farebook.schema import MONTH, TOTAL
from farebook.sources.lake import Lake
from farebook.sources.months import validate_months
from farebook.sources.parquet import read_or_empty
from farebook.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = (
    f"{MONTH} string, stage string, finished_in_run int, n_rows bigint, amount double"
)

# Retry limit for a failed stage, and the delay before each retry.
MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 300


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read one row per completed month and stage, with its output row count and dollar amount."""
    return read_or_empty(spark, journal_path, JOURNAL_SCHEMA)


def resume_months(
    spark: SparkSession,
    source: str,
    root: str,
    months: str | Iterable[str],
    table: WarehouseTable,
    journal_path: str,
    last_stage: str = STAGES[-1],
    retry_pause: float = RETRY_DELAY_SECONDS,
) -> dict[str, list[str]]:
    """Run the stages through ``last_stage``, skipping work the journal records as completed.

    A stage is recorded only after its output is committed and read back, so partial output from a
    crash is overwritten. Pass a new ``journal_path`` to reprocess completed months.
    Returns the months processed by each stage.
    """
    months = validate_months(months)
    stages = STAGES[: STAGES.index(last_stage) + 1]
    pipeline = MonthlyPipeline(spark, source, Lake(root), table)
    # Safe to collect: the journal has at most four rows per month.
    entries = read_journal(spark, journal_path).collect()
    completed = {(entry[MONTH], entry.stage) for entry in entries}
    run_no = 1 + max((entry.finished_in_run for entry in entries), default=0)

    processed_months = {}
    for stage in stages:
        if pending := [month for month in months if (month, stage) not in completed]:
            _run_with_retries(
                stage, partial(pipeline.run_stage, stage, pending), retry_pause
            )
            _build_journal_entries(pipeline, stage, pending, run_no).write.mode(
                "append"
            ).parquet(journal_path)
            processed_months[stage] = pending
    return processed_months


def _run_with_retries(stage: str, stage_fn: Callable[[], object], delay: float) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            stage_fn()
            return
        except Exception as error:
            # A ValueError means invalid arguments or input files, which a retry cannot fix.
            if isinstance(error, ValueError) or not retries_left:
                raise
            log.warning(
                "%s failed; trying again in %s seconds", stage, delay, exc_info=True
            )
            time.sleep(delay)


def _build_journal_entries(
    pipeline: MonthlyPipeline, stage: str, months: Sequence[str], run_no: int
) -> DataFrame:
    stage_output = pipeline.output(stage, months)
    amount_column = TOTAL if TOTAL in stage_output.columns else "sum_amount_by_day"
    # Placeholder rows give empty months a journal entry without affecting the aggregates.
    placeholders = pipeline.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(months)).alias(MONTH)
    )
    rows = stage_output.select(MONTH, amount_column, F.lit(1).alias("stored"))
    return (
        rows.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(MONTH)
        .agg(
            F.count("stored").alias("n_rows"),
            sum_dollars(amount_column).alias("amount"),
        )
        .withColumns({"stage": F.lit(stage), "finished_in_run": F.lit(run_no)})
    )
