"""Compact the small files of a closed month into fewer files sorted by pickup time."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars, sum_cents
from farebook.schema import MONTH, PICKUP, TOTAL
from farebook.sources.months import validate_months, month_folder
from farebook.sources.parquet import write_table
from farebook.sources.paths import has_data_files, move_data, read_text, write_text

# Progress markers for a month's file swap. The old files are untouched until _CHECKED is recorded.
_CHECKED, _CLEARED = "checked", "cleared"


def compact_months(
    spark: SparkSession,
    table: str,
    months: str | Iterable[str],
    rows_per_file: int = 1_000_000,
) -> list[str]:
    """Compact any of ``months`` that need it, and return the months that were compacted.

    A month is already compact if no file exceeds ``rows_per_file``, it has at most twice as many
    files as needed, and their pickup time ranges don't overlap. New files are written to a staging
    directory, and their row count and total amount are validated before the old files are deleted.
    Rerunning an interrupted job completes the swap. Concurrent writes to these months are unsafe.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    compacted = []
    for month in validate_months(months):
        folder = month_folder(table, month)
        staging = f"{table}/_compaction/{month}"
        progress_path = f"{staging}/_PROGRESS"
        if not read_text(spark, progress_path):
            if not has_data_files(spark, folder) or not _stage(
                spark, folder, staging, rows_per_file
            ):
                continue
            write_text(spark, progress_path, _CHECKED)
        if read_text(spark, progress_path) == _CHECKED:
            # Overwriting with an empty partitioned table leaves no data files in the directory.
            write_table(spark.range(0).withColumn("part", F.lit(0)), folder, "part")
            write_text(spark, progress_path, _CLEARED)
        move_data(spark, staging, folder)
        write_text(spark, progress_path, "")
        compacted.append(month)
    return compacted


def describe_files(df: DataFrame) -> DataFrame:
    """Return each month's file count, max rows per file, trip count, pickup range and amount."""
    return (
        _file_stats(df, MONTH)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
            F.sum("n_rows").alias("n_trips"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
            to_dollars(F.sum("cents")).alias("amount"),
        )
    )


def _stage(spark: SparkSession, folder: str, staging: str, rows_per_file: int) -> bool:
    """Stage and validate a compacted copy of ``folder``. Return False if none is needed."""
    df = spark.read.option("mergeSchema", "true").parquet(folder)
    old_stats = _summarize_month_files(df)
    within_file_limit = len(df.inputFiles()) <= math.ceil(
        2 * (old_stats.n_rows or 0) / rows_per_file
    )
    if (
        not old_stats.n_rows
        or within_file_limit
        and old_stats.most_rows <= rows_per_file
        and not old_stats.overlaps
    ):
        return False
    # Each task writes at most one undersized file. The second key splits skewed pickup times.
    partitioned = df.withColumn("_task", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        max(old_stats.n_rows // rows_per_file, 1), PICKUP, "_task"
    )
    writer = (
        partitioned.drop("_task").sortWithinPartitions(PICKUP).write.mode("overwrite")
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(staging)
    new_stats = _summarize_month_files(spark.read.parquet(staging))
    if (new_stats.n_rows, new_stats.cents) != (old_stats.n_rows, old_stats.cents):
        raise RuntimeError(
            f"the compacted copy of {folder} holds {new_stats}, not {old_stats}"
        )
    return True


def _file_stats(df: DataFrame, *group_by: str) -> DataFrame:
    return df.groupBy(*group_by, "_metadata.file_path").agg(
        F.count("*").alias("n_rows"),
        F.min(PICKUP).alias("first"),
        F.max(PICKUP).alias("last"),
        sum_cents(TOTAL).alias("cents"),
    )


def _summarize_month_files(month: DataFrame) -> Row:
    """Aggregate one month's file statistics. The unpartitioned window has only one row per file."""
    overlaps = F.col("first") < F.lag("last").over(Window.orderBy("first", "last"))
    return (
        _file_stats(month)
        .withColumn("overlaps", overlaps)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("cents").alias("cents"),
            F.max("n_rows").alias("most_rows"),
            F.bool_or("overlaps").alias("overlaps"),
        )
        .first()
    )
