"""Read source CSV files as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.schema import MONTH
from farebook.sources.months import validate_months
from farebook.sources.scratch import stash


def read_csv_lines(spark: SparkSession, source: str, month: str) -> DataFrame:
    """Read ``source`` into rows of ``file_name``, ``line_no``, ``line_text`` and ``file_month``.

    Spark's CSV reader assumes one header for all files and doesn't expose line numbers. This still
    reads large files in parallel: lines are counted per split, and each split is offset by the
    counts of the preceding splits. ``file_name`` is the full path.
    """
    (month,) = validate_months(month)
    split_key = ["file_name", "split_start"]
    # Materialize so that both consumers see the same line IDs even if a task is retried.
    lines = stash(
        spark.read.text(source, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = stash(
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*split_key, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return lines.join(offsets, split_key).select(
        "file_name",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line_text",
        F.lit(month).alias(MONTH),
    )
