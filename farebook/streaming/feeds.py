"""Streaming sources for landing directories, and runners for the jobs that consume them."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farebook.operators.clean import (
    cast_columns,
    resolve_columns,
    project,
    standardize_time_columns,
)
from farebook.schema import (
    AMENDMENT_SCHEMA,
    MONTH,
    RAW_TRIP_SCHEMA,
    REQUIRED_COLUMNS,
    to_ddl,
)
from farebook.sources.parquet import unsorted_writes
from farebook.sources.paths import resolve_path
from farebook.sources.scratch import create_scratch_dir

# The last YYYY-MM in a path, as in yellow_2024-01.parquet or file_month=2024-01/part-0.parquet.
# Digits within Spark's random part file names are not matched.
_MONTH_PATH_PATTERN = r"^.*[/=_]([0-9]{4}-(?:0[1-9]|1[0-2]))[/._]"


def read_trip_stream(
    spark: SparkSession,
    landing: str,
    max_bytes: int | None = None,
    schema: StructType | str | None = None,
    fleet: str = "yellow",
) -> DataFrame:
    """Stream raw trips from the Parquet files under ``landing``, up to ``max_bytes`` per batch.

    ``schema`` is the source schema of the ``fleet``'s files and defaults to
    :data:`farebook.schema.RAW_TRIP_SCHEMA`. Rows are cast to that default schema after reading. A
    schema that lacks a required column is rejected; other missing columns are filled with nulls.

    If a file has no ``file_month`` column, the month is parsed from its path. If the path has no
    month either, jobs that need it fail rather than assign trips to the wrong month.
    """
    source_df = standardize_time_columns(
        _read_file_stream(spark, landing, schema or to_ddl(RAW_TRIP_SCHEMA), max_bytes),
        fleet,
    )
    resolve_columns(source_df, REQUIRED_COLUMNS)
    missing = RAW_TRIP_SCHEMA.keys() - map(str.lower, source_df.columns)
    filled_df = source_df.withColumns(
        {name: F.lit(None).cast(RAW_TRIP_SCHEMA[name]) for name in missing}
    )
    path = F.col("_metadata.file_path")
    month = F.coalesce(
        MONTH,
        F.nullif(F.regexp_extract(path, _MONTH_PATH_PATTERN, 1), F.lit("")),
        F.raise_error(F.concat(F.lit(f"no {MONTH} in the rows or the path of "), path)),
    )
    return cast_columns(
        project(filled_df.withColumn(MONTH, month), list(RAW_TRIP_SCHEMA)),
        RAW_TRIP_SCHEMA,
    )


def read_amendment_stream(
    spark: SparkSession, landing: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream amendments from the Parquet files under ``landing``, up to ``max_bytes`` per batch."""
    return _read_file_stream(spark, landing, to_ddl(AMENDMENT_SCHEMA), max_bytes)


def drain(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop the query."""
    _run(writer.trigger(availableNow=True))


def run_until_stopped(writer: DataStreamWriter, every: str) -> None:
    """Run the query until it is stopped, polling for new files at trigger interval ``every``."""
    _run(writer.trigger(processingTime=every))


def replay(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    make_job: Callable[[], DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Replay static tables into landing directories in chunks, restarting the job for each chunk.

    ``feeds`` maps each landing directory to its table. Every row is delivered once, in a random
    chunk, so the job sees late rows and duplicates across restarts.
    """
    staging_dirs = {}
    for landing, df in feeds.items():
        staging_dirs[landing] = create_scratch_dir(spark, "deliveries")
        chunked_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * deliveries))
        with unsorted_writes(df.sparkSession):
            chunked_df.write.mode("append").partitionBy("delivery").parquet(
                staging_dirs[landing]
            )
    for delivery in range(deliveries):
        for landing, staging_dir in staging_dirs.items():
            _move_to_landing(
                spark,
                f"{staging_dir}/delivery={delivery}",
                f"{landing}/delivery_{delivery}",
            )
        drain(make_job())


def _run(writer: DataStreamWriter) -> None:
    # Spark's file sink reads the session config for each batch, so the block spans the whole run.
    with unsorted_writes(writer._spark):
        writer.start().awaitTermination()


def _read_file_stream(
    spark: SparkSession, landing: str, schema: StructType | str, max_bytes: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(landing)


def _move_to_landing(spark: SparkSession, part: str, destination: str) -> None:
    """Move a fully written directory into place, so the stream never reads a partial file."""
    file_system, source = resolve_path(spark, part)
    target = resolve_path(spark, destination)[1]
    file_system.mkdirs(target.getParent())
    if file_system.exists(source) and not file_system.rename(source, target):
        raise OSError(f"could not deliver {part} to {destination}")
