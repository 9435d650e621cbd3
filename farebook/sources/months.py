"""Tables partitioned by month, so that each month can be overwritten independently.

The month identifies the source file. It is never used to filter trips by their timestamps.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebook.schema import MONTH
from farebook.sources.parquet import Shape, read_table, overwrite_partitions
from farebook.sources.paths import list_partition_entries

_MONTH_PATTERN = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_months(months: str | Iterable[str]) -> list[str]:
    """Validate that one or more months match ``YYYY-MM``; return them sorted and deduplicated."""
    months = [months] if isinstance(months, str) else list(months)
    for month in months:
        if not (isinstance(month, str) and _MONTH_PATTERN.fullmatch(month)):
            raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
    return sorted(set(months))


def get_distinct_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct months in ``df``. Low cardinality makes them safe to collect."""
    return validate_months(row[0] for row in df.select(MONTH).distinct().collect())


def in_months(months: Collection[str | None]) -> Column:
    """Build a partition-pruning filter for ``months``. ``None`` matches rows with a null month."""
    predicate = F.col(MONTH).isin([month for month in months if month is not None])
    return predicate | F.col(MONTH).isNull() if None in months else predicate


def month_folder(table_path: str, month: str | None) -> str:
    """Return the partition path for ``month``, or the null partition's path for ``None``."""
    return f"{table_path}/{MONTH}={_NULL_PARTITION if month is None else validate_months(month)[0]}"


def get_month_fingerprints(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Hash each month partition's file names and modification times for change detection."""
    fingerprints = {}
    for month, files in list_partition_entries(spark, table_path, MONTH).items():
        listing = sorted(
            (file.getPath().getName(), file.getModificationTime()) for file in files
        )
        fingerprints[month] = hashlib.sha256(repr(listing).encode()).hexdigest()
    return fingerprints


def read_month(spark: SparkSession, table_path: str, month: str) -> DataFrame:
    """Read one month partition using its own schema, which may differ from other months."""
    return read_table(spark, month_folder(table_path, month)).withColumn(
        MONTH, F.lit(month)
    )


def read_months_by_schema(
    spark: SparkSession, table_path: str, months: Iterable[str]
) -> list[DataFrame]:
    """Read the given month partitions, returning one DataFrame per distinct schema."""
    paths_by_schema = defaultdict(list)
    for month in months:
        path = month_folder(table_path, month)
        schema = StructType(
            [*read_table(spark, path).schema, StructField(MONTH, StringType())]
        )
        paths_by_schema[schema].append(path)
    return [
        spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def replace_months(
    df: DataFrame, table_path: str, months: Collection[str | None]
) -> Shape:
    """Overwrite the ``months`` partitions with their rows from ``df``, leaving others untouched.

    All months are written in one pass without a shuffle. Dynamic partition overwrite keeps the old
    files of a month that receives no rows, so those partitions are then emptied explicitly.
    """
    partition_paths = {
        month or _NULL_PARTITION: month_folder(table_path, month) for month in months
    }
    observation = Observation()
    written_months = F.collect_set(F.coalesce(MONTH, F.lit(_NULL_PARTITION)))
    metrics = F.count("*").alias("n_rows"), written_months.alias("months")
    overwrite_partitions(
        df.filter(in_months(months)).observe(observation, *metrics), table_path, MONTH
    )
    for month in partition_paths.keys() - observation.get["months"]:
        df.drop(MONTH).limit(0).write.mode("overwrite").parquet(partition_paths[month])
    return Shape(observation.get["n_rows"], len(df.columns))
