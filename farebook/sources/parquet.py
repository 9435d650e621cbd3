"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebook.functions.numbers import quoted
from farebook.sources.paths import exists

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Enough for a year of monthly partitions. Each open file buffers at most one compressed row group.
MAX_OPEN_FILES = 16


class Shape(NamedTuple):
    """Row and column counts of the data that a step read or wrote."""

    n_rows: int
    n_columns: int


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory using its stored schema."""
    return spark.read.parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _parse_schema(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it doesn't exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    schema = _parse_schema(schema)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def write_table(df: DataFrame, path: str, *partition_by: str) -> Shape:
    """Overwrite the whole table at ``path``, counting the rows as they are written."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("n_rows")).write.mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return Shape(observation.get["n_rows"], len(df.columns))


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(df, path, *partition_by)
    return read_or_empty(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default, each task first sorts all its rows by partition, uncompressed and in memory. In this
    context, it sorts only the rows remaining after it reaches :data:`MAX_OPEN_FILES` partitions.
    A limit already set on the session is left unchanged.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
