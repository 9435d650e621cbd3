"""Clean and combine files whose schemas differ across months or fleets into one table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.operators.clean import clean_trips, standardize_time_columns
from farebook.schema import MONTH, RAW_TRIP_SCHEMA
from farebook.sources.months import validate_months, replace_months
from farebook.sources.parquet import Shape, read_table, write_table
from farebook.sources.paths import require_disjoint_paths

# Columns that the publisher added over time. They are null for earlier months.
OPTIONAL_COLUMNS = {"airport_fee": RAW_TRIP_SCHEMA["airport_fee"]}


def backfill_months(
    spark: SparkSession, sources: Mapping[str, str], target: str
) -> Shape:
    """Clean each month's Parquet source and overwrite that month's partition of ``target``.

    Spark's schema merging can't reconcile string and timestamp columns, so each source is read
    with its own schema and cast to the common one. All are validated before the single write.
    """
    months = validate_months(sources)
    if not months:
        return Shape(0, 0)
    cleaned = []
    for month in months:
        require_disjoint_paths(spark, sources[month], target)
        raw = _with_optional_columns(read_table(spark, sources[month]))
        cleaned.append(
            clean_trips(raw, list(OPTIONAL_COLUMNS)).withColumn(MONTH, F.lit(month))
        )
    return replace_months(reduce(DataFrame.unionByName, cleaned), target, months)


def union_fleets(spark: SparkSession, sources: Mapping[str, str], target: str) -> Shape:
    """Clean each fleet's Parquet source and write one table partitioned by fleet and month."""
    cleaned = []
    for fleet, source in sources.items():
        require_disjoint_paths(spark, source, target)
        raw = standardize_time_columns(read_table(spark, source), fleet)
        cleaned.append(clean_trips(raw, [MONTH]).withColumn("fleet", F.lit(fleet)))
    return write_table(reduce(DataFrame.unionByName, cleaned), target, "fleet", MONTH)


def _with_optional_columns(raw: DataFrame) -> DataFrame:
    resolved_names = {name.lower(): name for name in raw.columns}
    for name, dtype in OPTIONAL_COLUMNS.items():
        value = F.col(resolved_names[name]) if name in resolved_names else F.lit(None)
        raw = raw.withColumn(resolved_names.get(name, name), value.try_cast(dtype))
    return raw
