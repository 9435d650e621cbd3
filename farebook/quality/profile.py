"""Column profiling and month-over-month drift detection for the monthly files."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from farebook.functions.numbers import finite_or_null, is_finite, magnitude_bucket
from farebook.functions.wallclock import to_seconds
from farebook.operators.running import add_running_totals
from farebook.schema import MONTH, TOTAL
from farebook.sources.scratch import materialize_with_metrics

DRIFT_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", TOTAL)


def column_profile(trips: DataFrame) -> DataFrame:
    """Compute null, non-finite and exact distinct counts, plus min and max, per month and column.

    Min and max are wall-clock seconds since 1970 for timestamps, and null for strings. Columns of
    the same type share one value-count aggregation, so each column is read once.
    """
    columns_by_type = defaultdict(list)
    for field in trips.schema:
        if field.name != MONTH:
            dtype, value = _to_comparable_type(field)
            columns_by_type[dtype].append(value.cast(dtype).alias(field.name.lower()))
    profiles = [
        _profile_columns(trips.select(MONTH, *columns), is_number=dtype != "string")
        for dtype, columns in columns_by_type.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _to_comparable_type(field: StructField) -> tuple[str, Column]:
    """Return the profiling type and expression. Integers use bigint to avoid precision loss."""
    if isinstance(field.dataType, TimestampNTZType):
        return "bigint", to_seconds(field.name)
    if isinstance(field.dataType, IntegralType):
        return "bigint", F.col(field.name)
    return "double" if isinstance(field.dataType, FractionalType) else "string", F.col(
        field.name
    )


def _profile_columns(df: DataFrame, is_number: bool) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    numeric_value = (value if is_number else F.lit(None)).cast("double")
    is_nonfinite = is_finite(numeric_value).eqNullSafe(False)
    return (
        df.unpivot(MONTH, None, "column_name", "value")
        .groupBy(MONTH, "column_name", value)
        .agg(F.count("*").alias("n"))
        .groupBy(MONTH, "column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(F.when(is_nonfinite, n).otherwise(0)).alias("n_nonfinite"),
            F.count_if(value.isNotNull() & ~is_nonfinite).alias("n_distinct"),
            F.min(finite_or_null(numeric_value)).alias("min_value"),
            F.max(finite_or_null(numeric_value)).alias("max_value"),
        )
    )


def month_drift(trips: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between consecutive file months.

    Only finite values are included. Value counts are computed in one pass and reused to compare
    each month with both the previous month and the next.
    """
    is_valid = is_finite("value")
    # Keep invalid values with a zero count so months with no finite values still appear.
    value_counts, metrics = materialize_with_metrics(
        trips.unpivot(MONTH, list(columns), "column_name", "value")
        .groupBy(
            MONTH,
            "column_name",
            F.when(is_valid, F.col("value")).otherwise(0.0).alias("at"),
        )
        .agg(F.count_if(is_valid).alias("n")),
        months=F.collect_set(MONTH),
    )
    months = sorted(metrics["months"])
    month_array = F.lit(months).cast("array<string>")
    month_index = F.array_position(month_array, F.col(MONTH)) - 1
    n = F.col("n")
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(
        F.lit(2), month_index, n, zero, month_index + 1, zero, n
    ).alias("place", "now", "before")
    comparison_counts = value_counts.select("column_name", "at", stacked_counts).filter(
        F.col("place").between(1, len(months) - 1)
    )
    group_keys = ["place", "column_name"]
    cdf_diff = F.try_divide("now_through", "now_total") - F.try_divide(
        "before_through", "before_total"
    )
    return (
        add_running_totals(
            comparison_counts,
            group_keys,
            ["at"],
            magnitude_bucket("at"),
            ["now", "before"],
        )
        .groupBy(*group_keys)
        .agg(
            F.max("now_total").alias("n_values"),
            F.max("before_total").alias("n_previous"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
        .select(
            month_array[F.col("place")].alias(MONTH),
            "column_name",
            month_array[F.col("place") - 1].alias("previous_month"),
            "n_values",
            "n_previous",
            "distance",
        )
    )
