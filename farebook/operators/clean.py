"""Clean raw meter records into the typed trip table.

No step shuffles, and only ``filter_days`` drops rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from farebook.functions.wallclock import to_utc_ntz
from farebook.schema import (
    CLEAN_TRIP_SCHEMA,
    DROPOFF,
    FLEET_TIMES,
    PICKUP,
    REQUIRED_COLUMNS,
    VENDOR,
)

# Maps raw column names to their names in the cleaned table.
CLEAN_NAMES = {
    VENDOR: "vendor_id",
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
}

# Maps each day-of-month column to the timestamp column it is derived from.
DAY_COLUMNS = {"pickup_day": "pickup_datetime", "dropoff_day": "dropoff_datetime"}

INTEGER_COLUMNS = ("passenger_count", "payment_type")

FIRST_DAY, LAST_DAY = 1, 31


def resolve_columns(df: DataFrame, names: Iterable[str]) -> dict[str, str]:
    """Map ``names`` to columns of ``df``, ignoring case. Raise if any is missing or ambiguous."""
    candidates = {
        name: [col for col in df.columns if col.lower() == name.lower()]
        for name in names
    }
    if missing := [name for name, matches in candidates.items() if not matches]:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if ambiguous := [name for name, matches in candidates.items() if len(matches) > 1]:
        raise ValueError(f"columns that occur more than once: {', '.join(ambiguous)}")
    return {name: matches[0] for name, matches in candidates.items()}


def project(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Select ``columns``, using the given order and casing."""
    return df.select(*resolve_columns(df, columns).values()).toDF(*columns)


def rename(df: DataFrame, mapping: Mapping[str, str] = CLEAN_NAMES) -> DataFrame:
    """Rename columns, preserving order. Unlike Spark, raise on a missing or conflicting name."""
    resolved_names = resolve_columns(df, mapping)
    renamed = df.withColumnsRenamed(
        {resolved_names[old]: new for old, new in mapping.items()}
    )
    resolve_columns(renamed, mapping.values())
    return renamed


def standardize_time_columns(raw: DataFrame, fleet: str) -> DataFrame:
    """Rename a fleet's pickup and drop-off time columns to the standard names."""
    return rename(raw, dict(zip(FLEET_TIMES[fleet], (PICKUP, DROPOFF))))


def cast_integers(
    df: DataFrame, columns: Iterable[str] = INTEGER_COLUMNS, to: str = "int"
) -> DataFrame:
    """Cast ``columns`` to integers, truncating toward zero.

    Unparseable, non-finite and out-of-range values become null.
    """
    return cast_columns(df, dict.fromkeys(columns, to))


def cast_timestamps(
    df: DataFrame, columns: Iterable[str], to: str = "timestamp_ntz"
) -> DataFrame:
    """Cast strings, epoch seconds or instants to timestamps. Unparseable values become null.

    By default the result is a wall-clock time independent of the session time zone: instants are
    interpreted in UTC, which is what most writers without a timezone-naive type intend. Pass
    ``to="timestamp"`` to get instants in the session time zone instead.
    """
    return cast_columns(df, dict.fromkeys(columns, to))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``, preserving order. Values that can't be cast become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            resolved_name: _safe_cast(
                F.col(resolved_name), source_types[resolved_name], types[name]
            )
            for name, resolved_name in resolve_columns(df, types).items()
            if source_types[resolved_name].simpleString() != types[name]
        }
    )


def _safe_cast(value: Column, source_type: DataType, to: str) -> Column:
    if to in ("int", "bigint") and isinstance(source_type, StringType):
        # Strip the fractional digits, since casting through double would lose precision.
        return F.regexp_replace(value, r"(?<=[0-9])\.[0-9]*\s*$", "").try_cast(to)
    if to == "timestamp_ntz" and isinstance(source_type, TimestampType | NumericType):
        return to_utc_ntz(value.try_cast("timestamp"))
    return value.try_cast(to)


def add_day_of_month(
    df: DataFrame, mapping: Mapping[str, str] = DAY_COLUMNS
) -> DataFrame:
    """Add the day of month (1 to 31) of each timestamp column, or null for a null timestamp."""
    return df.withColumns(
        {day_col: F.dayofmonth(time_col) for day_col, time_col in mapping.items()}
    )


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the 13-column trip table, followed by the ``keep`` columns. Supports streaming.

    All rows are retained, including refunds and duplicates. The output schema is the same
    regardless of the casing, order and types of the raw columns.
    """
    trips = rename(project(raw, (*REQUIRED_COLUMNS, *keep)))
    types = {
        name: dtype
        for name, dtype in CLEAN_TRIP_SCHEMA.items()
        if name not in DAY_COLUMNS
    }
    return add_day_of_month(cast_columns(trips, types)).select(
        *CLEAN_TRIP_SCHEMA, *keep
    )


def filter_days(
    trips: DataFrame,
    lo: int = FIRST_DAY,
    hi: int = LAST_DAY,
    day_col: str = "pickup_day",
) -> DataFrame:
    """Keep rows whose day of month is between ``lo`` and ``hi`` inclusive, dropping null days."""
    return trips.filter(F.col(day_col).between(lo, hi))
