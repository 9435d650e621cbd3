"""Numeric helpers that handle nulls, NaN and infinities in raw meter records."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column for a column name or expression."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is finite (null for null). Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def is_positive(value: ColumnOrName, max_value: float | None = None) -> Column:
    """Check that the value is positive and finite, or in ``(0, max_value]`` if a limit is given."""
    column = as_column(value)
    return (column > 0) & (
        is_finite(column) if max_value is None else column <= max_value
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def trunc_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact ceiling division of a non-negative integer."""
    return trunc_div(as_column(dividend) + (divisor - 1), divisor)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    column = as_column(dividend)
    return trunc_div(column - F.pmod(column, F.lit(divisor)), divisor)


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Map ``value`` to a monotonically non-decreasing, log-scale bucket ID.

    Buckets are about 0.4% wide and split skewed values into ordered ranges without sampling the
    data. All finite doubles fit in fewer than 364,000 buckets.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 256)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that distinguishes (1, null) from (null, 1), unlike Spark's hashes."""
    return F.xxhash64(
        F.lit(seed), *columns, *[F.col(name).isNull() for name in columns]
    )
