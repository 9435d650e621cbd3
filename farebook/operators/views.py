"""SQL queries over temporary views of the cleaned trips."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farebook.functions.money import register_cents_function
from farebook.operators.clean import FIRST_DAY, LAST_DAY
from farebook.schema import TOTAL

TRIPS_VIEW = "trips"

# Totals per vendor and day, then per day. The view, columns and day range are bound parameters.
VENDOR_THEN_DAY_TOTALS = """
WITH vendor_days AS (
    SELECT vendor_id, day, SUM(cents) AS cents
    FROM (
        SELECT vendor_id, IDENTIFIER(:day) AS day, cents(IDENTIFIER(:amount)) AS cents
        FROM IDENTIFIER(:view)
    )
    GROUP BY vendor_id, day
),
days AS (
    SELECT day,
           SUM(cents) / 100D AS sum_amount_by_day,
           COUNT(*) AS n_vendors,
           MAX(cents) / 100D AS top_vendor_amount
    FROM vendor_days
    WHERE day BETWEEN :lo AND :hi
    GROUP BY day
)
SELECT * FROM days
"""


def run_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace ``views`` as temporary views, then run ``statement``.

    ``parameters`` are bound to the ``:name`` markers as values and are never parsed as SQL. The
    statement may call ``cents(amount)`` to sum monetary amounts exactly, as the jobs do.
    """
    register_cents_function(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def vendor_then_day_totals(
    trips: DataFrame,
    day_col: str = "pickup_day",
    amount_col: str = TOTAL,
    lo: int = FIRST_DAY,
    hi: int = LAST_DAY,
    view: str = TRIPS_VIEW,
) -> DataFrame:
    """Register ``trips`` as ``view`` and query daily totals, vendor counts and top-vendor sums."""
    parameters = {
        "view": view,
        "day": day_col,
        "amount": amount_col,
        "lo": lo,
        "hi": hi,
    }
    return run_sql(
        trips.sparkSession, VENDOR_THEN_DAY_TOTALS, {view: trips}, parameters
    )
