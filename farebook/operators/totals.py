"""Totals of the cleaned trip table by vendor and by day of month.

Each is a single aggregation. Partial aggregation reduces a task's rows to a few dozen before the
shuffle, so vendor skew adds no cost. "Day" always means day of month, not a date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import sum_dollars
from farebook.operators.clean import FIRST_DAY, LAST_DAY, clean_trips, filter_days
from farebook.schema import MONTH, TOTAL


def amount_by_vendor(trips: DataFrame, amount_col: str = TOTAL) -> DataFrame:
    """Sum the amount per vendor. Trips with a null vendor form one group."""
    return trips.groupBy("vendor_id").agg(
        sum_dollars(amount_col).alias("sum_amount_by_vendor")
    )


def amount_by_vendor_day(
    trips: DataFrame, day_col: str = "pickup_day", amount_col: str = TOTAL
) -> DataFrame:
    """Sum the amount per vendor and day, including groups for null vendors and null days."""
    grouped = trips.groupBy("vendor_id", F.col(day_col).alias("day"))
    return grouped.agg(sum_dollars(amount_col).alias("sum_amount_by_vendor"))


def amount_by_day(
    trips: DataFrame,
    day_col: str = "pickup_day",
    amount_col: str = TOTAL,
    lo: int = FIRST_DAY,
    hi: int = LAST_DAY,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum the amount across vendors by the ``per`` columns and day, for days ``lo`` to ``hi``."""
    grouped = filter_days(trips, lo, hi, day_col).groupBy(
        *per, F.col(day_col).alias("day")
    )
    return grouped.agg(sum_dollars(amount_col).alias("sum_amount_by_day"))


def daily_totals(raw: DataFrame, per: Sequence[str] = (MONTH,)) -> DataFrame:
    """Compute the warehouse totals per month and day directly from raw trips."""
    return amount_by_day(clean_trips(raw, keep=per), per=per)
