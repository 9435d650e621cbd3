"""Shared derived columns and predicates for raw trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebook.functions.numbers import all_not_null, is_finite, is_positive
from farebook.functions.wallclock import HOUR, MINUTE, month_start, to_seconds
from farebook.schema import DROPOFF, MONTH, PICKUP, ROUTE

# payment_type codes.
CARD, CASH, NO_CHARGE, DISPUTE = 1, 2, 3, 4

# Values outside these limits indicate a meter error.
MIN_TRIP_SECONDS = MINUTE
MAX_TRIP_SECONDS = 6 * HOUR
MAX_TRIP_MILES = 500
MAX_PASSENGERS = 9


def duration_seconds() -> Column:
    """Return the wall-clock seconds from pickup to drop-off, which may be zero or negative."""
    return to_seconds(DROPOFF) - to_seconds(PICKUP)


def has_plausible_duration() -> Column:
    """Check that the duration is between ``MIN_TRIP_SECONDS`` and ``MAX_TRIP_SECONDS``."""
    return duration_seconds().between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)


def has_route() -> Column:
    """Check that the pickup and drop-off zones are both non-null."""
    return all_not_null(ROUTE)


def pickup_date() -> Column:
    """Return the pickup date in the meter's local time."""
    return F.col(PICKUP).cast("date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return F.trunc(pickup_date(), "month")


def in_file_month() -> Column:
    """Check that the pickup is in its source file's month, to exclude late rows and clock errors."""
    return pickup_month() == month_start(MONTH)


def valid_passenger_count() -> Column:
    """Return the passenger count truncated to an integer, or null if it is out of range."""
    count = F.col("passenger_count").try_cast("int")
    return F.when(count.between(1, MAX_PASSENGERS), count)


def has_usable_tip(max_fare: float | None = None) -> Column:
    """Check that the record has a pickup time, a positive fare and a finite, non-negative tip."""
    tip = F.col("tip_amount")
    has_valid_fare = is_positive("fare_amount", max_fare)
    return F.col(PICKUP).isNotNull() & has_valid_fare & (tip >= 0) & is_finite(tip)
