"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Trip times are ``timestamp_ntz`` with second precision. Use these helpers instead of ``date_trunc``
and ``timestampdiff``, which convert through the session time zone and shift timestamps that fall
in the spring daylight saving time (DST) gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebook.functions.numbers import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Wall-clock seconds since 1970-01-01 00:00."""
    return F.unix_timestamp(timestamp)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert wall-clock seconds to a ``timestamp_ntz``; the inverse of :func:`to_seconds`."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )


def month_start(month: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM`` string as the first day of that month."""
    return as_column(month).try_cast("date")


def earliest_utc(seconds: Column, time_zone: str) -> Column:
    """Convert wall-clock ``seconds`` in ``time_zone`` to the earliest matching UTC epoch seconds.

    Times in a DST gap use the offset in effect before the transition.
    """
    # Unlike convert_timezone, this resolves the time zone once instead of per row.
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def latest_utc(seconds: Column, time_zone: str) -> Column:
    """Like :func:`earliest_utc`, but resolve times in a DST overlap to the later instant."""
    return F.greatest(
        earliest_utc(seconds, time_zone), earliest_utc(seconds + HOUR, time_zone) - HOUR
    )
