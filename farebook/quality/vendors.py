"""Data quality metrics per meter vendor: validation failures and amendment delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import to_dollars_or_zero, sum_cents
from farebook.functions.wallclock import to_seconds
from farebook.operators.running import exact_quantiles
from farebook.quality.validation import validation_rules
from farebook.schema import DROPOFF, MONTH, TOTAL, VENDOR


def fault_scorecard(trips: DataFrame) -> DataFrame:
    """Count the records that fail validation per month and vendor, overall and by rule.

    A record that fails several rules is counted under each rule, but only once in ``n_faulty``.
    """
    failure_flags = {
        f"n_bad_{name}": condition.eqNullSafe(True)
        for name, condition in validation_rules().items()
    }
    is_invalid = F.greatest(*failure_flags)
    return (
        trips.withColumns(failure_flags)
        .groupBy(MONTH, VENDOR)
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(is_invalid).alias("n_faulty"),
            (F.count_if(is_invalid) / F.count("*")).alias("faulty_share"),
            to_dollars_or_zero(sum_cents(TOTAL, where=is_invalid)).alias(
                "faulty_amount"
            ),
            *[F.count_if(name).alias(name) for name in failure_flags],
        )
    )


def amendment_delays(amendments: DataFrame) -> DataFrame:
    """Compute exact quantiles of the seconds from drop-off to amendment arrival, per vendor.

    Duplicate messages are counted once. Amendments with no drop-off time are excluded, as are
    those with a negative delay, which indicates a clock error.
    """
    delay = to_seconds("received_at") - to_seconds(DROPOFF)
    delays = amendments.filter(delay >= 0).select(
        "amendment_id", VENDOR, delay.alias("seconds")
    )
    fractions = {
        "median_seconds": (1, 2),
        "p99_seconds": (99, 100),
        "max_seconds": (1, 1),
    }
    quantiles = exact_quantiles(
        delays.distinct(), [VENDOR], F.col("seconds"), fractions
    )
    return quantiles.select(VENDOR, F.col("n_values").alias("n_amendments"), *fractions)
