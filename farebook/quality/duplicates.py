"""Exact deduplication and refund netting for trip records."""

from functools import reduce
from itertools import batched
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars
from farebook.schema import MONTH, TOTAL, TRIP_KEY
from farebook.sources.months import get_distinct_months

_MONTHS_PER_MASK = 64


def keep_earliest_records(trips: DataFrame) -> DataFrame:
    """Deduplicate on all columns except the file month, keeping the earliest month."""
    return dedupe_trips(trips).select(*trips.columns)


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`keep_earliest_records` and add occurrence counts.

    ``n_copies`` counts a record's occurrences and ``n_file_months`` the files that contain it.
    Months are tracked in bitmasks so that one hash aggregation is enough; a distinct count would
    shuffle every wide row twice.
    """
    months = get_distinct_months(trips)
    month_array = F.lit(months).cast("array<string>")
    month_index = F.col("month_no")

    def count_distinct_months(indices: tuple[int, ...]) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), month_index - indices[0]
        )
        in_batch = month_index.between(indices[0], indices[-1])
        return F.bit_count(F.bit_or(F.when(in_batch, bit).otherwise(0)))

    month_batches = batched(range(1, len(months) + 1), _MONTHS_PER_MASK)
    n_months = reduce(
        add, map(count_distinct_months, month_batches), F.lit(0).cast("bigint")
    )
    return (
        trips.withColumn(
            "month_no", F.array_position(month_array, F.col(MONTH)).cast("int")
        )
        .groupBy(*[name for name in trips.columns if name != MONTH])
        .agg(
            F.element_at(month_array, F.min(month_index)).alias(MONTH),
            F.count("*").alias("n_copies"),
            n_months.alias("n_file_months"),
        )
    )


def net_refunds(trips: DataFrame) -> DataFrame:
    """Net refunds against charges, counting matched and unmatched refunds per trip and amount.

    Charges and refunds are counted in a single aggregation because a join would fan out on
    duplicates.
    """
    signed_cents = F.col("cents")
    n_refunds = F.col("n_refunds")
    n_cancelled = F.least("n_charges", n_refunds)
    return (
        trips.select(*TRIP_KEY, cents(TOTAL).alias("cents"))
        .filter(signed_cents != 0)
        .groupBy(*TRIP_KEY, F.abs(signed_cents).alias("amount_cents"))
        .agg(
            F.count_if(signed_cents > 0).alias("n_charges"),
            F.count_if(signed_cents < 0).alias("n_refunds"),
        )
        .filter(n_refunds > 0)
        .withColumns(
            {
                "n_cancelled": n_cancelled,
                "n_orphans": n_refunds - n_cancelled,
                "net_amount": to_dollars(
                    (F.col("n_charges") - n_refunds) * F.col("amount_cents")
                ),
            }
        )
    )
