"""Approximate metrics from small, mergeable sketches, for when exact results are not required."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import is_finite, row_hash
from farebook.operators.zones import route_counts
from farebook.schema import MONTH, ROUTE, TOTAL, TRIP_KEY, VENDOR

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2**15 registers take at most 32 KiB per sketch and give a standard error of 0.6%.
SKETCH_BITS = 15

_DISTINCT_COUNT_KEYS = {"trips": TRIP_KEY, "routes": ROUTE}


def amount_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of finite trip totals per month and vendor, within ``rank_error``.

    Each result is an observed amount from the group, with no interpolation.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    # Target half the allowed error to leave room for error from merging per-task sketches.
    amounts = F.percentile_approx(TOTAL, fractions, round(2 / rank_error))
    return (
        trips.filter(is_finite(TOTAL))
        .groupBy(MONTH, VENDOR)
        .agg(F.count("*").alias("n_values"), amounts.alias("amount"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(MONTH, VENDOR, "n_values", F.inline(F.arrays_zip("percent", "amount")))
        .select(MONTH, VENDOR, "percent", "n_values", "amount")
    )


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Compute each month's row count and HyperLogLog sketches of its trip keys and routes."""
    sketches = [
        F.hll_sketch_agg(row_hash(columns), SKETCH_BITS).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    return trips.groupBy(MONTH).agg(F.count("*").alias("n_rows"), *sketches)


def distinct_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of trips and routes.

    Uses only the output of :func:`build_monthly_sketches`.
    """
    # An unpartitioned window is safe because there is only one row per month.
    cumulative_window = Window.orderBy(MONTH)
    return sketches.select(
        MONTH,
        "n_rows",
        *[
            F.hll_sketch_estimate(name).alias(f"est_{name}")
            for name in _DISTINCT_COUNT_KEYS
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"est_{name}_to_date"
            )
            for name in _DISTINCT_COUNT_KEYS
        ],
    )


def heavy_hitter_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the trips with both zones set.

    Counts are exact. A task's partial counts per route are barely larger than a frequent-items
    sketch, and they merge in parallel, whereas sketches would be merged in a single task.
    """
    routes = route_counts(trips).withColumnRenamed("n_trips", "est_trips")
    routes_with_total = routes.withColumn(
        "n_total", routes.agg(F.sum("est_trips")).scalar()
    )
    return routes_with_total.filter(F.try_divide("est_trips", "n_total") >= min_share)
