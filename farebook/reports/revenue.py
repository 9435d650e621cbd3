"""Revenue reports by month, vendor, payment type and charge component."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars, sum_cents
from farebook.functions.numbers import ceil_div, magnitude_bucket, trunc_div
from farebook.functions.wallclock import month_start
from farebook.operators.running import add_running_totals
from farebook.schema import MONTH, ORIGIN, TOTAL, VENDOR

# Source column for each charge component. The remainder of the total is reported as "other".
COMPONENTS = {
    "fare": "fare_amount",
    "tax": "mta_tax",
    "tip": "tip_amount",
    "tolls": "tolls_amount",
}


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trips, revenue, tips and pickup zones by month, vendor and payment type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). Trips are
    pre-aggregated per zone, so the cube's 8x expansion never applies to individual trips.
    """
    dimensions = (MONTH, VENDOR, "payment_type")
    amount = to_dollars(F.sum("cents"))
    return (
        trips.groupBy(*dimensions, ORIGIN)
        .agg(
            F.count("*").alias("n_trips"),
            F.count(cents(TOTAL)).alias("n_totals"),
            sum_cents(TOTAL).alias("cents"),
            sum_cents("tip_amount").alias("tip_cents"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("n_trips").alias("n_trips"),
            amount.alias("amount"),
            to_dollars(F.sum("tip_cents")).alias("tips"),
            F.try_divide(amount, F.sum("n_totals")).alias("avg_amount"),
            F.count_distinct(ORIGIN).alias("n_zones"),
        )
        .select(
            "rollup_level",
            *dimensions,
            "n_trips",
            "amount",
            "tips",
            "avg_amount",
            "n_zones"
        )
    )


def vendor_shares(trips: DataFrame) -> DataFrame:
    """Compute monthly revenue per vendor, with market share, rank and month-over-month growth."""
    month_window = Window.partitionBy(MONTH)
    vendor_window = Window.partitionBy(VENDOR).orderBy(MONTH)
    revenue = F.col("cents")
    is_consecutive = F.add_months(
        month_start(F.lag(MONTH).over(vendor_window)), 1
    ) == month_start(MONTH)
    prev_revenue = F.when(is_consecutive, F.lag(revenue).over(vendor_window))
    rank = F.rank().over(month_window.orderBy(revenue.desc_nulls_last()))
    return (
        trips.groupBy(MONTH, VENDOR)
        .agg(sum_cents(TOTAL).alias("cents"))
        .select(
            MONTH,
            VENDOR,
            to_dollars(revenue).alias("amount"),
            F.try_divide(revenue, F.sum(revenue).over(month_window)).alias("share"),
            F.when(revenue.isNotNull(), rank).alias("amount_rank"),
            F.try_divide(revenue - prev_revenue, prev_revenue).alias("growth"),
        )
    )


def charge_breakdown(trips: DataFrame) -> DataFrame:
    """Compute charged, refunded and net amounts per month, vendor and charge component."""
    components = {
        name: F.coalesce(cents(column), F.lit(0)) for name, column in COMPONENTS.items()
    }
    charges = (
        trips.filter(cents(TOTAL).isNotNull())
        .withColumns(components)
        .withColumn("other", cents(TOTAL) - reduce(add, map(F.col, components)))
    )

    def summarize_component(name: str) -> Column:
        charged = F.sum(F.greatest(name, F.lit(0)))
        refunded = F.sum(F.least(name, F.lit(0)))
        return F.struct(
            F.lit(name).alias("component"),
            F.count_if(F.col(name) > 0).alias("n_charged"),
            to_dollars(charged).alias("charged"),
            to_dollars(refunded).alias("refunded"),
            to_dollars(charged + refunded).alias("net"),
        )

    # Aggregate the components as columns first, then unpivot them into rows.
    return (
        charges.groupBy(MONTH, VENDOR)
        .agg(
            F.array(*map(summarize_component, (*components, "other"))).alias(
                "components"
            )
        )
        .select(MONTH, VENDOR, F.inline("components"))
    )


def revenue_concentration(trips: DataFrame, buckets: int = 100) -> DataFrame:
    """Split positive trip totals into ascending, equal-count ``buckets`` and sum each one's revenue.

    This avoids sorting individual trips. Each distinct amount covers a range of ranks, and its
    count is allocated arithmetically across the buckets that the range overlaps.
    """
    amount_counts = (
        trips.select(cents(TOTAL).alias("cents"))
        .filter(F.col("cents") > 0)
        .groupBy("cents")
        .agg(F.count("*").alias("n"))
    )
    ranked = add_running_totals(
        amount_counts, [], ["cents"], magnitude_bucket("cents"), ["n"]
    )
    start = F.col("n_through") - F.col("n")
    end = F.col("n_through")
    n_total = F.col("n_total")
    bucket_indices = F.sequence(
        trunc_div(start * buckets, n_total), trunc_div((end - 1) * buckets, n_total)
    )
    index = F.col("index")
    bucket_start, bucket_end = (
        ceil_div(edge * n_total, buckets) for edge in (index, index + 1)
    )
    bucket_totals = (
        ranked.withColumn("index", F.explode(bucket_indices))
        .withColumn(
            "inside", F.least(end, bucket_end) - F.greatest(start, bucket_start)
        )
        .filter(F.col("inside") > 0)
        .groupBy((index + 1).cast("int").alias("bucket"))
        .agg(
            F.sum("inside").alias("n_trips"),
            to_dollars(F.min("cents")).alias("min_amount"),
            to_dollars(F.max("cents")).alias("max_amount"),
            F.sum(F.col("inside") * F.col("cents")).alias("earned"),
        )
    )
    # These unpartitioned windows are safe because there is only one row per bucket.
    cumulative_revenue = F.sum("earned").over(Window.orderBy("bucket"))
    total_revenue = F.sum("earned").over(Window.partitionBy())
    metrics = {
        "amount": to_dollars("earned"),
        "cumulative_share": cumulative_revenue / total_revenue,
    }
    return bucket_totals.withColumns(metrics).drop("earned")
