"""Per-cab activity reports built from the meter log, which maps trips to meters.

After a reset, meters send a factory default ID, which becomes a hot key. To limit skew, trips are
first sorted per meter and hour, and only the hourly aggregates are sorted per meter.

Grouping keys are nearly unique, and rows take many times their shuffle size in a task's sorts and
hash tables. Data is therefore repartitioned before grouping, with a partition count based on the
row count. Inputs are counted and sampled first, so pass tables or projections of them.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.money import cents, to_dollars
from farebook.functions.numbers import all_not_null, floor_div
from farebook.functions.trips import MAX_TRIP_SECONDS, duration_seconds
from farebook.functions.wallclock import HOUR, from_seconds, to_seconds
from farebook.operators.joins import find_hot_keys
from farebook.operators.running import exact_quantiles, with_session_start
from farebook.schema import (
    DESTINATION,
    DROPOFF,
    METER,
    ORIGIN,
    PICKUP,
    TOTAL,
    TRIP_KEY,
    VENDOR,
)

MAX_BREAK_SECONDS = 4 * HOUR

ROWS_PER_TASK = 500_000


def shifts(
    meter_log: DataFrame, trips: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each meter's trips into shifts with trip count, hired and idle time, and revenue.

    A shift ends when the cab is idle for more than ``max_break_seconds``. Overlapping trip time is
    counted once. Revenue is summed over all ``trips`` records that match a logged trip key.
    """
    n_tasks = _estimate_task_count(meter_log, trips)
    bills = _preaggregate_hot_keys(
        trips.select(*TRIP_KEY, cents(TOTAL).alias("cents")), _revenue_by_trip
    )
    revenue = _revenue_by_trip(
        _filter_valid_trips(bills).repartition(n_tasks, *TRIP_KEY)
    )
    metered_trips = (
        _get_metered_trips(meter_log).repartition(n_tasks, *TRIP_KEY).distinct()
    )
    rides = _with_time_bounds(
        metered_trips.join(revenue, list(TRIP_KEY), "left")
    ).repartition(n_tasks, METER, "hour")
    hourly_intervals = _merge_intervals(
        rides.withColumn("n_trips", F.lit(1)), [METER, "hour"], 0
    )
    hired_intervals = _merge_intervals(
        hourly_intervals.repartition(n_tasks, METER), [METER], 0
    )
    shift_intervals = _merge_intervals(hired_intervals, [METER], max_break_seconds)
    return shift_intervals.select(
        METER,
        from_seconds("first").alias("shift_start"),
        from_seconds("last").alias("shift_end"),
        "n_trips",
        F.col("covered").cast("double").alias("hired_seconds"),
        (F.col("last") - F.col("first") - F.col("covered"))
        .cast("double")
        .alias("idle_seconds"),
        to_dollars("cents").alias("amount"),
    )


def empty_moves(
    meter_log: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Aggregate empty moves and their idle time by drop-off zone and next pickup zone.

    A move is the gap between two consecutive trips on a meter. Overlapping trips and gaps longer
    than ``max_break_seconds`` do not count as moves.
    """
    ride = F.struct("first", "last", ORIGIN, DESTINATION, VENDOR).alias("ride")
    n_tasks = _estimate_task_count(meter_log)
    metered_trips = (
        _with_time_bounds(_get_metered_trips(meter_log))
        .repartition(n_tasks, METER, "hour")
        .distinct()
    )
    rides = metered_trips.select(METER, "hour", ride)
    previous_ride = F.lag("ride").over(
        Window.partitionBy(METER, "hour").orderBy("ride")
    )
    within_hour_pairs = rides.select(previous_ride.alias("before"), "ride")
    hourly_bounds = rides.groupBy(METER, "hour").agg(
        F.min("ride").alias("ride"), F.max("ride").alias("end")
    )
    cross_hour_pairs = hourly_bounds.repartition(n_tasks, METER).select(
        F.lag("end").over(Window.partitionBy(METER).orderBy("hour")), "ride"
    )

    moves = within_hour_pairs.union(cross_hour_pairs).select(
        F.col("before")[DESTINATION].alias("from_zone"),
        F.col("ride")[ORIGIN].alias("to_zone"),
        (F.col("ride.first") - F.col("before.last")).alias("idle"),
    )
    idle = F.col("idle")
    route = ["from_zone", "to_zone"]
    valid_moves = moves.filter(idle.between(0, max_break_seconds))
    n_moves = F.col("n_values")
    return exact_quantiles(
        valid_moves, route, idle, {"median": (1, 2)}, few_values=True
    ).select(
        *route,
        n_moves.alias("n_moves"),
        (n_moves / F.sum(n_moves).over(Window.partitionBy("from_zone"))).alias(
            "share_of_zone"
        ),
        F.rint(F.col("mean") * n_moves).alias("idle_seconds"),
        F.col("median").cast("double").alias("median_idle_seconds"),
    )


def _estimate_task_count(*tables: DataFrame) -> int:
    """Return a task count that uses every core and caps tasks at about :data:`ROWS_PER_TASK`."""
    n_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores, math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)
    )


def _preaggregate_hot_keys(
    records: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to rows with hot trip keys to reduce skew; leave other rows unchanged."""
    key_hash = F.xxhash64(*TRIP_KEY)
    hot_keys = find_hot_keys(records, key_hash)
    if not hot_keys:
        return records
    is_hot = key_hash.isin(list(hot_keys))
    return records.filter(~is_hot).unionByName(aggregate(records.filter(is_hot)))


def _revenue_by_trip(bills: DataFrame) -> DataFrame:
    return bills.groupBy(*TRIP_KEY).agg(F.sum("cents").alias("cents"))


def _filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep records with a complete trip key and a valid duration."""
    return trips.filter(
        all_not_null(TRIP_KEY) & duration_seconds().between(1, MAX_TRIP_SECONDS)
    )


def _get_metered_trips(meter_log: DataFrame) -> DataFrame:
    """Return valid trips with a meter ID. Only hot keys are deduplicated."""
    records = _preaggregate_hot_keys(
        meter_log.select(METER, *TRIP_KEY), lambda df: df.distinct()
    )
    return _filter_valid_trips(records).filter(F.col(METER).isNotNull())


def _with_time_bounds(rides: DataFrame) -> DataFrame:
    start = to_seconds(PICKUP)
    return rides.withColumns(
        {"first": start, "last": to_seconds(DROPOFF), "hour": floor_div(start, HOUR)}
    )


def _merge_intervals(
    spans: DataFrame, group_keys: list[str], max_gap_seconds: int
) -> DataFrame:
    """Merge intervals at most ``max_gap_seconds`` apart, summing their durations as ``covered``."""
    return (
        with_session_start(spans, group_keys, max_gap_seconds)
        .groupBy(*group_keys, "run_start")
        .agg(
            F.max("last").alias("last"),
            F.sum(F.col("last") - F.col("first")).alias("covered"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("cents").alias("cents"),
        )
        .withColumnRenamed("run_start", "first")
    )
