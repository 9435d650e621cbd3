"""Reports on overlapping and consecutive trips.

Self-joins would compare all pairs in a busy zone, so these reports use a sweep line partitioned by
day. Aggregating events per second limits even a skewed day to one or two rows per second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import all_not_null, floor_div, trunc_div
from farebook.functions.trips import duration_seconds
from farebook.functions.wallclock import DAY, HOUR, from_seconds, to_seconds
from farebook.reports.demand import zone_events
from farebook.schema import DROPOFF, ORIGIN, PICKUP, ROUTE, TRIP_KEY

# Above one pickup and one drop-off per second, aggregating by second always reduces a day's rows.
HOT_DAY_EVENT_THRESHOLD = 2 * DAY

# Maximum number of hot days in an IN filter. Above this, all days are aggregated per second.
MOST_CROWDED_DAYS = 10_000

# Expected number of sampled events for a day at the hot-day threshold.
_HOT_DAY_SAMPLE_ROWS = 100


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and the time it is first reached.

    Duplicates and refunds of a trip count once, and trips longer than a day are excluded. Intervals
    are half-open, so a trip that ends as another begins doesn't overlap it.
    """
    start = to_seconds(PICKUP)
    end = to_seconds(DROPOFF)
    midnight = floor_div(end, DAY) * DAY
    # A trip that crosses midnight emits another start event at midnight, so dates are independent.
    increment, decrement = F.lit(1), F.lit(-1)
    deltas = F.stack(
        F.lit(3),
        start,
        increment,
        F.when(midnight > start, midnight),
        increment,
        end,
        decrement,
    )
    day_window = Window.partitionBy("day").orderBy("second")
    peak_at = from_seconds(
        F.min_by("second", F.col("second") - F.col("under_way") * DAY)
    )
    return (
        trips.filter(duration_seconds().between(1, DAY))
        .select(*TRIP_KEY)
        .distinct()
        .select(deltas.alias("second", "step"))
        .filter(F.col("second").isNotNull())
        .groupBy("second")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", floor_div("second", DAY))
        .withColumn("under_way", F.sum("step").over(day_window))
        .filter(F.col("under_way") > 0)
        .groupBy("day")
        .agg(F.max("under_way").alias("peak_trips"), peak_at.alias("peak_at"))
        .select(
            F.col("peak_at").cast("date").alias("trip_date"), "peak_trips", "peak_at"
        )
    )


def next_pickup_wait(trips: DataFrame, max_wait_seconds: int = HOUR) -> DataFrame:
    """Compute the wait from a drop-off to the zone's next strictly later pickup, by zone and hour.

    A drop-off with no pickup within ``max_wait_seconds`` is counted, but has no wait time. This
    eagerly samples ``trips`` to detect hot days, so pass a table or a projection of one.
    """
    second = F.col("second")
    is_pickup = F.col("is_pickup")
    n = F.col("n")
    # Replicate each pickup into the earlier day partitions whose last drop-offs it may match.
    days = _days_between(
        F.when(is_pickup, second - max_wait_seconds).otherwise(second), second
    )
    events = zone_events(trips).withColumn("day", F.explode(days))
    # Drop-offs sort before pickups in the same second, so their frame excludes those pickups.
    lookahead_window = Window.partitionBy("locationid", "day").orderBy(
        second.desc(), n.desc()
    )
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    next_pickup = F.min(F.when(n == 0, second)).over(lookahead_window)
    wait = F.when(F.col("wait") <= max_wait_seconds, F.col("wait"))
    n_matched = F.sum(F.when(wait.isNotNull(), n).otherwise(0))
    return (
        _preaggregate_hot_days(events)
        # Repartition explicitly; the window's own shuffle would include each pickup time twice.
        .repartition("locationid", "day")
        .withColumn("wait", next_pickup - second)
        .filter(n > 0)
        .groupBy("locationid", F.hour(from_seconds(second)).alias("dropoff_hour"))
        .agg(
            F.sum("n").alias("n_dropoffs"),
            n_matched.alias("n_matched"),
            F.try_divide(F.sum(wait * n), n_matched).alias("mean_wait_seconds"),
            F.max(wait).cast("double").alias("max_wait_seconds"),
        )
    )


def shareable_trips(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count same-route trip pairs that start at most ``max_gap_seconds`` apart, per pickup zone.

    Duplicates and refunds of a trip count once. Pairs are counted from differences of a running
    total and are never materialized.
    """
    second, n = F.col("second"), F.col("n")
    route_window = Window.partitionBy(*ROUTE, "day").orderBy(second)

    def count_up_to(offset: int) -> Column:
        frame = route_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(n).over(frame), F.lit(0))

    n_too_early = count_up_to(-max_gap_seconds - 1)
    nearby_counts = {
        "n_earlier": count_up_to(-1) - n_too_early,
        "n_near": count_up_to(max_gap_seconds) - n_too_early,
    }
    n_shareable = F.sum(F.when(F.col("n_near") > 1, n).otherwise(0))
    return (
        trips.filter(all_not_null(TRIP_KEY))
        .select(*TRIP_KEY)
        .distinct()
        .withColumn("second", to_seconds(PICKUP))
        # Replicate pickups near midnight into the adjacent day, but count them only in their own.
        .withColumn(
            "day",
            F.explode(
                _days_between(second - max_gap_seconds, second + max_gap_seconds)
            ),
        )
        .groupBy(*ROUTE, "day", second)
        .agg(F.count("*").alias("n"))
        .withColumns(nearby_counts)
        .filter(F.col("day") == floor_div(second, DAY))
        .groupBy(ORIGIN)
        .agg(
            F.sum(n).alias("n_trips"),
            F.sum(n * F.col("n_earlier") + trunc_div(n * (n - 1), 2)).alias("n_pairs"),
            n_shareable.alias("n_shareable"),
            (n_shareable / F.sum(n)).alias("shareable_share"),
        )
    )


def _preaggregate_hot_days(events: DataFrame) -> DataFrame:
    """Add a drop-off count ``n`` (0 for pickups) and pre-aggregate hot (zone, day) keys.

    Few events in a zone share a second, so pre-aggregation is only worth the shuffle for hot keys.
    For those, it prevents a burst of duplicate records from skewing a single task.
    """
    zone_day_key = F.xxhash64("locationid", "day")
    sampled = events.sample(_HOT_DAY_SAMPLE_ROWS / HOT_DAY_EVENT_THRESHOLD, seed=0)
    counts = (
        sampled.groupBy(zone_day_key)
        .count()
        .filter(F.col("count") >= _HOT_DAY_SAMPLE_ROWS)
    )
    hot_keys = [key for key, _ in counts.take(MOST_CROWDED_DAYS + 1)]

    weighted_events = events.withColumn("n", (~F.col("is_pickup")).cast("bigint"))
    if not hot_keys:
        return weighted_events
    is_hot = (
        zone_day_key.isin(hot_keys)
        if len(hot_keys) <= MOST_CROWDED_DAYS
        else F.lit(True)
    )
    aggregated = (
        weighted_events.filter(is_hot)
        .groupBy(*events.columns)
        .agg(F.sum("n").alias("n"))
    )
    return weighted_events.filter(~is_hot).unionByName(aggregated)


def _days_between(first_second: Column, last_second: Column) -> Column:
    return F.sequence(floor_div(first_second, DAY), floor_div(last_second, DAY))
