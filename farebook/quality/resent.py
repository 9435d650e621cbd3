"""Near-duplicate detection for trips resent with timestamps shifted by a few seconds.

Records are blocked by vendor and route, then bucketed into a grid by pickup and drop-off time.
Cells are small enough that all records within a cell match. Only adjacent cells need comparing,
so the connected-components graph has at most four edges per cell regardless of record density.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import all_not_null, floor_div
from farebook.functions.wallclock import HOUR, from_seconds, to_seconds
from farebook.operators.components import connected_components
from farebook.operators.joins import join_summary
from farebook.schema import DROPOFF, PICKUP, ROUTE, TRIP_KEY, VENDOR
from farebook.sources.scratch import stash

_BLOCKING_KEY = (VENDOR, *ROUTE)
_CELL_KEY = ("x", "y", *_BLOCKING_KEY)

# These four of a cell's eight neighbours cover every pair of adjacent cells exactly once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def cluster_near_duplicates(trips: DataFrame, tolerance: int = 5) -> DataFrame:
    """Return each distinct near-duplicate trip key with its cluster's canonical timestamps.

    Keys match if they share a vendor and route and both timestamps are within ``tolerance``
    seconds. Clustering is transitive. The canonical key has the earliest pickup, then drop-off.
    """
    keys = (
        trips.filter(all_not_null(TRIP_KEY))
        .select(
            *_BLOCKING_KEY,
            to_seconds(PICKUP).alias("start"),
            to_seconds(DROPOFF).alias("end"),
        )
        .distinct()
    )
    cell_size = tolerance + 1
    cells = stash(
        _drop_isolated_keys(keys, tolerance)
        .groupBy(
            *_BLOCKING_KEY,
            floor_div("start", cell_size).alias("x"),
            floor_div("end", cell_size).alias("y"),
        )
        .agg(F.collect_list(F.struct("start", "end")).alias("times"))
    )
    components = connected_components(_find_linked_cells(cells, tolerance))
    members = stash(
        cells.join(components.select("node.*", "component"), list(_CELL_KEY), "left")
        .filter(F.col("component").isNotNull() | (F.size("times") > 1))
        .select(F.coalesce("component", F.struct(*_CELL_KEY)).alias("cluster"), "times")
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.array_min("times")).alias("kept"),
        F.sum(F.size("times")).alias("cluster_size"),
    )
    return (
        join_summary(members, clusters, ["cluster"])
        .select("cluster.*", "kept", "cluster_size", F.inline("times"))
        .select(
            VENDOR,
            from_seconds("start").alias(PICKUP),
            from_seconds("end").alias(DROPOFF),
            *ROUTE,
            from_seconds("kept.start").alias("kept_pickup"),
            from_seconds("kept.end").alias("kept_dropoff"),
            "cluster_size",
        )
    )


def _drop_isolated_keys(keys: DataFrame, tolerance: int) -> DataFrame:
    """Prune keys that cannot have a match, which removes nearly all keys with a single sort.

    The window is also partitioned by pickup and drop-off hour to limit skew on busy routes. Keys
    near an hour boundary are kept because their match may be in an adjacent partition.
    """
    window = Window.partitionBy(*_BLOCKING_KEY, "start_hour", "end_hour").orderBy(
        "start"
    )
    start = F.col("start")
    nearest_gap = F.least(
        start - F.lag(start).over(window), F.lead(start).over(window) - start
    )

    def is_near_boundary(name: str) -> Column:
        return F.pmod(F.col(name) + tolerance, F.lit(HOUR)) < 2 * tolerance

    return (
        keys.withColumns(
            {f"{name}_hour": floor_div(name, HOUR) for name in ("start", "end")}
        )
        .withColumn("nearest", nearest_gap)
        .filter(
            (F.col("nearest") <= tolerance)
            | is_near_boundary("start")
            | is_near_boundary("end")
        )
    )


def _find_linked_cells(cells: DataFrame, tolerance: int) -> DataFrame:
    """Return edges ``(a, b)`` between adjacent cells with at least one matching pair of keys."""
    x, y = F.col("x"), F.col("y")
    neighbours = [
        F.struct((x + dx).alias("x"), (y + dy).alias("y"))
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    ]

    def is_match(left: Column, right: Column) -> Column:
        time_diffs = [F.abs(left[field] - right[field]) for field in ("start", "end")]
        return F.greatest(*time_diffs) <= tolerance

    def has_match_in_neighbour(left: Column) -> Column:
        return F.exists("other_times", lambda right: is_match(left, right))

    return (
        cells.select(
            F.struct(*_CELL_KEY).alias("a"),
            "times",
            *_BLOCKING_KEY,
            F.inline(F.array(*neighbours)),
        )
        .join(cells.withColumnRenamed("times", "other_times"), list(_CELL_KEY))
        .filter(F.exists("times", has_match_in_neighbour))
        .select("a", F.struct(*_CELL_KEY).alias("b"))
    )
