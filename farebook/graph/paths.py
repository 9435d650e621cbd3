"""All-pairs shortest travel times between zones, based on observed trip routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import trunc_div
from farebook.functions.trips import duration_seconds, has_plausible_duration
from farebook.operators.running import exact_quantiles
from farebook.schema import DESTINATION, ORIGIN, ROUTE
from farebook.session import get_shuffle_partitions
from farebook.sources.scratch import release, materialize_with_metrics

# A path costs this much per second plus 1 per leg, so one min() compares time, then leg count.
_COST_PER_SECOND = 1 << 24


def compute_median_leg_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the lower median ``seconds`` for each zone pair with at least ``min_trips`` trips."""
    valid_trips = trips.filter(
        (F.col(ORIGIN) != F.col(DESTINATION)) & has_plausible_duration()
    )
    return (
        exact_quantiles(
            valid_trips, ROUTE, duration_seconds(), {"seconds": (1, 2)}, few_values=True
        )
        .filter(F.col("n_values") >= min_trips)
        .select(
            F.col(ORIGIN).alias("from_zone"),
            F.col(DESTINATION).alias("to_zone"),
            "seconds",
        )
    )


def compute_shortest_times(legs: DataFrame) -> DataFrame:
    """Compute the minimum ``seconds`` for each connected zone pair, breaking ties by fewest legs.

    Uses path doubling: a shortest path of k + 1 to 2k legs is a shortest path of exactly k legs
    followed by one of at most k. Each join extends only the k-leg paths and doubles k, stopping
    when no shortest path has k legs.
    """
    n_legs = F.col("cost") % _COST_PER_SECOND
    cost = F.col("seconds") * _COST_PER_SECOND + 1
    paths = legs.select("from_zone", "to_zone", cost.alias("cost"))
    max_legs = 1
    to_release = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, n_longest=F.count_if(n_legs == max_legs)
        )
        release(*to_release)
        to_release = [paths]
        if not metrics["n_longest"]:
            break
        # Repartition explicitly: the join fans out, so input size understates the parallelism needed.
        prefixes = paths.filter(n_legs == max_legs).repartition(
            get_shuffle_partitions(legs), "from_zone"
        )
        extended = (
            prefixes.toDF("from_zone", "via", "head")
            .join(paths.toDF("via", "to_zone", "tail"), "via")
            .filter(F.col("from_zone") != F.col("to_zone"))
            .select(
                "from_zone", "to_zone", (F.col("head") + F.col("tail")).alias("cost")
            )
        )
        paths = (
            paths.union(extended)
            .groupBy("from_zone", "to_zone")
            .agg(F.min("cost").alias("cost"))
        )
        max_legs *= 2
    return paths.select(
        "from_zone",
        "to_zone",
        trunc_div("cost", _COST_PER_SECOND).cast("double").alias("seconds"),
        n_legs.cast("int").alias("n_legs"),
    )
