"""Zone clustering by hourly demand profile (k-means on hourly shares of pickups).

MLlib's k-means initialization depends on partitioning and may leave clusters empty. This version is
deterministic and has no empty clusters. Only the centroids are collected to the driver.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import all_not_null
from farebook.schema import ORIGIN, PICKUP
from farebook.sources.scratch import stash

_HOURS = range(24)

# Distances below this are treated as floating-point error.
_EPSILON = 1e-12

Centroids = Sequence[Sequence[float]]


def build_hourly_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Build a ``profile`` of 24 hourly shares for each zone with at least ``min_trips`` pickups."""
    n_trips = F.sum("n")
    shares = [
        F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)) / n_trips
        for h in _HOURS
    ]
    return (
        trips.filter(all_not_null([ORIGIN, PICKUP]))
        .groupBy(ORIGIN, F.hour(PICKUP).alias("hour"))
        .agg(F.count("*").alias("n"))
        .groupBy(ORIGIN)
        .agg(n_trips.alias("n_trips"), F.array(*shares).alias("profile"))
        .filter(F.col("n_trips") >= min_trips)
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Return each zone's cluster id (the cluster's lowest zone id) and distance to the centroid.

    Produces ``k`` clusters, or one per distinct profile if there are fewer. Lloyd's algorithm runs
    until the cluster assignments stop changing.
    """
    profiles = stash(profiles)
    centroids, cluster_ids = [], []
    while True:
        centroids = _seed_missing_centroids(profiles, centroids, k)
        new_centroids, cluster_ids = _compute_centroids(profiles, centroids)
        if _centroids_match(new_centroids, centroids):
            break
        centroids = new_centroids
    nearest = _nearest_centroid(centroids)
    return profiles.select(
        ORIGIN,
        "n_trips",
        F.lit(cluster_ids).cast("array<bigint>")[nearest["index"]].alias("cluster_id"),
        nearest["distance"].alias("distance"),
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``distance`` and ``index`` of the centroid closest to the row's profile."""

    def distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        sum_squares = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.sqrt(sum_squares).alias("distance"), index.alias("index"))

    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroids_col, distance_to))


def _seed_missing_centroids(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids up to a total of ``k``, each at the profile farthest from the existing ones.

    Squared distance is weighted by trip count, as outlier profiles are noise from low-volume zones.
    """
    while len(centroids) < k:
        distance = F.coalesce(_nearest_centroid(centroids)["distance"], F.lit(1.0))
        sort_key = F.struct(distance * distance * F.col("n_trips"), ORIGIN)
        seed = (
            profiles.filter(distance > _EPSILON)
            .agg(F.max_by("profile", sort_key))
            .first()[0]
        )
        if seed is None:
            break
        centroids = [*centroids, seed]
    return centroids


def _compute_centroids(
    profiles: DataFrame, centroids: Centroids
) -> tuple[Centroids, list[int]]:
    """Return the mean profile and lowest zone id of each cluster, dropping empty clusters."""
    clusters = (
        profiles.groupBy(_nearest_centroid(centroids)["index"].alias("index"))
        .agg(
            F.array(*[F.avg(F.get("profile", hour)) for hour in _HOURS]), F.min(ORIGIN)
        )
        .collect()
    )
    clusters.sort()
    return [mean for _, mean, _ in clusters], [
        cluster_id for _, _, cluster_id in clusters
    ]


def _centroids_match(left: Centroids, right: Centroids) -> bool:
    return len(left) == len(right) and all(
        math.dist(a, b) <= _EPSILON for a, b in zip(left, right)
    )
