"""Named queries that run the graph algorithms on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farebook.graph import communities, paths, rank
from farebook.sources.dataset import taxi_zones, yellow_trips


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank score, weighted by trip count."""
    return rank.compute_zone_pagerank(yellow_trips(spark, data_dir))


def zone_shortest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs with no direct trips."""
    return paths.compute_shortest_times(
        paths.compute_median_leg_times(yellow_trips(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection on the trip graph."""
    return communities.detect_zone_communities(
        yellow_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
