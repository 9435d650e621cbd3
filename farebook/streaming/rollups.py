"""Streaming aggregations: daily totals, sliding hourly windows and pickup sessions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebook.functions.money import to_dollars, sum_cents, sum_dollars
from farebook.functions.numbers import all_not_null, floor_div
from farebook.functions.wallclock import HOUR, MINUTE, from_seconds, to_seconds
from farebook.operators.running import with_session_start
from farebook.operators.zones import zone_lookup
from farebook.schema import MONTH, ORIGIN, PICKUP, TOTAL, to_ddl
from farebook.sources.months import in_months
from farebook.sources.parquet import empty_table, read_or_empty
from farebook.sources.warehouse import WarehouseTable
from farebook.streaming.state import (
    TRIP_DATE,
    MergingSink,
    claim_table,
    for_each_batch,
    with_trip_date,
)

SESSION_GAP_SECONDS = 15 * MINUTE

_WINDOW_SCHEMA = {
    "borough": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "n_trips": "bigint",
    "amount": "double",
}

_SESSION_SCHEMA = dict.fromkeys((ORIGIN, "first", "last", "n_trips", "cents"), "bigint")


def keep_daily_totals(
    trips: DataFrame, table: WarehouseTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the trip count and total amount for each (month, day) that a batch updates.

    These running totals are small enough for Spark's state store: 31 rows per month at most.
    """

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, [MONTH, "day"], "left_anti").unionByName(updates)

    spark = trips.sparkSession
    totals = (
        trips.filter(F.col(PICKUP).isNotNull())
        .groupBy(MONTH, F.dayofmonth(PICKUP).alias("day"))
        .agg(
            F.count("*").alias("n_trips"), sum_dollars(TOTAL).alias("sum_amount_by_day")
        )
    )
    table.create_if_missing(empty_table(spark, totals.schema))
    claim_table(spark, checkpoint, table)
    sink = MergingSink(
        spark,
        checkpoint,
        MONTH,
        upsert,
        read=lambda months: table.read().filter(in_months(months)),
        publish=table.replace_months,
    )
    return for_each_batch(totals, checkpoint, sink)


def keep_borough_windows(
    trips: DataFrame,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
) -> DataStreamWriter:
    """Maintain pickup counts and revenue per borough in windows of ``length`` wall-clock seconds.

    A window starts every ``slide`` seconds and is never finalized, so the output table holds the
    state and each batch is merged into it. Pickups are pre-aggregated by zone and time bucket; only
    those aggregates are joined to the zone lookup and expanded into the overlapping windows.
    """
    bucket_seconds = math.gcd(length, slide)

    def merge_window_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("borough", "window_start", "window_end", TRIP_DATE)
            .agg(
                F.sum("n_trips").alias("n_trips"), sum_dollars("amount").alias("amount")
            )
            .hint("rebalance", TRIP_DATE)
        )

    spark = trips.sparkSession
    sink = MergingSink.by_date(
        spark, checkpoint, merge_window_totals, table, _WINDOW_SCHEMA
    )

    def process_batch(pickups: DataFrame, batch_id: int) -> None:
        window_totals = (
            pickups.groupBy(
                ORIGIN, floor_div(to_seconds(PICKUP), bucket_seconds).alias("step")
            )
            .agg(F.count("*").alias("n_trips"), sum_cents(TOTAL).alias("cents"))
            .join(zone_lookup(zones, ORIGIN, borough="borough"), ORIGIN, "left")
            .withColumn("time", from_seconds(F.col("step") * bucket_seconds))
            .groupBy(
                "borough", F.window("time", f"{length} seconds", f"{slide} seconds")
            )
            .agg(
                F.sum("n_trips").alias("n_trips"),
                to_dollars(F.sum("cents")).alias("amount"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        sink(with_trip_date(window_totals, "window_start"), batch_id)

    valid_pickups = trips.filter(F.col(PICKUP).isNotNull()).select(
        ORIGIN, PICKUP, TOTAL
    )
    return for_each_batch(valid_pickups, checkpoint, process_batch)


def read_borough_windows(spark: SparkSession, table: str) -> DataFrame:
    """Read the current totals, one row per borough and window with at least one pickup."""
    return read_or_empty(spark, table, to_ddl(_WINDOW_SCHEMA))


def keep_zone_spells(
    trips: DataFrame, table: str, checkpoint: str, max_pause: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Maintain each zone's sessions: sequences of pickups at most ``max_pause`` seconds apart.

    Spark's session windows need a watermark, after which a late pickup can no longer merge two
    sessions, so the output table holds the state instead. Each batch is pre-aggregated into time
    buckets too short to contain a session gap, so the work per zone depends on the time range
    covered rather than on the number of pickups.

    A session may last for months, so it is stored as one partial session per date, and a batch
    rewrites only the date partitions it has pickups in. :func:`read_zone_sessions` merges the
    partial sessions.
    """

    def merge_daily_sessions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        daily_sessions = _merge_sessions(
            existing.unionByName(updates), [TRIP_DATE, ORIGIN], max_pause
        )
        return daily_sessions.hint("rebalance", TRIP_DATE)

    sink = MergingSink.by_date(
        trips.sparkSession, checkpoint, merge_daily_sessions, table, _SESSION_SCHEMA
    )

    def process_batch(pickups: DataFrame, batch_id: int) -> None:
        time_bucket = floor_div(to_seconds(PICKUP), max_pause + 1).alias("slot")
        partial_sessions = pickups.groupBy(TRIP_DATE, ORIGIN, time_bucket).agg(
            to_seconds(F.min(PICKUP)).alias("first"),
            to_seconds(F.max(PICKUP)).alias("last"),
            F.count("*").alias("n_trips"),
            sum_cents(TOTAL).alias("cents"),
        )
        sink(partial_sessions.drop("slot"), batch_id)

    valid_pickups = trips.filter(all_not_null([ORIGIN, PICKUP])).select(
        ORIGIN, PICKUP, TOTAL
    )
    return for_each_batch(
        with_trip_date(valid_pickups, PICKUP), checkpoint, process_batch
    )


def read_zone_sessions(
    spark: SparkSession, table: str, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Read all sessions, including open ones. ``max_pause`` must match the stream's value."""
    return _merge_sessions(
        read_or_empty(spark, table, to_ddl(_SESSION_SCHEMA)), [ORIGIN], max_pause
    ).select(
        ORIGIN,
        from_seconds("first").alias("first_pickup"),
        from_seconds("last").alias("last_pickup"),
        "n_trips",
        to_dollars("cents").alias("amount"),
    )


def _merge_sessions(
    partial_sessions: DataFrame, group_cols: Sequence[str], max_pause: int
) -> DataFrame:
    return (
        with_session_start(partial_sessions, group_cols, max_pause)
        .groupBy(*group_cols, F.col("run_start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("cents").alias("cents"),
        )
    )
