"""Replay the tables in a data directory through each streaming job, restarting between batches.

Each function returns the job's output after all input has been processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farebook.schema import MONTH, ORIGIN, PICKUP, REQUIRED_COLUMNS, TOTAL, TRIP_KEY
from farebook.sources import dataset
from farebook.sources.scratch import create_scratch_dir, unique_name
from farebook.sources.warehouse import CatalogTable
from farebook.streaming import amendments, intake, rollups
from farebook.streaming.feeds import read_amendment_stream, replay, read_trip_stream


def _replay_trips(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[DataFrame, str, str], DataStreamWriter],
    *columns: str,
) -> str:
    """Replay ``columns`` through ``make_job(trips, output, checkpoint)``; return ``output``."""
    root = create_scratch_dir(spark, "stream")
    landing, output, checkpoint = (
        f"{root}/{name}" for name in ("landing", "output", "checkpoint")
    )
    feeds = {landing: dataset.yellow_trips(spark, data_dir).select(*columns)}
    replay(
        spark,
        feeds,
        lambda: make_job(read_trip_stream(spark, landing), output, checkpoint),
    )
    return output


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip files as they arrive and return the contents of the transform zone."""
    zone_path = _replay_trips(
        spark, data_dir, intake.clean_continuously, *REQUIRED_COLUMNS, MONTH
    )
    return intake.read_cleaned(spark, zone_path)


def stream_mixed_schema_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two fleets with different column names and types into a single trip table."""
    root = create_scratch_dir(spark, "stream")
    trips_by_fleet = {
        "yellow": dataset.yellow_trips(spark, data_dir),
        "green": dataset.green_trips(spark, data_dir),
    }

    def make_job() -> DataStreamWriter:
        fleet_streams = {
            fleet: read_trip_stream(
                spark, f"{root}/{fleet}", schema=df.schema, fleet=fleet
            )
            for fleet, df in trips_by_fleet.items()
        }
        return intake.clean_fleets(
            fleet_streams, f"{root}/output", f"{root}/checkpoint"
        )

    replay(
        spark, {f"{root}/{fleet}": df for fleet, df in trips_by_fleet.items()}, make_job
    )
    return intake.read_fleets(spark, f"{root}/output")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills deduplicated across all input files."""
    table_path = _replay_trips(
        spark, data_dir, intake.dedupe_bills, *intake.BILL_SCHEMA
    )
    return intake.read_bills(spark, table_path)


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time totals and late-arrival adjustments per pickup date."""
    root = _replay_trips(spark, data_dir, intake.route_by_lateness, "*")
    return intake.summarize_late_arrivals(spark, root)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's daily totals, updated incrementally as trip files arrive."""
    table = CatalogTable(
        spark, unique_name("daily_totals"), create_scratch_dir(spark, "warehouse")
    )

    def make_job(trips: DataFrame, _: str, checkpoint: str) -> DataStreamWriter:
        return rollups.keep_daily_totals(trips, table, checkpoint)

    _replay_trips(spark, data_dir, make_job, MONTH, PICKUP, TOTAL)
    return table.read().select(MONTH, "day", "n_trips", "sum_amount_by_day")


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per borough in one-hour windows sliding every 15 minutes."""
    zones = dataset.taxi_zones(spark, data_dir)

    def make_job(
        trips: DataFrame, table_path: str, checkpoint: str
    ) -> DataStreamWriter:
        return rollups.keep_borough_windows(trips, zones, table_path, checkpoint)

    table_path = _replay_trips(spark, data_dir, make_job, ORIGIN, PICKUP, TOTAL)
    return rollups.read_borough_windows(spark, table_path)


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup session windows for each zone."""
    table_path = _replay_trips(
        spark, data_dir, rollups.keep_zone_spells, ORIGIN, PICKUP, TOTAL
    )
    return rollups.read_zone_sessions(spark, table_path)


def stream_amendment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest amendment for each amended trip."""
    root = create_scratch_dir(spark, "stream")
    landing = f"{root}/landing"
    table_path = f"{root}/output"

    def make_job() -> DataStreamWriter:
        changes = read_amendment_stream(spark, landing)
        return amendments.keep_current_amendments(
            changes, table_path, f"{root}/checkpoint"
        )

    replay(spark, {landing: dataset.trip_amendments(spark, data_dir)}, make_job)
    return amendments.read_current_amendments(spark, table_path)


def stream_amendment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each amendment to the trips it amends, flagging amendments with no match."""
    root = create_scratch_dir(spark, "stream")
    trip_landing = f"{root}/trips"
    change_landing = f"{root}/amendments"
    output = f"{root}/output"

    def make_job() -> DataStreamWriter:
        trips = read_trip_stream(spark, trip_landing)
        changes = read_amendment_stream(spark, change_landing)
        return amendments.pair_amendments(trips, changes, output, f"{root}/checkpoint")

    feeds = {
        trip_landing: dataset.yellow_trips(spark, data_dir).select(
            *TRIP_KEY, MONTH, TOTAL
        ),
        change_landing: dataset.trip_amendments(spark, data_dir),
    }
    replay(spark, feeds, make_job)
    return amendments.read_amendment_pairs(spark, output)
