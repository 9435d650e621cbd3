"""Tests for the streaming jobs across micro-batches, restarts and failures."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from farebook.schema import AMENDMENT_SCHEMA, RAW_TRIP_SCHEMA, REQUIRED_COLUMNS, to_ddl
from farebook.sources.dataset import taxi_zones
from farebook.sources.parquet import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    unsorted_writes,
    write_table,
)
from farebook.sources.scratch import unique_name
from farebook.sources.warehouse import CatalogTable
from farebook.streaming import amendments, feeds, intake, rollups, state
from farebook.streaming.feeds import read_amendment_stream, drain, read_trip_stream
from tests.support import (
    NAN,
    NO_BROADCAST_CONF,
    make_amendment,
    list_parquet_files,
    make_df,
    rows,
    settings,
    collect_stage_metrics,
    make_trip,
    write_file,
)


class LandingDirectory:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, directory, columns=RAW_TRIP_SCHEMA):
        directory.mkdir()
        self.path, self.columns = str(directory), columns

    def deliver(self, *records):
        return write_file(
            f"{self.path}/{unique_name('part')}.parquet", records, self.columns
        )


@pytest.fixture
def trips(tmp_path):
    return LandingDirectory(tmp_path / "trips")


@pytest.fixture
def changes(tmp_path):
    return LandingDirectory(tmp_path / "amendments", AMENDMENT_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def test_restart_cleans_only_new_files(spark, trips, output, checkpoint):
    def run():
        drain(
            intake.clean_continuously(
                read_trip_stream(spark, trips.path), output, checkpoint
            )
        )
        return intake.read_cleaned(spark, output).count()

    trips.deliver(make_trip(), make_trip())
    assert run() == run() == 2
    trips.deliver(make_trip())
    assert run() == 3
    # A file copied from an archive keeps its old modification time.
    os.utime(trips.deliver(make_trip()), (10**9, 10**9))
    assert run() == 4


def test_missing_file_month_column_requires_month_in_path(
    spark, trips, output, checkpoint
):
    def ingest_files(*names):
        columns = {
            name: dtype
            for name, dtype in RAW_TRIP_SCHEMA.items()
            if name != "file_month"
        }
        for name in names:
            write_file(f"{trips.path}/{name}.parquet", [make_trip()], columns)
        drain(
            intake.clean_continuously(
                read_trip_stream(spark, trips.path), output, checkpoint
            )
        )

    ingest_files(
        "2023-01/yellow_2024-02", "file_month=2024-03/part-00000-1234-05ab-c000"
    )
    assert rows(intake.read_cleaned(spark, output), "file_month") == [
        ("2024-02",),
        ("2024-03",),
    ]
    with pytest.raises(StreamingQueryException, match="no file_month .*undated"):
        ingest_files("undated")


def test_bills_are_deduplicated_across_batches(spark, trips, output, checkpoint):
    def run():
        stream = read_trip_stream(spark, trips.path, max_bytes=1)
        drain(intake.dedupe_bills(stream, output, checkpoint))
        return intake.read_bills(spark, output).count()

    trips.deliver(
        make_trip(),
        make_trip(None, total_amount=NAN),
        make_trip("2081-06-01"),
        make_trip(total_amount=0.0),
    )
    assert run() == 4
    trips.deliver(
        make_trip(file_month="2024-03"),
        make_trip(total_amount=-0.0),
        make_trip(total_amount=-10.0),
    )
    trips.deliver(make_trip(None, total_amount=-NAN), make_trip(total_amount=-10.0))
    assert run() == 5


def test_late_rows_update_daily_totals_without_rewriting_other_partitions(
    spark, trips, output, checkpoint
):
    table = CatalogTable(spark, unique_name("totals"), output)

    def run():
        drain(
            rollups.keep_daily_totals(
                read_trip_stream(spark, trips.path), table, checkpoint
            )
        )
        return rows(table.read(), "file_month", "day", "n_trips", "sum_amount_by_day")

    trips.deliver(
        make_trip(total_amount=None),
        make_trip("2024-01-16"),
        make_trip(file_month="2024-02"),
    )
    unchanged_rows = [("2024-01", 16, 1, 10.0), ("2024-02", 15, 1, 10.0)]
    assert run() == [("2024-01", 15, 1, None), *unchanged_rows]
    february_files = list_parquet_files(f"{output}/file_month=2024-02")
    trips.deliver(make_trip(total_amount=0.1))
    assert run() == [("2024-01", 15, 2, 0.1), *unchanged_rows]
    assert list_parquet_files(f"{output}/file_month=2024-02") == february_files


def test_late_pickup_merges_two_sessions(spark, trips, output, checkpoint):
    def run():
        drain(
            rollups.keep_zone_spells(
                read_trip_stream(spark, trips.path), output, checkpoint
            )
        )
        return [row[3] for row in rows(rollups.read_zone_sessions(spark, output))]

    trips.deliver(make_trip(0), make_trip(1800), make_trip(2701))
    assert run() == [1, 1, 1]
    trips.deliver(make_trip(None))
    assert run() == [1, 1, 1]
    trips.deliver(make_trip(900))
    assert run() == [3, 1]


def test_older_amendment_is_counted_but_does_not_replace_latest(
    spark, changes, output, checkpoint
):
    def run():
        stream = read_amendment_stream(spark, changes.path)
        drain(amendments.keep_current_amendments(stream, output, checkpoint))
        current_df = amendments.read_current_amendments(spark, output)
        return rows(current_df, "amendment_id", "n_amendments")

    changes.deliver(make_amendment(5, make_trip()))
    assert run() == [(5, 1)]
    changes.deliver(
        make_amendment(5, make_trip()), make_amendment(9, make_trip(), amended_at=None)
    )
    assert run() == [(5, 2)]


def test_trips_and_amendments_match_in_either_arrival_order(
    spark, trips, changes, output, checkpoint
):
    def run():
        streams = read_trip_stream(spark, trips.path), read_amendment_stream(
            spark, changes.path
        )
        drain(amendments.pair_amendments(*streams, output, checkpoint))
        return rows(
            amendments.read_amendment_pairs(spark, output), "amendment_id", "matched"
        )

    changes.deliver(make_amendment(1, make_trip()))
    assert run() == [(1, False)]
    trips.deliver(make_trip(), make_trip(60))
    assert run() == [(1, True)]
    changes.deliver(make_amendment(1, make_trip()), make_amendment(2, make_trip(60)))
    assert run() == [(1, True), (2, True)]


def count_input_rows(spark, writer):
    """Run ``writer`` and return the number of rows its tasks read from files."""
    return sum(
        stage.inputRecords()
        for stage in collect_stage_metrics(spark, lambda: drain(writer))
    )


@pytest.mark.parametrize(
    ("limits", "passes"),
    [({}, 3), (NO_BROADCAST_CONF, 4)],
    ids=["broadcast", "shuffled"],
)
def test_new_trips_are_scanned_to_store_join_and_log_but_not_to_estimate_size(
    spark, trips, changes, output, checkpoint, limits, passes
):
    def build_writer():
        streams = read_trip_stream(spark, trips.path), read_amendment_stream(
            spark, changes.path
        )
        return amendments.pair_amendments(*streams, output, checkpoint)

    changes.deliver(make_amendment(1, make_trip(1)))
    drain(build_writer())
    trips.deliver(*[make_trip(second) for second in range(1000)])
    changes.deliver(make_amendment(2, make_trip(2)))
    with settings(spark, limits):
        # A shuffle join also samples the trips to detect skewed keys.
        assert count_input_rows(spark, build_writer()) // 1000 == passes
    pairs_df = amendments.read_amendment_pairs(spark, output)
    assert rows(pairs_df, "amendment_id", "matched") == [(1, True), (2, True)]


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_amendment_join_handles_nulls_duplicates_and_empty_files(
    spark, trips, changes, output, checkpoint, limits
):
    trip = make_trip()
    null_key_trip = make_trip(vendorid=None)
    original = make_amendment(1, trip, total_amount=1.0)
    conflicting = make_amendment(1, trip, total_amount=2.0)
    batches = [
        (
            [trip, null_key_trip],
            [
                original,
                original,
                conflicting,
                make_amendment(2, null_key_trip),
                make_amendment(3, make_trip(None)),
            ],
        ),
        ([], []),
        (
            [trip, make_trip(None)],
            [original, make_amendment(4, trip, change_kind=None)],
        ),
    ]
    for trip_records, amendment_records in batches:
        trips.deliver(*trip_records)
        changes.deliver(*amendment_records)
        streams = read_trip_stream(spark, trips.path), read_amendment_stream(
            spark, changes.path
        )
        with settings(spark, limits):
            drain(amendments.pair_amendments(*streams, output, checkpoint))
    pairs_df = amendments.read_amendment_pairs(spark, output)
    assert rows(pairs_df, "amendment_id", "matched", "old_total", "new_total") == [
        *[(1, True, 10.0, 1.0)] * 2,
        *[(1, True, 10.0, 2.0)] * 2,
        (2, False, None, None),
        (3, False, None, None),
        *[(4, True, 10.0, None)] * 2,
    ]


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_deduplication_scans_stored_bills_once_and_skips_batch_size_scan(
    spark, trips, output, checkpoint, limits
):
    def build_writer():
        return intake.dedupe_bills(
            read_trip_stream(spark, trips.path), output, checkpoint
        )

    trips.deliver(*[make_trip(second) for second in range(1000)])
    drain(build_writer())
    trips.deliver(*[make_trip(second) for second in range(995, 1005)])
    with settings(spark, limits):
        # New rows are scanned three times: to store, hash and compare them.
        assert count_input_rows(spark, build_writer()) == 1000 + 3 * 10
    assert intake.read_bills(spark, output).count() == 1005


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_deduplication_handles_nulls_nans_signed_zeros_and_hash_collisions(
    spark, trips, output, checkpoint, limits
):
    null_bill = make_trip(**dict.fromkeys(intake.BILL_SCHEMA))
    initial_bills = [
        null_bill,
        make_trip(route=(1, None)),
        make_trip(total_amount=-0.0),
        make_trip(total_amount=NAN),
    ]
    duplicates = [
        *initial_bills,
        make_trip(total_amount=0.0),
        make_trip(total_amount=-NAN),
    ]
    # Hashing skips nulls, so this route's hash collides with the one above.
    new_bills = [
        make_trip(route=(None, 1)),
        make_trip(total_amount=None),
        make_trip(payment_type=None),
    ]
    for records, expected_count in [
        (initial_bills * 2, 4),
        ([], 4),
        (duplicates + new_bills * 2, 7),
    ]:
        trips.deliver(*records)
        with settings(spark, limits):
            drain(
                intake.dedupe_bills(
                    read_trip_stream(spark, trips.path), output, checkpoint
                )
            )
        assert intake.read_bills(spark, output).count() == expected_count


def test_files_are_read_with_declared_schema_then_cast(
    spark, trips, output, checkpoint
):
    file_schema = {name: RAW_TRIP_SCHEMA[name] for name in REQUIRED_COLUMNS} | {
        "passenger_count": "bigint"
    }
    write_file(
        f"{trips.path}/2024-02.parquet", [make_trip(passenger_count=3)], file_schema
    )
    stream = read_trip_stream(spark, trips.path, schema=to_ddl(file_schema))
    drain(intake.clean_continuously(stream, output, checkpoint))
    cleaned_df = intake.read_cleaned(spark, output)
    assert rows(cleaned_df, "passenger_count", "file_month") == [(3, "2024-02")]
    with pytest.raises(ValueError, match="missing required columns: mta_tax"):
        read_trip_stream(
            spark, trips.path, None, to_ddl(file_schema).replace("mta_tax", "other")
        )


@pytest.fixture
def jobs(spark, awkward_dir, trips, changes, output):
    """Return job factories that take a checkpoint path. Each batch reads one file per source."""
    trip_stream = read_trip_stream(spark, trips.path, 1)
    amendment_stream = read_amendment_stream(spark, changes.path, 1)
    table = CatalogTable(spark, unique_name("totals"), output)
    zones_df = taxi_zones(spark, awkward_dir)
    return {
        "clean": partial(intake.clean_continuously, trip_stream, output),
        "dedupe": partial(intake.dedupe_bills, trip_stream, output),
        "route": partial(intake.route_by_lateness, trip_stream, output),
        "totals": partial(rollups.keep_daily_totals, trip_stream, table),
        "windows": partial(rollups.keep_borough_windows, trip_stream, zones_df, output),
        "spells": partial(rollups.keep_zone_spells, trip_stream, output),
        "current": partial(
            amendments.keep_current_amendments, amendment_stream, output
        ),
        "pairs": partial(
            amendments.pair_amendments, trip_stream, amendment_stream, output
        ),
    }


@pytest.mark.parametrize(
    "name", "clean dedupe route totals windows spells current pairs".split()
)
def test_rejects_output_owned_by_another_stream(
    jobs, trips, changes, output, checkpoint, name
):
    trips.deliver(make_trip())
    changes.deliver(make_amendment(1, make_trip()))
    drain(jobs[name](checkpoint))
    files = list_parquet_files(output)
    with pytest.raises(ValueError, match="not the output of the stream"):
        drain(jobs[name](f"{checkpoint}_new"))
    assert files and list_parquet_files(output) == files


def count_shuffle_write_rows(spark, writer):
    """Run ``writer`` and return the number of shuffle records its tasks wrote."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_infos = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stage_ids = {
        stage_id
        for job in job_infos
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("name", ["dedupe", "spells", "current", "pairs"])
def test_shuffle_volume_per_batch_does_not_grow_with_history(
    spark, jobs, trips, changes, checkpoint, name
):
    def deliver_batch(day, zones):
        trips_by_id = {
            100 * day + zone: make_trip(f"2024-01-{day:02}", route=(zone, 1))
            for zone in zones
        }
        trips.deliver(*trips_by_id.values())
        changes.deliver(
            *[
                make_amendment(amendment_id, trip)
                for amendment_id, trip in trips_by_id.items()
            ]
        )

    def measure_shuffle_after(days):
        for day in days:
            deliver_batch(day, range(30))
        drain(jobs[name](checkpoint))
        deliver_batch(days[-1], [29, 30])
        return count_shuffle_write_rows(spark, jobs[name](checkpoint))

    early_count = measure_shuffle_after([1, 2])
    late_count = measure_shuffle_after(range(3, 21))
    assert Path(checkpoint, "commits", "21").exists()
    assert 0 < late_count <= early_count < 150


def test_trip_replay_and_routing_use_no_execution_memory(
    spark, trips, output, checkpoint
):
    def build_writer():
        return intake.route_by_lateness(
            read_trip_stream(spark, trips.path), output, checkpoint
        )

    trips_df = make_df(
        spark, [make_trip(), make_trip("2023-12-31"), make_trip(None)] * 20
    )
    stages = collect_stage_metrics(
        spark, lambda: feeds.replay(spark, {trips.path: trips_df}, build_writer)
    )
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    for name in (intake.ON_TIME, intake.LATE, intake.QUARANTINED):
        assert intake.read_routed(spark, output, name).count() == 20


def test_fleet_cleaning_uses_no_execution_memory(spark, trips, output, checkpoint):
    months = ["2024-01", "2024-02", "2024-01"]
    trips.deliver(*[make_trip(file_month=month) for month in months])
    fleet_streams = {
        fleet: read_trip_stream(spark, trips.path) for fleet in ("green", "yellow")
    }
    stages = collect_stage_metrics(
        spark, lambda: drain(intake.clean_fleets(fleet_streams, output, checkpoint))
    )
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    output_rows = rows(intake.read_fleets(spark, output), "fleet", "file_month")
    assert output_rows == sorted(
        (fleet, month) for fleet in fleet_streams for month in months
    )


def test_no_rows_are_lost_when_partitions_exceed_max_open_files(
    spark, trips, output, checkpoint
):
    months = [(f"{2000 + n}-01",) for n in range(2 * MAX_OPEN_FILES)] * 2
    trips.deliver(*[make_trip(file_month=month) for (month,) in months])
    drain(
        intake.clean_continuously(
            read_trip_stream(spark, trips.path), output, checkpoint
        )
    )
    assert rows(intake.read_cleaned(spark, output), "file_month") == sorted(months)


def test_unsorted_writes_preserves_session_config(spark):
    with pytest.raises(OSError), unsorted_writes(spark):
        raise OSError("power cut")
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(spark, {OPEN_FILES_SETTING: "2"}):
        with unsorted_writes(spark):
            assert spark.conf.get(OPEN_FILES_SETTING) == "2"
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"


def test_partition_compaction_recovers_from_partial_failure(spark, output, monkeypatch):
    history = state.AppendOnlyTable(spark, output, {"id": "bigint"})
    for batch_id in range(4):
        history.append(
            spark.range(batch_id, batch_id + 1).selectExpr("*", "7 AS trip_date"),
            batch_id,
        )

    def fail_after_truncate(df, path, *partition_cols):
        write_table(df.limit(0) if partition_cols else df, path, *partition_cols)
        if partition_cols:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(state, "MOST_BATCH_FOLDERS", 3)
        patch.setattr(state, "write_table", fail_after_truncate)
        history.before(4, [7])
    assert rows(history.before(4, [7, 8]), "id") == [(0,), (1,), (2,), (3,)]
    assert len(list_parquet_files(f"{output}/trip_date=7")) == 1
    assert spark.read.parquet(output).count() == 4


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Fail the second batch once after all its output is written, forcing a retry."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_with_failure(writer, sink):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("power cut")

        return original_foreach_batch(writer, failing_sink)

    def drain_with_restart(writer):
        try:
            drain(writer)
        except StreamingQueryException as error:
            assert "power cut" in str(error)
            drain(writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(feeds, "drain", drain_with_restart)
    return failed_batch_ids
