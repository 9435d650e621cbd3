"""Tests for batch job idempotency, failure recovery and argument validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from farebook.operators.totals import daily_totals
from farebook.plans import backfill, csv_import, nightly, reissues, restart, stages
from farebook.plans.amendments import merge_amendments
from farebook.plans.curation import curate_trips
from farebook.plans.layout import load_trip_facts, store_by_pickup_date
from farebook.plans.monthly import STAGES, MonthlyPipeline, run_months
from farebook.quality.validation import validate_trips
from farebook.schema import (
    AMENDMENT_SCHEMA,
    DAILY_TOTAL_SCHEMA,
    PICKUP,
    RAW_TRIP_SCHEMA,
)
from farebook.sources import dataset
from farebook.sources.issues import Issues
from farebook.sources.parquet import read_table, write_table
from farebook.sources.scratch import unique_name
from farebook.sources.warehouse import CatalogTable
from tests.awkward import COLUMNS
from tests.support import (
    make_amendment,
    assert_same_rows,
    at,
    list_parquet_files,
    make_df,
    rows,
    make_trip,
    write_file,
)

MONTHS = ["2024-01", "2024-02"]
TRIPS = [
    make_trip("2023-12-31 23:00"),
    make_trip("2024-01-31 10:00", total_amount=2.5),
    make_trip(None),
    make_trip("2024-02-02 10:00", file_month="2024-02"),
]
EXPECTED_TOTALS = [("2024-01", 31, 12.5), ("2024-02", 2, 10.0)]


def raw_trip_columns_without(*names):
    return {name: dtype for name, dtype in RAW_TRIP_SCHEMA.items() if name not in names}


@pytest.fixture
def source(tmp_path):
    return write_file(tmp_path / "delivered/trips.parquet", TRIPS)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def table(spark, root):
    return CatalogTable(spark, unique_name("totals"), f"{root}/warehouse")


def test_ingest_adds_file_month_and_overwrites_only_that_partition(
    spark, tmp_path, source, root
):
    stages.run_ingest(spark, source, root, MONTHS)
    january_files = list_parquet_files(f"{root}/raw/file_month=2024-01")
    february_path = write_file(
        tmp_path / "february.parquet", TRIPS[:2], raw_trip_columns_without("file_month")
    )
    for _ in range(2):
        assert stages.run_ingest(spark, february_path, root, "2024-02") == {
            "raw": (2, 20)
        }
    counts = read_table(spark, f"{root}/raw").groupBy("file_month").count()
    assert rows(counts) == [("2024-01", 3), ("2024-02", 2)]
    assert list_parquet_files(f"{root}/raw/file_month=2024-01") == january_files
    with pytest.raises(ValueError, match="only deliver one month"):
        stages.run_ingest(spark, february_path, root, MONTHS)


def test_transform_and_compute_report_counts_and_overwrite_targets(spark, source, root):
    for _ in range(2):
        transform_counts = stages.run_transform(spark, source, f"{root}/trips")
        compute_counts = stages.run_compute(
            spark, f"{root}/trips", f"{root}/days", view="rides"
        )
    assert transform_counts == {"projected": (4, 11), "transformed": (4, 13)}
    assert compute_counts == {"transformed": (4, 13), "computed": (2, 2)}
    assert rows(read_table(spark, f"{root}/days")) == [(2, 10.0), (31, 12.5)]
    assert rows(spark.sql("SELECT count(*) FROM rides")) == [(4,)]


@pytest.mark.parametrize(
    "job", [stages.run_transform, stages.run_compute, store_by_pickup_date]
)
def test_job_never_overwrites_its_source(spark, tmp_path, source, job):
    for target in (source, str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, source, target)
    assert read_table(spark, source).count() == len(TRIPS)


def test_nothing_is_written_when_a_column_is_missing(spark, tmp_path, root, table):
    valid_path = write_file(tmp_path / "2024-01.parquet", TRIPS)
    invalid_path = write_file(
        tmp_path / "2024-02.parquet", TRIPS, raw_trip_columns_without("mta_tax")
    )
    jobs = [
        lambda: stages.run_transform(spark, invalid_path, root),
        lambda: run_months(spark, f"{tmp_path}/{{month}}.parquet", root, MONTHS, table),
        lambda: backfill.backfill_months(
            spark, dict(zip(MONTHS, [valid_path, invalid_path])), root
        ),
        lambda: backfill.union_fleets(
            spark, {"yellow": valid_path, "green": valid_path}, root
        ),
    ]
    for job in jobs:
        with pytest.raises(ValueError, match="missing required columns"):
            job()
    assert not list_parquet_files(root)


def test_monthly_runs_are_idempotent_and_order_independent(spark, source, root, table):
    for months in ("2024-02", "2024-01", MONTHS):
        counts = run_months(spark, source, root, months, table)
    assert counts == {
        "ingest": (4, 20),
        "transform": (4, 14),
        "compute": (2, 3),
        "load": (2, 3),
    }
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == EXPECTED_TOTALS


def test_monthly_run_and_backfill_handle_schema_drift(spark, tmp_path, root, table):
    write_file(
        tmp_path / "2024-01.parquet", TRIPS[:3], raw_trip_columns_without("file_month")
    )
    old_schema = raw_trip_columns_without("file_month", "airport_fee") | {
        PICKUP: "string",
        "vendorid": "int",
    }
    write_file(
        tmp_path / "2024-02.parquet",
        [make_trip(**{PICKUP: "2024-02-02 10:00:00"})],
        old_schema,
    )
    run_months(spark, f"{tmp_path}/{{month}}.parquet", root, MONTHS, table)
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == EXPECTED_TOTALS

    backfill.backfill_months(
        spark, {m: f"{tmp_path}/{m}.parquet" for m in MONTHS}, f"{root}/all"
    )
    assert rows(read_table(spark, f"{root}/all"), "pickup_datetime", "airport_fee")[
        -2:
    ] == [
        (at("2024-01-31 10:00"), 0.0),
        (at("2024-02-02 10:00"), None),
    ]


def test_withdrawn_month_is_removed_from_lake_and_warehouse(
    spark, tmp_path, source, root, table
):
    run_months(spark, source, root, MONTHS, table)
    run_months(spark, write_file(tmp_path / "none.parquet", []), root, "2024-01", table)
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == EXPECTED_TOTALS[1:]
    for zone in ("raw", "transform", "compute"):
        assert rows(read_table(spark, f"{root}/{zone}"), "file_month") == [("2024-02",)]


def test_file_for_wrong_month_fails_fast(spark, tmp_path, source, root, table):
    run_months(spark, source, root, "2024-01", table)
    files_before = list_parquet_files(root)
    february_path = write_file(tmp_path / "february.parquet", TRIPS[3:])
    jobs = [
        lambda: stages.run_ingest(spark, february_path, root, MONTHS),
        lambda: run_months(spark, february_path, root, "2024-01", table),
        lambda: restart.resume_months(
            spark, february_path, root, "2024-01", table, f"{root}/journal"
        ),
    ]
    for job in jobs:
        with pytest.raises(ValueError, match="none of 2024-01"):
            job()
    assert list_parquet_files(root) == files_before


@pytest.fixture
def failing_compute(monkeypatch):
    """Record attempted stages and fail compute ``failures`` times, leaving partial output."""
    original_run_stage = MonthlyPipeline.run_stage
    state = {"failures": 0, "tried": []}

    def run_stage(pipeline, stage, months):
        state["tried"].append(stage)
        if stage == "compute" and state["failures"]:
            state["failures"] -= 1
            partial_path = (
                f"{pipeline.lake.compute}/file_month=2024-01/half-written.parquet"
            )
            write_file(
                partial_path,
                [{"day": 9}],
                {"day": "int", "sum_amount_by_day": "double"},
            )
            raise OSError("lost the cluster")
        return original_run_stage(pipeline, stage, months)

    monkeypatch.setattr(MonthlyPipeline, "run_stage", run_stage)
    return state


def test_stage_failure_skips_downstream_stages(
    spark, source, root, table, failing_compute
):
    failing_compute["failures"] = 1
    with pytest.raises(OSError):
        run_months(spark, source, root, MONTHS, table)
    assert failing_compute["tried"] == ["ingest", "transform", "compute"]


def test_run_resumes_from_failed_stage_after_exhausting_retries(
    spark, source, root, table, failing_compute
):
    def resume(months=MONTHS, source=source):
        journal_path = f"{root}/journal"
        return restart.resume_months(
            spark, source, root, months, table, journal_path, retry_pause=0
        )

    failing_compute["failures"] = 5
    with pytest.raises(OSError):
        resume()
    assert failing_compute["tried"] == ["ingest", "transform"] + ["compute"] * 4
    upstream_files = list_parquet_files(f"{root}/raw") | list_parquet_files(
        f"{root}/transform"
    )

    assert resume() == {"compute": MONTHS, "load": MONTHS}
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == EXPECTED_TOTALS
    all_files = list_parquet_files(root)
    assert upstream_files <= all_files
    assert resume() == {} and list_parquet_files(root) == all_files

    empty_source = write_file(f"{source}.withdrawn", [])
    assert resume([*MONTHS, "2024-03"], empty_source) == dict.fromkeys(
        STAGES, ["2024-03"]
    )
    march_entries = restart.read_journal(spark, f"{root}/journal").filter(
        "file_month = '2024-03'"
    )
    assert (
        rows(march_entries, "finished_in_run", "n_rows", "amount") == [(3, 0, None)] * 4
    )


def test_nightly_runs_load_incrementally(spark, awkward_dir, root, table):
    issues = dataset.yellow_issues(spark, awkward_dir)

    def run(run_date):
        return nightly.run_nightly(
            date.fromisoformat(run_date), issues, table, f"{root}/log"
        )

    assert run("2023-12-20") == {}
    assert run("2023-12-21") == {"2023-11": 1}
    latest_issues = {"2023-11": 2, "2023-12": 4, "2024-01": 2, "2024-02": 2}
    assert run("2024-06-01") == latest_issues
    expected = daily_totals(issues.trips_of(latest_issues))
    assert_same_rows(
        table.read().select(*DAILY_TOTAL_SCHEMA).collect(), expected.collect()
    )

    files_before = list_parquet_files(root)
    assert run("2024-06-02") == run("2024-02-21") == {}
    assert list_parquet_files(root) == files_before


def test_merge_reissued_totals_is_idempotent(spark, awkward_dir, root, table):
    issues = dataset.yellow_issues(spark, awkward_dir)
    table.append(daily_totals(issues.first))
    outcomes = set(rows(reissues.merge_reissued_totals(issues, table), "outcome"))
    assert outcomes == {("inserted",), ("updated",), ("deleted",), ("unchanged",)}
    expected = daily_totals(issues.current_trips())
    assert_same_rows(
        table.read().select(*DAILY_TOTAL_SCHEMA).collect(), expected.collect()
    )

    files_before = list_parquet_files(root)
    assert set(rows(reissues.merge_reissued_totals(issues, table), "outcome")) == {
        ("unchanged",)
    }
    assert list_parquet_files(root) == files_before


def test_reissues_do_not_rewrite_other_partitions(spark, awkward_dir, root):
    issues = dataset.yellow_issues(spark, awkward_dir)
    write_table(issues.first_trips(), root, "file_month")
    march_files = list_parquet_files(f"{root}/file_month=2024-03")
    for _ in range(2):
        reissues.replace_reissued_months(issues, root)
    expected = issues.current_trips()
    assert_same_rows(
        read_table(spark, root).select(expected.columns).collect(), expected.collect()
    )
    assert list_parquet_files(f"{root}/file_month=2024-03") == march_files


def test_amendment_merge_is_idempotent_and_rewrites_only_changed_partitions(
    spark, root
):
    raw_path = f"{root}/raw"
    target_path = f"{root}/trips"
    quarantine_path = f"{root}/quarantine"
    unamended_trip = make_trip("2024-03-03 03:00", file_month="2024-03")
    write_table(
        make_df(spark, [TRIPS[0], TRIPS[0], TRIPS[3], unamended_trip]),
        raw_path,
        "file_month",
    )
    amendments = [
        make_amendment(1, TRIPS[0], total_amount=11.0),
        make_amendment(2, TRIPS[0], change_kind="void", amended_at=None),
        make_amendment(3, TRIPS[3], change_kind="void"),
        make_amendment(4, TRIPS[1], total_amount=4.0),
        make_amendment(5, TRIPS[2]),
    ]

    def merge(batch):
        merged = merge_amendments(
            make_df(spark, batch, AMENDMENT_SCHEMA),
            raw_path,
            target_path,
            quarantine_path,
        )
        return rows(merged, "file_month", "total_amount", "amendment_id")

    assert len(merge([])) == 4
    march_files = list_parquet_files(f"{target_path}/file_month=2024-03")
    expected = [
        (None, 4.0, 4),
        ("2024-01", 11.0, 1),
        ("2024-01", 11.0, 1),
        ("2024-03", 10.0, None),
    ]
    assert merge(amendments) == expected
    assert rows(read_table(spark, quarantine_path), "amendment_id") == [(5,)]
    merged_files = list_parquet_files(target_path)
    assert march_files <= merged_files
    assert (
        merge(amendments[::-1] * 2) == expected
        and list_parquet_files(target_path) == merged_files
    )
    assert (
        merge([*amendments, make_amendment(6, TRIPS[1], change_kind="void")])
        == expected[1:]
    )


@pytest.mark.parametrize(
    "calls", [["123456"], ["135", "246"], ["246", "135"], ["14", "1236", "5"]]
)
def test_amendment_merge_is_independent_of_batching(spark, root, calls):
    tipped = make_trip(0, tip_amount=1.0)
    duplicated = make_trip(60)
    unmatched = make_trip(120)
    write_table(
        make_df(spark, [tipped, duplicated, duplicated]), f"{root}/raw", "file_month"
    )
    amendments = {
        "1": make_amendment(1, tipped, tip_amount=5.0),
        "2": make_amendment(2, tipped, total_amount=12.0),
        "3": make_amendment(3, duplicated, change_kind="void"),
        "4": make_amendment(4, duplicated, tip_amount=2.0),
        "5": make_amendment(5, unmatched, tip_amount=3.0),
        "6": make_amendment(6, unmatched, total_amount=7.0),
    }
    for batch_ids in calls:
        batch = make_df(
            spark,
            [amendments[amendment_id] for amendment_id in batch_ids],
            AMENDMENT_SCHEMA,
        )
        merged = merge_amendments(
            batch, f"{root}/raw", f"{root}/trips", f"{root}/quarantine"
        )
    assert rows(merged, "amendment_id", "file_month", "tip_amount", "total_amount") == [
        (2, "2024-01", 1.0, 12.0),
        *[(4, "2024-01", 2.0, 10.0)] * 2,
        (6, None, None, 7.0),
    ]


def test_amendment_applies_to_late_arriving_trip(spark, root):
    def merge(trips, amendments):
        write_table(make_df(spark, trips), f"{root}/raw", "file_month")
        batch = make_df(spark, amendments, AMENDMENT_SCHEMA)
        merged = merge_amendments(
            batch, f"{root}/raw", f"{root}/trips", f"{root}/quarantine"
        )
        return rows(merged, "file_month", "total_amount")

    early_amendment = make_amendment(1, TRIPS[3], total_amount=4.0)
    assert merge(TRIPS[:1], [early_amendment]) == [(None, 4.0), ("2024-01", 10.0)]
    assert merge(TRIPS[3:], []) == [("2024-02", 4.0)]


def test_fact_row_count_mismatch_preserves_previous_load(spark, awkward_dir, table):
    zones = dataset.taxi_zones(spark, awkward_dir)
    assert load_trip_facts(make_df(spark, TRIPS), zones, table) == 4
    with pytest.raises(RuntimeError, match="rows for 1 trips"):
        load_trip_facts(make_df(spark, TRIPS[:1]), zones.union(zones), table)
    assert table.read().count() == 4


def test_amendment_merge_preserves_stored_schema(spark, root):
    old_schema = raw_trip_columns_without("file_month") | {"vendorid": "int"}
    write_file(f"{root}/trips/file_month=2024-01/1.parquet", TRIPS[:1], old_schema)
    new_trip = TRIPS[3] | {"new_fee": 0.75}
    new_schema = old_schema | {"new_fee": "double"}
    write_file(f"{root}/trips/file_month=2024-02/1.parquet", [new_trip], new_schema)
    amendments = make_df(
        spark, [make_amendment(1, new_trip, total_amount=11.0)], AMENDMENT_SCHEMA
    )
    merged = merge_amendments(
        amendments, f"{root}/trips", f"{root}/amended", f"{root}/quarantine"
    )
    assert rows(merged, "vendorid", "total_amount", "new_fee") == [
        (1, 10.0, None),
        (1, 11.0, 0.75),
    ]


def test_ledger_reconciles_every_curation_step(spark, root):
    voided = make_trip(60)
    unbilled = make_trip(120, total_amount=None)
    added = make_trip(180, total_amount=5.0)
    first_issue = [
        make_trip(),
        make_trip(),
        voided,
        unbilled,
        make_trip(240, trip_distance=900.0),
    ]
    second_issue = [record | {"issue_no": 2} for record in [*first_issue, added]]
    issues = Issues(
        listing=make_df(
            spark, [{"file_month": "2024-01", "issue_no": 2}], COLUMNS["trip_files"]
        ),
        first=make_df(spark, first_issue),
        later=make_df(spark, second_issue, COLUMNS["yellow_reissues"]),
    )
    amendments = [
        make_amendment(1, voided, change_kind="void"),
        make_amendment(2, unbilled, total_amount=7.0),
    ]
    for _ in range(2):
        ledger = curate_trips(
            issues, make_df(spark, amendments, AMENDMENT_SCHEMA), root
        )
    assert [row[2:] for row in rows(ledger)] == [
        ("published", 5, 40.0, None, None),
        ("reissued", 6, 45.0, 1, 5.0),
        ("deduplicated", 5, 35.0, -1, -10.0),
        ("amended", 4, 32.0, -1, -3.0),
        ("validated", 3, 22.0, -1, -10.0),
    ]
    curated = rows(read_table(spark, f"{root}/trips"), "total_amount", "amendment_id")
    assert curated == [(5.0, None), (7.0, 2), (10.0, None)]
    assert rows(read_table(spark, f"{root}/quarantine/trips"), "reasons") == [
        ("distance",)
    ]


def test_csv_import_accounts_for_every_line(spark, awkward_dir, root):
    lines = dataset.trip_csv_lines(spark, awkward_dir)
    csv_import.import_csv(lines, f"{root}/trips", f"{root}/quarantine", ["2023-09"])
    quarantined = read_table(spark, f"{root}/quarantine")
    key_cols = ("file_name", "line_no")
    headers = (
        csv_import.validate_files(lines)
        .filter("accepted")
        .select("file_name", F.lit(1))
    )
    processed_keys = (
        rows(read_table(spark, f"{root}/trips"), *key_cols)
        + rows(quarantined, *key_cols)
        + rows(headers)
    )
    assert sorted(processed_keys) == rows(lines, *key_cols)
    assert set(rows(quarantined, *key_cols, "line_text")) <= set(
        rows(lines, *key_cols, "line_text")
    )
    reasons = {reason for (reason,) in rows(quarantined, "reason")}
    assert reasons == {"refused_file", "blank", "header", "malformed"}


def test_validation_overwrites_both_outputs_and_preserves_all_columns(
    spark, source, root
):
    for _ in range(2):
        counts = validate_trips(spark, source, f"{root}/accepted", f"{root}/quarantine")
    assert counts == {"accepted": (2, 20), "quarantined": (2, 21)}
    assert rows(read_table(spark, f"{root}/accepted")) == rows(
        make_df(spark, TRIPS[1::2])
    )
    assert rows(read_table(spark, f"{root}/quarantine"), "reasons") == [
        ("month",),
        ("time",),
    ]


def test_pickup_date_partition_can_be_read_directly(spark, source, root):
    partitioned = store_by_pickup_date(spark, source, root)
    assert rows(read_table(spark, f"{root}/pickup_date=2023-12-31"), "file_month") == [
        ("2024-01",)
    ]
    assert partitioned.filter("pickup_date IS NULL").count() == 1
