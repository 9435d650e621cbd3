"""Test that compaction and audited loads do not lose or corrupt stored rows."""

import pytest
from pyspark.sql import functions as F

from farebook.plans import compaction
from farebook.plans.publishing import publish_issues
from farebook.schema import PICKUP
from farebook.sources.issues import Issues
from farebook.sources.scratch import unique_name
from farebook.sources.warehouse import JdbcTable
from tests.awkward import COLUMNS
from tests.support import (
    NAN,
    assert_same_rows,
    list_parquet_files,
    make_df,
    rows,
    make_trip,
)

TRIPS = (
    [make_trip(n * 37 % 100) for n in range(100)]
    + [make_trip(5)] * 60
    + [make_trip(None, total_amount=NAN)]
)


@pytest.fixture
def table(spark, tmp_path):
    trips_df = make_df(spark, [*TRIPS, *[make_trip(file_month="2024-02")] * 20])
    trips_df.repartition(12).write.partitionBy("file_month").parquet(
        str(tmp_path / "raw")
    )
    return str(tmp_path / "raw")


def test_compaction_writes_few_sorted_files_and_is_idempotent(spark, table):
    original_rows = spark.read.parquet(table).collect()
    february_files = list_parquet_files(f"{table}/file_month=2024-02")
    assert compaction.compact_months(spark, table, ["2023-12", "2024-01"], 50) == [
        "2024-01"
    ]
    assert_same_rows(spark.read.parquet(table).collect(), original_rows)

    by_file = spark.read.parquet(f"{table}/file_month=2024-01").groupBy(
        "_metadata.file_name"
    )
    file_stats = rows(
        by_file.agg(F.min(PICKUP), F.max(PICKUP), F.count("*")).drop("file_name")
    )
    assert (
        len(file_stats) == len(list_parquet_files(table) - february_files) <= 7
        and max(n for *_, n in file_stats) <= 50
    )
    assert all(prev[1] <= curr[0] for prev, curr in zip(file_stats, file_stats[1:]))
    files_before_rerun = list_parquet_files(table)
    assert compaction.compact_months(spark, table, "2024-01", 50) == []
    assert february_files <= files_before_rerun == list_parquet_files(table)


@pytest.mark.parametrize("step", ["write_text", "write_table", "move_data"])
def test_interrupted_compaction_recovers_on_next_run(spark, table, monkeypatch, step):
    original_rows = spark.read.parquet(table).collect()
    original_step = getattr(compaction, step)

    def fail_after_step(*args):
        original_step(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(compaction, step, fail_after_step)
        compaction.compact_months(spark, table, "2024-01")
    compaction.compact_months(spark, table, "2024-01")
    assert_same_rows(spark.read.parquet(table).collect(), original_rows)
    assert len(list_parquet_files(f"{table}/file_month=2024-01")) == 1


def test_rejected_issues_do_not_overwrite_published_jdbc_data_across_runs(
    spark, tmp_path
):
    trips_by_issue = {
        2: [make_trip()],
        3: [make_trip(), make_trip(None), make_trip("2024-02-01")],
        4: [make_trip(), make_trip(None)],
        5: [],
    }
    reissued_trips = [
        record | {"issue_no": n}
        for n, records in trips_by_issue.items()
        for record in records
    ]
    table = JdbcTable(
        spark,
        f"accounts.{unique_name('totals')}",
        "jdbc:derby:memory:warehouse;create=true",
    )
    for n_issues in (1, 5):
        manifest = [
            {"file_month": "2024-01", "issue_no": n + 1} for n in range(n_issues)
        ]
        issues = Issues(
            make_df(spark, manifest, COLUMNS["trip_files"]),
            make_df(spark, [make_trip()] * 4),
            make_df(spark, reissued_trips, COLUMNS["yellow_reissues"]),
        )
        audit_log = publish_issues(issues, table, str(tmp_path / "log"))
    assert [row[1:] for row in rows(audit_log)] == [
        (1, 4, "loaded", 1, 1, 40.0),
        (2, 1, "short", 1, 1, 40.0),
        (3, 3, "mislabelled", 1, 1, 40.0),
        (4, 2, "loaded", 4, 1, 10.0),
        (5, 0, "withdrawn", 5, 0, None),
    ]
