"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import shlex

import pytest

from farebook.catalog import named_queries
from farebook.cli import main
from farebook.schema import AMENDMENT_SCHEMA, REQUIRED_COLUMNS
from farebook.sources.parquet import read_table
from farebook.sources.scratch import unique_name
from tests.support import make_amendment, rows, make_trip, write_file

SAMPLE_TRIP = make_trip(total_amount=12.5)


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, expanding ``~`` to a temporary directory with one trip file in ``~/in``."""
    write_file(
        tmp_path / "in/2024-01.parquet", [SAMPLE_TRIP, SAMPLE_TRIP, make_trip(None)]
    )
    write_file(
        tmp_path / "changes/1.parquet",
        [make_amendment(1, SAMPLE_TRIP, change_kind="void")],
        AMENDMENT_SCHEMA,
    )
    return lambda command: main(shlex.split(command.replace("~", str(tmp_path))))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda subdir, *columns: rows(
        read_table(spark, str(tmp_path / subdir)), *columns
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == named_queries().keys()
        and "None" not in descriptions.values()
    )


def test_pipeline_stages_run_as_separate_commands(spark, run, stored):
    table = unique_name("totals")
    run("ingest --source ~/in/{month}.parquet --root ~/lake --months 2024-01")
    run("transform --source ~/lake/raw --target ~/trips")
    run("compute --source ~/trips --target ~/days")
    run(f"load --source ~/days --table {table} --warehouse ~/warehouse")
    assert rows(spark.table(table)) == [(15, 25.0)]

    statement = "'SELECT count(*) AS n FROM trips WHERE pickup_day = :day'"
    parameters = shlex.quote('{"day": 15}')
    run(
        f"sql --source ~/trips --statement {statement} --parameters {parameters} --output ~/n"
    )
    assert stored("n") == [(2,)]
    run(
        "amend --source ~/lake/raw --amendments ~/changes --target ~/amended --quarantine ~/rest"
    )
    assert stored("amended", "total_amount") == [(10.0,)]


@pytest.mark.parametrize(
    "command",
    [
        "run --source ~/in --root ~/lake --months 2024-01",
        "resume --source ~/in --root ~/lake --months 2024-01 --journal ~/journal",
        "stream-totals --source ~/in --checkpoint ~/checkpoint",
    ],
)
def test_jdbc_load_commands_are_idempotent(spark, run, command):
    table = unique_name("totals")
    url = "jdbc:derby:memory:warehouse;create=true"
    for _ in range(2):
        run(f"{command} --table {table} --warehouse {url}")
    loaded = rows(spark.read.jdbc(url, table), "file_month", "day", "sum_amount_by_day")
    assert loaded == [("2024-01", 15, 25.0)]


@pytest.mark.parametrize(
    ("command", "folder", "n_rows"),
    [
        ("backfill --source ~/in/{month}.parquet --months 2024-01", "out", 3),
        ("validate --source ~/in --quarantine ~/faulty", "out", 2),
        ("relayout --source ~/in", "out/pickup_date=2024-01-15", 2),
        (
            "stream-transform --source ~/in --checkpoint ~/at --max-bytes 1000000",
            "out",
            3,
        ),
        ("stream-dedupe --source ~/in --checkpoint ~/at", "out", 2),
        ("stream-route --source ~/in --checkpoint ~/at", "out/output=quarantine", 1),
        ("stream-spells --source ~/in --checkpoint ~/at", "out", 1),
        ("stream-windows --source ~/in --checkpoint ~/at --zones ZONES", "out", 4),
        ("stream-amendments --amendments ~/changes --checkpoint ~/at", "out", 1),
        (
            "stream-pairs --source ~/in --amendments ~/changes --checkpoint ~/at",
            "out/pairs",
            2,
        ),
    ],
)
def test_commands_write_expected_row_count_to_target(
    run, stored, awkward_dir, command, folder, n_rows
):
    run(
        command.replace("ZONES", f"{awkward_dir}/taxi_zones.parquet")
        + " --target ~/out"
    )
    assert len(stored(folder)) == n_rows


def test_csv_import_preserves_previously_imported_months(run, stored, tmp_path):
    line = "2,2023-09-01 10:00:00,2023-09-01 10:05:00,1,1.5,1,8,0.5,1,0,9.5"
    (tmp_path / "old.csv").write_text(f"{','.join(REQUIRED_COLUMNS)}\n{line}\n2,2023\n")
    for month in ("2023-09", "2023-10"):
        run(
            f"import-csv --source ~/old.csv --month {month} --target ~/out --quarantine ~/faulty"
        )
    assert stored("out", "file_month", "total_amount") == [
        ("2023-09", 9.5),
        ("2023-10", 9.5),
    ]
    assert stored("faulty", "line_no", "reason") == [(3, "malformed")] * 2


def test_query_and_nightly_commands_read_data_directory(run, stored, awkward_dir):
    run(f"query --name table_shape --data {awkward_dir} --output ~/shape")
    assert stored("shape", "n_columns") == [(2,), (11,), (13,), (20,)]
    table_args = f"--table {unique_name('totals')} --warehouse ~/warehouse"
    run(
        f"nightly --run-date 2024-01-01 --data {awkward_dir} {table_args} --load-log ~/log"
    )
    assert stored("log", "file_month", "issue_no") == [("2023-11", 1)]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("ingest --source ~/in --root ~/lake --months 2024-1", "YYYY-MM"),
        ("transform --source ~/nowhere --target ~/out", "does not exist"),
        (
            "stream-transform --source ~/in --target ~/in/out --checkpoint ~/at",
            "overlaps",
        ),
        ("stream-dedupe --source ~/in --target ~/out --checkpoint ~/out", "overlaps"),
        ("curate --data ~/in --target ~", "overlaps"),
    ],
)
def test_invalid_argument_exits_with_error_code_and_message(
    run, capsys, command, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
