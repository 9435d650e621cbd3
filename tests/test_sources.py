"""Tests for path validation, month partitions, the CSV line reader and warehouse tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from farebook.schema import DAILY_TOTAL_SCHEMA
from farebook.sources.csv_lines import read_csv_lines
from farebook.sources.months import validate_months, read_month, replace_months
from farebook.sources.parquet import read_table, write_table
from farebook.sources.paths import require_disjoint_paths
from farebook.sources.scratch import CHECKPOINT_DIR_SETTING, stash, unique_name
from farebook.sources.warehouse import CatalogTable, JdbcTable
from tests.support import list_parquet_files, make_df, rows, settings

JANUARY_ROWS = [("2024-01", 1, 1.5), ("2024-01", 2, None)]
FEBRUARY_ROWS = [("2024-02", 1, 7.0)]


def totals(spark, values):
    return make_df(
        spark,
        [dict(zip(DAILY_TOTAL_SCHEMA, row)) for row in values],
        DAILY_TOTAL_SCHEMA,
    )


@pytest.mark.parametrize(
    "month", ["2024-13", "2024-1", "2024-01\n", "../2024-01", "", None]
)
def test_malformed_months_are_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        validate_months(["2024-01", month])


@pytest.mark.parametrize(
    "target", ["a/in", "a/in/", "a", "a/in/out", "b/../a/in", "link"]
)
def test_overlapping_paths_are_rejected(spark, tmp_path, target):
    (tmp_path / "a/in").mkdir(parents=True)
    (tmp_path / "link").symlink_to(tmp_path / "a")
    for source in (f"{tmp_path}/a/in", f"file://{tmp_path}/a/in", f"{tmp_path}/*/i?"):
        with pytest.raises(ValueError, match="overlaps"):
            require_disjoint_paths(spark, source, f"{tmp_path}/{target}")
    require_disjoint_paths(spark, f"{tmp_path}/a/in", f"{tmp_path}/a/inner")


def test_replace_months_overwrites_or_empties_only_requested_partitions(
    spark, tmp_path
):
    table_path = str(tmp_path)
    march_rows = [("2024-03", 9, 2.0)]
    write_table(
        totals(spark, JANUARY_ROWS + FEBRUARY_ROWS + march_rows),
        table_path,
        "file_month",
    )
    march_files = list_parquet_files(tmp_path / "file_month=2024-03")

    batch = totals(spark, [("2024-01", 3, 4.0), ("2024-03", 1, 0.0)])
    assert replace_months(batch, table_path, ["2024-01", "2024-02"]) == (1, 3)
    assert rows(read_table(spark, table_path), *DAILY_TOTAL_SCHEMA) == [
        ("2024-01", 3, 4.0),
        *march_rows,
    ]
    assert read_month(spark, table_path, "2024-02").count() == 0
    assert list_parquet_files(tmp_path / "file_month=2024-03") == march_files


def test_write_table_overwrites_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for values in (JANUARY_ROWS, FEBRUARY_ROWS):
            write_table(totals(spark, values), str(tmp_path), "file_month")
    assert rows(read_table(spark, str(tmp_path)), *DAILY_TOTAL_SCHEMA) == FEBRUARY_ROWS


def test_stash_writes_to_checkpoint_dir(spark):
    materialized = stash(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert rows(materialized) == [(0,), (1,), (2,)]
    for file in materialized.inputFiles():
        assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_csv_lines_are_numbered_across_splits(spark, tmp_path):
    numbered_lines = [f"{n},é\r" if n % 9 else "" for n in range(1, 3000)]
    files = {"long.csv": numbered_lines, "short.csv": ["a,b"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = rows(read_csv_lines(spark, str(tmp_path), "2023-09"))
    assert [(Path(file).name, *rest) for file, *rest in actual] == [
        (name, line_no, text, "2023-09")
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.fixture(params=["catalog", "database"])
def table(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogTable(spark, unique_name("totals"), str(tmp_path))
    # Derby ships with Spark and runs as an embedded database.
    return JdbcTable(
        spark, unique_name("totals"), "jdbc:derby:memory:warehouse;create=true"
    )


def test_append_matches_columns_by_name(spark, table):
    batch = totals(spark, JANUARY_ROWS)
    table.append(batch)
    table.append(
        batch.select([F.col(name).alias(name.upper()) for name in batch.columns[::-1]])
    )
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == [
        row for row in JANUARY_ROWS for _ in range(2)
    ]


def test_schema_mismatch_leaves_table_unchanged(spark, table):
    batch = totals(spark, JANUARY_ROWS)
    table.append(batch)
    invalid_batches = [
        batch.drop("day"),
        *[batch.withColumn(name, F.lit("x")) for name in ("day", "note")],
    ]
    for invalid_batch in invalid_batches:
        for load in (
            table.append,
            table.replace,
            lambda df: table.replace_months(df, ["2024-01"]),
        ):
            with pytest.raises(ValueError, match="the batch has"):
                load(invalid_batch)
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == JANUARY_ROWS


def test_warehouse_months_are_replaced_or_emptied(spark, table):
    table.replace_months(
        totals(spark, JANUARY_ROWS + FEBRUARY_ROWS), ["2024-01", "2024-02"]
    )
    table.replace_months(totals(spark, [("2024-01", 5, 5.0)]), ["2024-01"])
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == [
        ("2024-01", 5, 5.0),
        *FEBRUARY_ROWS,
    ]
    table.replace_months(totals(spark, []), ["2024-01"])
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == FEBRUARY_ROWS
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(totals(spark, JANUARY_ROWS))
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == JANUARY_ROWS


def test_partial_load_failure_preserves_existing_data(spark, table):
    table.append(totals(spark, JANUARY_ROWS))
    failing_batch = spark.range(0, 40, numPartitions=4).selectExpr(
        "'2024-01' AS file_month",
        "CAST(id AS INT) AS day",
        "IF(id < 39, 1D, raise_error('disk full')) AS sum_amount_by_day",
    )
    for load in (
        table.append,
        table.replace,
        lambda df: table.replace_months(df, ["2024-01"]),
    ):
        with pytest.raises(Exception, match="disk full"):
            load(failing_batch)
        assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == JANUARY_ROWS


def test_load_is_not_published_when_validation_fails(spark, table):
    def fail_validation(staged):
        raise RuntimeError(f"saw {staged.count()}")

    table.append(totals(spark, FEBRUARY_ROWS))
    with pytest.raises(RuntimeError, match="saw 2"):
        table.replace(totals(spark, JANUARY_ROWS), fail_validation)
    with pytest.raises(RuntimeError, match="saw 0"):
        table.replace_months(totals(spark, JANUARY_ROWS), ["2024-02"], fail_validation)
    assert rows(table.read(), *DAILY_TOTAL_SCHEMA) == FEBRUARY_ROWS


def test_replace_overwrites_unpartitioned_table(spark, table):
    for n_rows in (3, 0, 2):
        table.replace(spark.range(n_rows))
        assert rows(table.read()) == [(number,) for number in range(n_rows)]


def test_jdbc_staging_table_is_created_in_target_schema(spark):
    url = "jdbc:derby:memory:warehouse;create=true"
    schemas = []
    schema_query = """(SELECT schemaname FROM sys.systables NATURAL JOIN sys.sysschemas
                  WHERE tablename LIKE 'STAGING%') AS staged"""
    table = JdbcTable(spark, f"accounts.{unique_name('totals')}", url)
    table.replace(
        totals(spark, JANUARY_ROWS),
        lambda _: schemas.extend(rows(spark.read.jdbc(url, schema_query))),
    )
    assert (
        schemas == [("ACCOUNTS",)]
        and rows(table.read(), *DAILY_TOTAL_SCHEMA) == JANUARY_ROWS
    )


def test_catalog_table_rejects_location_mismatch(spark, tmp_path):
    name = unique_name("totals")
    CatalogTable(spark, name, f"{tmp_path}/their 100%").append(
        totals(spark, JANUARY_ROWS)
    )
    with pytest.raises(ValueError, match="not at"):
        CatalogTable(spark, name, f"{tmp_path}/ours").replace(
            totals(spark, FEBRUARY_ROWS)
        )
    existing_table = CatalogTable(spark, name, f"{tmp_path}/their 100%/")
    assert rows(existing_table.read(), *DAILY_TOTAL_SCHEMA) == JANUARY_ROWS


@pytest.mark.parametrize("earlier", [JANUARY_ROWS, []])
def test_table_is_recovered_after_catalog_entry_is_dropped(spark, tmp_path, earlier):
    table = CatalogTable(spark, unique_name("totals"), str(tmp_path))
    table.append(totals(spark, earlier))
    # Dropping the table keeps its data files, simulating the end of a session with an in-memory catalog.
    spark.sql(f"DROP TABLE {table.name}")
    table.replace_months(totals(spark, FEBRUARY_ROWS), ["2024-02"])
    assert rows(spark.table(table.name), *DAILY_TOTAL_SCHEMA) == earlier + FEBRUARY_ROWS
