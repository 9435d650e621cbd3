"""Check that retrying a partially completed task does not lose, duplicate or double-count rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farebook.sources.months import replace_months
from farebook.sources.parquet import read_table, write_table
from farebook.sources.scratch import materialize_with_metrics, unique_name
from farebook.sources.warehouse import CatalogTable, JdbcTable
from tests.support import rows, settings

N_ROWS = 6000
EXPECTED_ROWS = [(number,) for number in range(N_ROWS)]


@pytest.fixture
def flaky(spark):
    """Yield a DataFrame whose tasks each fail on the first attempt, after emitting most rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(N_ROWS, numPartitions=2).withColumn("file_month", F.lit("2024-01"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        yield df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    "write",
    [write_table, lambda df, path: replace_months(df, path, ["2024-01"])],
    ids=["whole table", "one month"],
)
def test_parquet_writes_are_retry_safe(spark, flaky, tmp_path, write):
    assert write(flaky, str(tmp_path)).n_rows == N_ROWS
    assert rows(read_table(spark, str(tmp_path)), "id") == EXPECTED_ROWS


def test_materialize_with_metrics_is_retry_safe(flaky):
    materialized, metrics = materialize_with_metrics(flaky, n_rows=F.count("*"))
    assert metrics == {"n_rows": N_ROWS} and rows(materialized, "id") == EXPECTED_ROWS


def test_warehouse_loads_are_retry_safe(spark, flaky, tmp_path):
    tables = [
        CatalogTable(spark, unique_name("numbers"), str(tmp_path)),
        JdbcTable(
            spark, unique_name("numbers"), "jdbc:derby:memory:warehouse;create=true"
        ),
    ]
    for table in tables:
        table.append(flaky)
        assert rows(table.read(), "id") == EXPECTED_ROWS
