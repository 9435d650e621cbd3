"""Helpers for building test data and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from farebook.operators.joins import BROADCAST_LIMIT_SETTING
from farebook.schema import AMENDMENT_SCHEMA, DROPOFF, PICKUP, RAW_TRIP_SCHEMA, to_ddl

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NOON = datetime(2024, 1, 15, 12)
NAN = math.nan


def at(text):
    return datetime.fromisoformat(text)


def make_trip(start=NOON, seconds=600, route=(1, 2), **changes):
    """Build a valid trip record, then apply ``changes``. ``start`` may be seconds after noon."""
    if isinstance(start, str):
        start = at(start)
    elif isinstance(start, int):
        start = NOON + timedelta(seconds=start)
    end = None if None in (start, seconds) else start + timedelta(seconds=seconds)
    defaults = {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: end,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "file_month": "2024-01",
    }
    return dict.fromkeys(RAW_TRIP_SCHEMA, 0.0) | defaults | changes


def make_amendment(amendment_id, trip, **changes):
    """Build a correction for ``trip`` that is a no-op unless ``changes`` are given."""
    key = {
        name: trip[name]
        for name in ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")
    }
    sent_at = (trip[DROPOFF] or NOON) + timedelta(hours=1)
    metadata = {
        "amendment_id": amendment_id,
        "amended_at": sent_at,
        "received_at": sent_at,
    }
    return (
        dict.fromkeys(AMENDMENT_SCHEMA)
        | key
        | metadata
        | {"change_kind": "correct"}
        | changes
    )


def make_arrow_table(records, columns=RAW_TRIP_SCHEMA):
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, records, columns=RAW_TRIP_SCHEMA):
    return spark.createDataFrame(make_arrow_table(records, columns), to_ddl(columns))


def write_file(path, records, columns=RAW_TRIP_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, columns), path)
    return str(path)


def list_parquet_files(directory):
    """List Parquet files recursively. Spark's unique file names make rewrites detectable."""
    return set(Path(directory).rglob("*.parquet"))


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_stage_metrics(spark, action):
    """Call ``action`` and return the Spark metrics for each stage it ran."""
    sc = spark.sparkContext

    def new_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = new_stage_id() + 1
    action()
    stage_ids = range(first_stage_id, new_stage_id())
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [stage for stage in stages if stage.numCompleteTasks()]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with every table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_equals_sql(df, statement, data_dir):
    expected = connect_duckdb(data_dir).sql(statement)
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def _sort_key(row):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
