"""Tests for query scalability: pruned scans, few shuffles and no reliance on broadcast joins."""

import re
from pathlib import Path

import pytest

import farebook
from farebook.catalog import named_queries
from farebook.operators.clean import clean_trips, filter_days
from farebook.schema import MONTH, PICKUP, TOTAL
from farebook.sources.dataset import yellow_trips
from farebook.sources.months import in_months
from farebook.sources.parquet import overwrite_table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_equals_sql,
    get_physical_plan,
    settings,
)

QUERIES = named_queries()

REPORT_NAMES = [
    name for name, query in QUERIES.items() if ".reports." in query.__module__
]


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_clean_trips_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        clean_trips(yellow_trips(spark, sample_dir))
    )


def test_daily_totals_read_two_columns_and_shuffle_partial_sums_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["amount_by_day"](spark, sample_dir))
    assert f"ReadSchema: struct<{PICKUP}:timestamp_ntz,{TOTAL}:double>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_month_and_day_filters_use_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, tmp_path
):
    trips = overwrite_table(
        clean_trips(yellow_trips(spark, sample_dir), [MONTH]), str(tmp_path), MONTH
    )
    plan = get_physical_plan(filter_days(trips.where(in_months(["2024-01"])), 10, 20))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01", plan)
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(pickup_day,10\)", plan
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_scans_trips_at_most_once_without_python_udfs_or_cross_joins(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("yellow_trips.parquet") <= 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name",
    [
        "amendments_merge",
        "csv_transform_job",
        "near_duplicate_clusters",
        "route_fare_outliers",
        "stream_amendment_join",
        "trip_fact_load",
        "vendor_reporting_gaps",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    (sql_file,) = Path(farebook.__file__).parent.glob(f"*/sql/{name}.sql")
    with settings(spark, NO_BROADCAST_CONF):
        assert_equals_sql(
            QUERIES[name](spark, awkward_dir), sql_file.read_text(), awkward_dir
        )
