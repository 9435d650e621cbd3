"""Test that balanced joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from farebook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    JoinStats,
    balanced_join,
    join_summary,
)
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    rows,
    settings,
    collect_stage_metrics,
)

N_ROWS = 150_000


def make_skewed_df(spark, hot_key="7"):
    """Build a skewed DataFrame in which a third of the rows are duplicates of one hot-key row."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        f"CAST(IF(id % 3 = 0, {hot_key}, id % 5000) AS INT) AS key",
        "IF(id % 3 = 0, 0, id) AS serial",
    )


def labels(spark):
    """Build a lookup table with two rows for most keys, none for some, and two null-key rows.

    The join key is a BIGINT, wider than the INT key in `make_skewed_df`.
    """
    return spark.range(8000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "CAST(id AS STRING) AS label"
    )


def assert_same_result(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    checksum_aggs = F.count("*"), F.sum(F.hash(*actual_df.columns))
    assert rows(actual_df.agg(*checksum_aggs)) == rows(expected_df.agg(*checksum_aggs))


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled(spark):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", "7"), ("left", "7"), ("left_semi", "7"), ("left", "NULL")],
)
def test_salting_reduces_skew_without_changing_result(spark, shuffled, how, hot_key):
    left = make_skewed_df(spark, hot_key)
    right = labels(spark)
    plain_df = left.join(right, "key", how)
    balanced_df = balanced_join(left, right, ["key"], how)
    assert_same_result(balanced_df, plain_df)
    assert (
        largest_partition_fraction(balanced_df)
        < 0.15
        < 0.25
        < largest_partition_fraction(plain_df)
    )


def test_inner_join_handles_skew_on_both_sides(spark, shuffled):
    left = make_skewed_df(spark, "6000").union(spark.range(1).selectExpr("6001", "id"))
    right = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "IF(id = 0, 6000, 6001) AS key", "id"
    )
    balanced_df = balanced_join(left, right, ["key"])
    assert_same_result(balanced_df, left.join(right, "key"))
    assert largest_partition_fraction(balanced_df) < 0.15


def test_partition_assignment_is_independent_of_input_order(spark, shuffled):
    def join_with_partition_id(ids_df):
        left = ids_df.selectExpr("IF(id % 3 = 0, 7, id) AS key", "id")
        joined_df = balanced_join(left, labels(spark), ["key"])
        return joined_df.withColumn("task", F.spark_partition_id())

    ascending_df = spark.range(1, N_ROWS + 1, numPartitions=1)
    descending_df = spark.range(N_ROWS, 0, step=-1, numPartitions=1)
    assert_same_result(
        join_with_partition_id(descending_df), join_with_partition_id(ascending_df)
    )


@pytest.mark.parametrize("join", [balanced_join, join_summary])
@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, join, text_length, is_broadcast
):
    # The long strings are identical, so they compress to files as small as the short ones do.
    notes_df = spark.range(100).selectExpr(
        "id AS key", f"repeat('x', {text_length}) AS note"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        joined_df = join(make_skewed_df(spark), notes_df, ["key"], "left")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_precomputed_join_stats_are_not_recomputed(spark, shuffled):
    left = spark.range(N_ROWS).toDF("key")
    right = labels(spark)
    stats = {
        "row_stats": JoinStats(unique_keys=True),
        "stored_stats": JoinStats(n_bytes=10**6),
    }
    assert not collect_stage_metrics(
        spark, lambda: balanced_join(left, right, ["key"], "left_semi", **stats)
    )


def test_hot_key_is_salted_with_precomputed_row_count(spark, shuffled):
    left, right = make_skewed_df(spark), labels(spark)
    balanced_df = balanced_join(
        left, right, ["key"], row_stats=JoinStats(n_rows=N_ROWS)
    )
    assert_same_result(balanced_df, left.join(right, "key"))
    assert largest_partition_fraction(balanced_df) < 0.15


@pytest.mark.parametrize(("how", "is_broadcast"), [("inner", True), ("left", False)])
def test_inner_join_broadcasts_left_side_known_to_be_small(
    spark, shuffled, how, is_broadcast
):
    left = spark.range(-5, 5).toDF("key")
    right = make_skewed_df(spark)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        joined_df = balanced_join(
            left, right, ["key"], how, row_stats=JoinStats(10, 160)
        )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_result(joined_df, left.join(right, "key", how))


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="join type"):
        balanced_join(make_skewed_df(spark), labels(spark), ["key"], "full")
