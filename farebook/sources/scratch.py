"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farebook.sources.paths import resolve_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Paths materialized so far within the innermost call to :func:`materialize_with_cleanup`.
_intermediate_paths: ContextVar[list[str]] = ContextVar("on_the_way")


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/farebook_{unique_name(label)}"
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and return a DataFrame that reads it.

    The result has no lineage and survives executor loss. Spark also knows its actual size, so a
    join broadcasts it only if it is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise
    Spark uses a shuffle join, where adaptive query execution handles skewed keys.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "stash")
    _intermediate_paths.get([]).append(path)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with :func:`stash`, collecting aggregate metrics in the same write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return stash(df.observe(observation, *metric_columns)), observation.get


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build_df()`` and delete its :func:`stash` intermediates, even on failure."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        result_df = stash(build_df())
        result_path = paths.pop()
    finally:
        _intermediate_paths.reset(token)
        for path in paths:
            _delete_scratch_dir(spark, path)
    _intermediate_paths.get([]).append(result_path)
    return result_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`stash`. No plan may read them afterwards."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _materialized_paths.pop(df))


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farebook_"))
    return spark.sparkContext.getCheckpointDir()
