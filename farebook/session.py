"""SparkSession helpers. Only the CLI creates a session; library code uses the caller's."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def get_spark_session(
    app_name: str = "farebook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving cluster sizing to ``spark-submit`` and its defaults."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    # Recording a Python call site for every column expression triples the time to build a plan.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
