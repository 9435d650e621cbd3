"""Row and column counts for verifying that no pipeline stage dropped trips."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.sources.parquet import Shape

log = logging.getLogger(__name__)


def summarize_stage_shapes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts per stage. Counting a Parquet projection decodes no columns."""
    counts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(stage).alias("stage"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def report(**stages: Shape) -> dict[str, Shape]:
    """Log and return the row and column counts that a job collected while writing."""
    for stage, shape in stages.items():
        log.info("%s: %d rows, %d columns", stage, *shape)
    return stages
