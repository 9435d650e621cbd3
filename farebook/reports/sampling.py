"""Deterministic sampling for audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import ceil_div, trunc_div, row_hash
from farebook.operators.running import add_running_totals
from farebook.session import get_shuffle_partitions

# Minimum number of hash-range blocks per task when ranking a stratum.
_BLOCKS_PER_TASK = 16

# Maximum number of copies of a row to explode at once.
_COPIES_PER_CHUNK = 10_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    min_rows: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample 1/``one_in`` of each stratum, but at least ``min_rows``, and add a ``weight`` column.

    Uses systematic sampling: rows are ordered by a seeded hash of their values and selected at
    regular intervals from a random offset. Every row in a stratum is equally likely, the sample
    size is exact, and the result is independent of partitioning and task retries. Duplicate rows
    are collapsed into a count and sampled in proportion to it.
    """
    row_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("n"))
        .withColumn("shuffled", row_hash(df.columns, seed))
    )
    block = F.shiftright(
        "shuffled", 64 - (_BLOCKS_PER_TASK * get_shuffle_partitions(df)).bit_length()
    )
    ranked = add_running_totals(
        row_counts, strata, ["shuffled", *df.columns], block, ["n"]
    )

    stratum_size = F.col("n_total")
    sample_size = F.least(
        stratum_size, F.greatest(ceil_div(stratum_size, one_in), F.lit(min_rows))
    )
    offset = F.pmod(row_hash(strata, seed), stratum_size)

    def count_samples_up_to(position: Column) -> Column:
        return trunc_div(
            position.cast("decimal(19,0)") * sample_size + offset, stratum_size
        )

    copies = count_samples_up_to(F.col("n_through")) - count_samples_up_to(
        F.col("n_through") - F.col("n")
    )
    sampled = ranked.select(
        *df.columns,
        (stratum_size / sample_size).alias("weight"),
        copies.alias("copies"),
    )
    return _replicate_rows(sampled.filter(F.col("copies") > 0), "copies")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_COPIES_PER_CHUNK))
    chunk = F.sequence(
        "chunk", F.least(F.col("chunk") + (_COPIES_PER_CHUNK - 1), count_col)
    )
    return (
        df.withColumn("chunk", F.explode(chunk_starts))
        .hint("rebalance")
        .withColumn("chunk", F.explode(chunk))
        .drop(count_col, "chunk")
    )
