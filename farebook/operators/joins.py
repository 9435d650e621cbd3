"""Skew-resistant joins using broadcasting and key salting.

A plain shuffle join sends all rows of a key to one task. Adaptive query execution splits a skewed
partition only above a size threshold and only if no downstream step requires the partitioning, so
trip-level and line-level joins don't rely on it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from farebook.functions.numbers import quoted, row_hash
from farebook.session import get_shuffle_partitions
from farebook.sources.scratch import materialize_with_metrics, unique_name

BROADCAST_LIMIT_SETTING = "spark.farebook.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# A key is hot if it has this fraction of an average task's rows. Small keys aren't worth salting.
_HOT_KEY_TASK_FRACTION = 0.5
_MIN_HOT_KEY_ROWS = 100

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_HOT_KEY_SAMPLE_ROWS = 20

# Hash partitioning balances tasks only if each salt covers a small fraction of a task's rows.
_SALTS_PER_HOT_SHARE = 32

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class JoinStats(NamedTuple):
    """Known statistics for one side of a join. They affect the plan but never the result."""

    n_rows: int | None = None
    n_bytes: int | None = None
    unique_keys: bool = False


_UNKNOWN_STATS = JoinStats()


def balanced_join(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_stats: JoinStats = _UNKNOWN_STATS,
    stored_stats: JoinStats = _UNKNOWN_STATS,
) -> DataFrame:
    """Perform a skew-resistant equivalent of ``rows.join(stored, keys, how)``.

    ``stored`` is broadcast if its estimated size is within ``spark.farebook.maxBroadcastBytes``.
    Otherwise both sides are shuffled with their hot keys salted. Either side may be scanned more
    than once, so pass tables or projections of them. ``how`` must be ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.

    Statistics supplied by the caller are not recomputed. An inner join broadcasts ``rows`` instead
    if ``row_stats`` shows that it is within the limit.
    """
    if how == "inner" and _fits_broadcast(rows, row_stats):
        return F.broadcast(rows).join(stored, list(keys))
    if stored_stats.n_bytes is None:
        stored_stats = stored_stats._replace(
            **stored.agg(*size_metrics(stored)).first().asDict()
        )
    return _join(rows, stored, keys, how, row_stats, stored_stats)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`balanced_join`, but materialize ``summary`` first to avoid recomputing it."""
    materialized, metrics = materialize_with_metrics(
        summary, n_bytes=_estimate_total_bytes(summary)
    )
    return _join(rows, materialized, keys, how, _UNKNOWN_STATS, JoinStats(**metrics))


def size_metrics(df: DataFrame, where: Column | bool = True) -> tuple[Column, Column]:
    """Return row and byte count aggregates for :class:`JoinStats`, observable during a write."""
    return F.count_if(F.lit(where)).alias("n_rows"), _estimate_total_bytes(
        df, where
    ).alias("n_bytes")


def find_hot_keys(
    df: DataFrame, key: Column, stats: JoinStats = _UNKNOWN_STATS
) -> dict[int, int]:
    """Map each hot value of the 64-bit ``key`` to the number of salts it needs.

    A key is hot if it has at least half of an average task's rows, so there are at most about
    twice as many hot keys as tasks. They are detected from a sample of a few dozen rows per task.
    """
    if stats.unique_keys:
        return {}
    n_rows = df.count() if stats.n_rows is None else stats.n_rows
    threshold = max(
        _HOT_KEY_TASK_FRACTION * n_rows / get_shuffle_partitions(df), _MIN_HOT_KEY_ROWS
    )
    sampled = df.sample(_HOT_KEY_SAMPLE_ROWS / threshold, seed=0).select(
        key.alias("key")
    )
    counts = (
        sampled.groupBy("key").count().filter(F.col("count") >= _HOT_KEY_SAMPLE_ROWS)
    )
    return {
        value: 4
        ** math.ceil(math.log(_SALTS_PER_HOT_SHARE * count / _HOT_KEY_SAMPLE_ROWS, 4))
        for value, count in counts.collect()
    }


def salt_count(key: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return the salt count :func:`find_hot_keys` assigned to ``key``, or 1 if it isn't hot."""
    by_count = defaultdict(list)
    for value, n_salts in hot_keys.items():
        by_count[n_salts].append(value)
    return F.coalesce(
        *[F.when(key.isin(values), n) for n, values in by_count.items()], F.lit(1)
    )


def _estimate_total_bytes(df: DataFrame, where: Column | bool = True) -> Column:
    """Return an aggregate estimating in-memory size, which compressed file sizes understate."""
    lengths = [
        F.coalesce(F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    fixed_bytes = F.lit(8 * (1 + len(df.columns)))
    return F.coalesce(F.sum(F.when(F.lit(where), sum(lengths, fixed_bytes))), F.lit(0))


def _fits_broadcast(df: DataFrame, stats: JoinStats) -> bool:
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return stats.n_bytes is not None and stats.n_bytes <= int(limit)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_stats: JoinStats,
    right_stats: JoinStats,
) -> DataFrame:
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"the join type must be one of {', '.join(_JOIN_TYPES)}, not {how}"
        )
    if _fits_broadcast(right, right_stats):
        return left.join(F.broadcast(right), list(keys), how)
    return _salted_join(left, right, keys, how, left_stats, right_stats)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_stats: JoinStats,
    right_stats: JoinStats,
) -> DataFrame:
    """Join with each hot key salted on one side and its matching rows replicated on the other."""
    # Cast to a common type so equal keys hash the same even if one side uses a narrower type.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )

    hot_left = find_hot_keys(left, key_hash, left_stats)
    # Only an inner join can replicate its left rows without changing the result.
    hot_right = find_hot_keys(right, key_hash, right_stats) if how == "inner" else {}
    hot_right = {
        value: n for value, n in hot_right.items() if n > hot_left.get(value, 0)
    }
    hot_left = {value: n for value, n in hot_left.items() if value not in hot_right}

    salt_col = unique_name("salt")
    left = _with_salt(left, salt_col, key_hash, dealt=hot_left, repeated=hot_right)
    right = _with_salt(right, salt_col, key_hash, dealt=hot_right, repeated=hot_left)
    return left.join(right.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def _with_salt(
    df: DataFrame,
    salt_col: str,
    key: Column,
    dealt: Mapping[int, int],
    repeated: Mapping[int, int],
) -> DataFrame:
    """Assign one salt per row for ``dealt`` keys; replicate rows per salt for ``repeated`` keys."""
    is_hot_key = key.isin(list(dealt))
    if dealt:
        # Salting by row position spreads exact duplicates, which a content hash can't. Sorting
        # first keeps the salts deterministic across task retries, unlike random salts.
        hashable = [
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        ]
        df = df.sortWithinPartitions(F.when(is_hot_key, row_hash(hashable)))
    row_salt = F.array(F.pmod(F.hash(salt_col), salt_count(key, dealt)))
    all_salts = F.sequence(F.lit(0), salt_count(key, repeated) - 1)
    salts = F.when(is_hot_key, row_salt).otherwise(all_salts)
    return df.withColumn(salt_col, F.monotonically_increasing_id()).withColumn(
        salt_col, F.explode(salts)
    )
