"""Running totals and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import ceil_div, magnitude_bucket


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    counts: Sequence[str],
) -> DataFrame:
    """Add ``<count>_through`` and ``<count>_total`` for each column named in ``counts``.

    ``<count>_through`` is the group's cumulative sum in ``order_by`` order, including the current
    row and its ties. ``<count>_total`` is the sum over the whole group.

    A plain window would sort each group in one task. Instead, ``block``, which must be
    non-decreasing in the sort order, splits groups into blocks that are summed in parallel. Each
    block starts with a carry row holding the sums of all preceding blocks, so no join is needed.
    ``df`` is used twice; pass an aggregated DataFrame so that Spark can reuse its shuffle.
    """
    rows = df.withColumn("_block", block)
    running_window = Window.partitionBy(*group_by).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        (F.sum(name).over(running_window) - F.col(name)).alias(f"_carry_{name}")
        for name in counts
    ]
    totals = [F.sum(name).over(group_window).alias(f"_total_{name}") for name in counts]
    carry_rows = (
        rows.groupBy(*group_by, "_block")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .select(*group_by, "_block", F.lit(True).alias("_is_carry"), *offsets, *totals)
    )
    block_window = Window.partitionBy(*group_by, "_block").orderBy(
        F.desc("_is_carry"), *order_by
    )
    sums = {}
    for name in counts:
        sums[f"{name}_through"] = F.sum(F.coalesce(f"_carry_{name}", name)).over(
            block_window
        )
        sums[f"{name}_total"] = F.max(f"_total_{name}").over(block_window)
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(sums)
        .filter(F.col("_is_carry").isNull())
        .select(*df.columns, *sums)
    )


def with_session_start(
    intervals: DataFrame, group_by: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize ``[first, last]`` intervals, adding each one's session start as ``run_start``.

    A session continues while each interval starts at most ``max_gap`` after all earlier ones have
    ended. Each group is sorted in one task, so pre-aggregate until its row count is bounded by the
    time range rather than by trip volume.
    """
    window = Window.partitionBy(*group_by).orderBy("first", "last")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = F.when(F.col("first") - max_prev_end <= max_gap, None).otherwise(
        F.col("first")
    )
    with_starts = intervals.withColumn("run_start", session_start)
    return with_starts.withColumn("run_start", F.max("run_start").over(window))


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the value at the 1-based ``position``.

    The input must have cumulative value counts in ``n_through``.
    """
    return F.min(F.when(F.col("n_through") >= position, F.col(value_col)))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    fractions: Mapping[str, tuple[int, int]],
    few_values: bool = False,
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and a quantile for each named fraction ``(a, b)`` per group.

    Uses the nearest-rank method: the value at position ``ceil(n * a / b)``, with no interpolation.

    Equal values are counted before the shuffle, and the counts are ranked in blocks. Set
    ``few_values`` if ``value`` is an integer with a small range, such as trip duration in seconds:
    all counts of a group then fit in one task, which saves two shuffles.
    """
    value_counts = df.groupBy(*group_by, value.alias("value")).agg(
        F.count("*").alias("n")
    )
    if few_values:
        running_window = Window.partitionBy(*group_by).orderBy("value")
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            "n_through": F.sum("n").over(running_window),
            "n_total": F.sum("n").over(group_window),
        }
        ranked = value_counts.withColumns(sums)
    else:
        ranked = add_running_totals(
            value_counts, group_by, ["value"], magnitude_bucket("value"), ["n"]
        )
    quantiles = [
        value_at("value", ceil_div(F.col("n_total") * numerator, denominator)).alias(
            name
        )
        for name, (numerator, denominator) in fractions.items()
    ]
    return ranked.groupBy(*group_by).agg(
        F.sum("n").alias("n_values"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        *quantiles,
    )
