"""Corpus resampling to target token shares across multiple dimensions, using raking."""

import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.columns import uniform_hash
from farebook.operators.joins import balanced_join
from farebook.sources.scratch import (
    release,
    stash,
    materialize_with_metrics,
    unique_name,
)

# Fallback category for nulls and for values missing from a target's weights.
OTHER = "(other)"

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 5000

# Maximum number of cells to rake in memory. Larger inputs are raked in Spark, with the same result.
_CELLS_IN_MEMORY = 250_000


class TemperedTarget(NamedTuple):
    """Target shares proportional to ``tokens ** exponent``: 1 preserves the mix, 0 is uniform.

    Every distinct value, including null, gets its own target, regardless of cardinality.
    """

    exponent: float


Target = Mapping[str, float] | TemperedTarget


class Mixture(NamedTuple):
    """The token count and sampling rate of each cell (a combination of dimension values).

    ``cells`` has one column per dimension, in ``targets`` order, then ``tokens`` and ``rate``.
    """

    targets: Mapping[str, Target]
    cells: DataFrame

    @property
    def tokens(self) -> np.ndarray:
        """Token counts of all cells, collected to the driver and sorted by dimension values."""
        return np.array([row.tokens for row in sorted(self.cells.collect())])

    @property
    def rate(self) -> np.ndarray:
        """Sampling rates of all cells, collected to the driver and sorted by dimension values."""
        return np.array([row.rate for row in sorted(self.cells.collect())])

    def expected_tokens(self, dimension: str) -> dict[str, float]:
        """Return the expected number of sampled tokens for each value of ``dimension``."""
        axis = self.cells.columns[list(self.targets).index(dimension)]
        return dict(
            self.cells.groupBy(axis)
            .agg(F.sum(F.col("tokens") * F.col("rate")))
            .collect()
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: str,
    share: float,
    max_epochs: float = 1,
) -> Mixture:
    """Fit sampling rates that select ``share`` of the corpus's ``tokens`` and meet all ``targets``.

    ``targets`` maps each column to per-value weights or a :class:`TemperedTarget`. Nulls and values
    without a weight map to ``OTHER``, which is sampled only if it has a weight itself. No document
    is sampled more than ``max_epochs`` times on average: a value with too few tokens is sampled at
    that cap, and the shortfall is redistributed to the others. If the targets still conflict, a
    warning reports the remaining error, and the last target is matched most closely.

    Documents are aggregated in one pass, then every cell is raked: in memory if there are few
    cells, otherwise in Spark without collecting them. Null and negative token counts count as 0.
    """
    if not targets or not 0 < share <= max_epochs:
        raise ValueError(
            "give at least one target, and a share above 0 and up to max_epochs"
        )
    axis_targets = {
        f"axis_{index}": target for index, target in enumerate(targets.values())
    }
    n_tokens = F.sum(F.greatest(F.col(tokens), F.lit(0))).cast("double").alias("tokens")
    group_cols = [
        _target_category(name, targets[name]).alias(axis)
        for name, axis in zip(targets, axis_targets)
    ]
    cells, metrics = materialize_with_metrics(
        docs.groupBy(*group_cols).agg(n_tokens), n_cells=F.count("*")
    )
    fit = _fit_in_memory if metrics["n_cells"] <= _CELLS_IN_MEMORY else _fit_in_spark
    cell_rates = fit(cells, axis_targets, share, max_epochs)
    release(cells)
    return Mixture(dict(targets), cell_rates)


def document_draw(seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) by hashing ``seed``, ``doc_id`` and ``text``.

    The value is stable across partitionings and retries, and duplicate rows get the same value.
    """
    return uniform_hash(F.lit(seed), F.col("doc_id"), F.col("text"))


def sample_mixture(
    docs: DataFrame, mixture: Mixture, draw: Column | None = None
) -> DataFrame:
    """Add each document's ``sampling_rate`` and its number of copies in the sample, ``n_copies``.

    A rate of at most 1 is a probability. Rates are stochastically rounded using ``draw``, which
    defaults to :func:`document_draw`. Documents with no tokens are sampled at their cell's rate,
    and documents in unknown cells are never sampled. Empty input produces empty output.
    """
    axis_cols = {
        unique_name("axis"): _target_category(name, target)
        for name, target in mixture.targets.items()
    }
    join_keys = list(axis_cols)
    rate_col = unique_name("rate")
    rates = mixture.cells.drop("tokens").toDF(*join_keys, rate_col)
    joined = balanced_join(docs.withColumns(axis_cols), rates, join_keys, "left")
    doc_rate = F.coalesce(rate_col, F.lit(0.0))
    n_copies = F.floor(doc_rate + (document_draw() if draw is None else draw))
    return joined.withColumns({"sampling_rate": doc_rate, "n_copies": n_copies}).drop(
        rate_col, *join_keys
    )


def rake(
    tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    start: float,
    cap: float,
) -> np.ndarray:
    """Compute each cell's sampling rate, up to ``cap``, by iterative proportional fitting.

    Each margin holds the cells' category codes and the target token count per code. Rates are
    scaled to each margin's targets in turn until convergence. A category's shortfall is assigned
    only to its cells below ``cap``; otherwise a long tail would take thousands of iterations.
    """
    uncapped = np.full(len(tokens), float(start))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for codes, quota in margins:
            sampled = np.bincount(codes, tokens * np.minimum(uncapped, cap))
            max_error = max(
                max_error, np.abs(sampled - quota).sum() / max(quota.sum(), 1)
            )
            factors = np.divide(
                quota, sampled, out=np.ones(len(quota)), where=sampled > 0
            )
            adjustable = np.bincount(codes, tokens * uncapped * (uncapped < cap))
            can_boost = (sampled < quota) & (adjustable > _TOLERANCE * quota)
            factors[can_boost] = (
                1 + (quota - sampled)[can_boost] / adjustable[can_boost]
            )
            uncapped = np.minimum(uncapped * factors[codes], cap / _TOLERANCE)
        if max_error < _TOLERANCE:
            break
    else:
        _warn_of_conflict(max_error)
    return np.minimum(uncapped, cap)


def _fit_in_memory(
    cells: DataFrame, targets: Mapping[str, Target], share: float, cap: float
) -> DataFrame:
    """Return ``cells`` with a ``rate`` column, fitted on the driver to each axis's target."""
    rows = sorted(cells.collect())
    cell_tokens = np.array([row.tokens for row in rows], float)
    margins = []
    for axis, target in enumerate(targets.values()):
        categories, codes = _encode_axis(rows, axis)
        available = np.bincount(codes, cell_tokens)
        if isinstance(target, TemperedTarget):
            weights = available**target.exponent
        else:
            weights = np.array(
                [target.get(category, 0.0) for category in categories], float
            )
        margins.append(
            (
                codes,
                _allocate_with_caps(
                    share * cell_tokens.sum(), weights, cap * available
                ),
            )
        )
    columns = {
        axis: pa.array([row[axis] for row in rows], pa.string()) for axis in targets
    }
    columns |= {"tokens": cell_tokens, "rate": rake(cell_tokens, margins, share, cap)}
    return cells.sparkSession.createDataFrame(pa.table(columns))


def _fit_in_spark(
    cells: DataFrame, targets: Mapping[str, Target], share: float, cap: float
) -> DataFrame:
    """Distributed :func:`_fit_in_memory`, with one aggregation and join per margin per pass."""
    state = stash(cells.withColumn("uncapped", F.lit(float(share))))
    for axis, target in targets.items():
        sums = stash(cells.groupBy(axis).agg(F.sum("tokens").alias("tokens")))
        margin = sums.select(
            axis, _wanted(sums, axis, target, share, cap).alias(f"{axis}_wanted")
        )
        previous = state
        state = stash(balanced_join(state, margin, [axis]))
        release(previous, sums)

    tokens, uncapped, sampled, adjustable, quota = map(
        F.col, "tokens uncapped drawn free wanted".split()
    )
    rate = F.least(uncapped, F.lit(cap))
    can_boost = (sampled < quota) & (adjustable > _TOLERANCE * quota)
    factor = F.when(can_boost, 1 + (quota - sampled) / adjustable).when(
        sampled > 0, quota / sampled
    )
    scaled = F.least(uncapped * factor.otherwise(1.0), F.lit(cap / _TOLERANCE))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for axis in targets:
            margin = state.groupBy(axis).agg(
                F.sum(tokens * rate).alias("drawn"),
                F.sum(F.when(uncapped < cap, tokens * uncapped).otherwise(0.0)).alias(
                    "free"
                ),
                F.max(f"{axis}_wanted").alias("wanted"),
            )
            margin, metrics = materialize_with_metrics(
                margin, gap=F.sum(F.abs(sampled - quota)), total=F.sum(quota)
            )
            max_error = max(max_error, metrics["gap"] / max(metrics["total"], 1))
            updated = balanced_join(state, margin, [axis]).withColumn(
                "uncapped", scaled
            )
            previous = state
            state = stash(updated.drop("drawn", "free", "wanted"))
            release(previous, margin)
        if max_error < _TOLERANCE:
            break
    else:
        _warn_of_conflict(max_error)
    cell_rates = stash(state.select(*cells.columns, rate.alias("rate")))
    release(state)
    return cell_rates


def _warn_of_conflict(max_error: float) -> None:
    warnings.warn(
        f"the targets conflict: {max_error:.4%} of the tokens miss them",
        skip_file_prefixes=(__file__.removesuffix(".py"),),
    )


def _allocate_with_caps(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a limit."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        if not (shares > limits).any():
            break
        is_active &= shares < limits
        shares = np.minimum(shares, limits)
    return shares


def _wanted(
    sums: DataFrame, axis: str, target: Target, share: float, cap: float
) -> Column:
    """Express :func:`_allocate_with_caps` as a column over ``sums``, the ``tokens`` per value."""
    if isinstance(target, TemperedTarget):
        weight = F.pow("tokens", F.lit(target.exponent))
    else:
        map_args = [
            F.lit(arg) for name, value in target.items() for arg in (name, float(value))
        ]
        weight = F.coalesce(F.create_map(*map_args)[F.col(axis)], F.lit(0.0))
    limit = cap * F.col("tokens")
    scale = 0.0
    prev_n_active = None
    while True:
        quota = F.when(weight > 0, F.least(scale * weight, limit)).otherwise(0.0)
        is_active = (weight > 0) & (quota < limit)
        remaining, active_weight, n_active = sums.agg(
            share * F.sum("tokens") - F.sum(F.when(is_active, 0.0).otherwise(quota)),
            F.sum(F.when(is_active, weight)),
            F.count_if(is_active),
        ).first()
        if n_active in (0, prev_n_active):
            return quota
        scale = max(scale, remaining / active_weight)
        prev_n_active = n_active


def _target_category(column: str, target: Target) -> Column:
    """Return a document's category for ``target``, falling back to ``OTHER``."""
    value = F.col(column).cast("string")
    has_target = (
        value.isNotNull()
        if isinstance(target, TemperedTarget)
        else value.isin(list(target))
    )
    return F.when(has_target, value).otherwise(OTHER)


def _encode_axis(
    cells: Sequence[tuple[str, ...]], axis: int
) -> tuple[list[str], np.ndarray]:
    values, codes = np.unique(
        np.array([cell[axis] for cell in cells], object), return_inverse=True
    )
    return values.tolist(), codes
