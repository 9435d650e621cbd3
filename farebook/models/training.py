"""Helpers for fitting linear models on categorical trip features."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.trips import pickup_date
from farebook.sources.scratch import (
    create_scratch_dir,
    release,
    materialize_with_metrics,
)

# Use far more hash buckets than categories to keep collisions rare.
_NUM_HASH_FEATURES = 1 << 14

# Relative convergence tolerance for the loss or gradient. Failing to converge within the iteration
# limit is an error.
_TOLERANCE = 1e-4
_MOST_ITERATIONS = 1000


def picked_up_before(cutoff: date) -> Column:
    """Return whether a trip is in the training period; false if its pickup time is null."""
    return F.coalesce(pickup_date() < cutoff, F.lit(False))


def hour_of_day_type(time: str) -> Column:
    """Encode the hour as 0-23 on weekdays and 24-47 on weekends."""
    return F.hour(time) + F.when(F.weekday(time) >= 5, 24).otherwise(0)


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit an iterative linear ``estimator``, raising ``RuntimeError`` if it doesn't converge."""
    model = estimator.setTol(_TOLERANCE).setMaxIter(_MOST_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        raise RuntimeError(
            f"the fit has not converged after {_MOST_ITERATIONS} iterations"
        )
    return model


def fit_on_aggregates(
    aggregates: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit ``estimator`` on ``feature_cols``, ``label`` and ``weight``; return None on empty input.

    Each row aggregates all trips with the same categorical feature values. Features are hashed, so
    the model needs no vocabulary and can score null and unseen values.
    """
    aggregates, metrics = materialize_with_metrics(aggregates, n_cells=F.count("*"))
    if not metrics["n_cells"]:
        return None
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
    )
    model = fit_to_convergence(estimator, hasher.transform(aggregates))
    release(aggregates)
    # Save and reload so the training summary and its session aren't serialized into scoring tasks.
    path = f"{create_scratch_dir(aggregates.sparkSession, 'model')}/fitted"
    model.save(path)
    return PipelineModel([hasher, model.load(path)])
