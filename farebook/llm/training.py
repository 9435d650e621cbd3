"""Size-limited sampling and an optimizer for model training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.columns import uniform_hash

MAX_LABELS = 1000


def count_labels(df: DataFrame) -> dict:
    """Count rows per ``label``, sorted by label. Raise if there are over ``MAX_LABELS`` labels."""
    counts = df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return dict(counts)


def balanced_sample(
    df: DataFrame, label_counts: dict, sample_key: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each label.

    ``label_counts`` comes from :func:`count_labels`. Rows are selected by a hash of ``sample_key``,
    so the sample and its order are independent of the file layout. Rows are filtered before the
    shuffle.
    """
    quota = max_rows / len(label_counts)
    fractions = F.create_map(
        *[
            F.lit(item)
            for label, n in label_counts.items()
            for item in (label, quota / n)
        ]
    )
    scaled_hash = (uniform_hash(sample_key) / fractions[F.col("label")]).alias("turn")
    sampled = df.select("*", scaled_hash).filter(F.col("turn") < 1).distinct()
    return sampled.orderBy("turn", *df.columns).limit(max_rows).drop("turn")


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each weight by up to roughly ``learning_rate``."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for param, mean, mean_square, grad in zip(
            self._weights, self._means, self._squares, gradients
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.01 * (grad**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
