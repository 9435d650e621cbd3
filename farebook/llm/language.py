"""Language identification with a byte-level bidirectional GRU."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.arrays import (
    flatten_bytes,
    batched_text_udf,
    concat_ranges,
    to_struct_array,
)
from farebook.llm.columns import valid_utf8_text, expand_struct
from farebook.llm.gru import PAD, ByteGru
from farebook.llm.training import Adam, balanced_sample, count_labels

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 256
_LEARNING_RATE = 0.05

# (bytes per window, windows per batch). Batches are small enough to fit in a CPU core's cache.
_TRAINING_BATCH = (32, 64)
_INFERENCE_BATCH = (128, 512)


class LanguageModel(NamedTuple):
    """A trained language classifier and its language labels."""

    languages: list[str]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes.

        Texts are split into consecutive windows so that long and short texts can share a batch.
        """
        width, batch_size = _INFERENCE_BATCH
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        n_windows = -(-lengths // width)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_idx] + width * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(
                data, starts[batch], offsets[text_idx[batch] + 1], width
            )
            np.add.at(
                prob_sums, text_idx[batch], self.network.label(windows).sum(axis=0).T
            )
        return np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1.0)


def fit_language_model(
    labeled_docs: DataFrame,
    max_documents: int = 10_000,
    n_units: int = 16,
    steps_per_language: int = 60,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on ``text`` and ``lang`` using backpropagation through time.

    Training uses one excerpt per document from at most ``max_documents`` documents, balanced across
    languages. Rows with no language or no letters are ignored, and duplicates count once. If there
    are no usable rows, the model has no languages.
    """
    valid_docs = labeled_docs.filter(F.col("lang").isNotNull())
    counts = count_labels(valid_docs.select(F.col("lang").alias("label")))
    excerpts = []
    if counts:
        examples = valid_docs.select(
            F.col("lang").alias("label"), _sample_excerpt().alias("text")
        )
        sample = balanced_sample(examples, counts, F.col("text"), max_documents)
        excerpts = [row for row in sample.collect() if any(map(str.isalpha, row.text))]
    excerpts.sort()
    languages, n_excerpts = np.unique(
        [row.label for row in excerpts], return_counts=True
    )
    data, offsets = flatten_bytes(
        pc.utf8_lower(pa.array([row.text for row in excerpts], pa.string()))
    )

    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(n_units, len(languages), rng)
    optimizer = Adam(network)
    width, batch_size = _TRAINING_BATCH
    # Favor common languages in ambiguous cases, but sample rare ones often enough to learn them.
    class_weights = np.sqrt([counts[language] for language in languages])
    for lr in np.linspace(
        _LEARNING_RATE, 0, steps_per_language * len(languages), endpoint=False
    ):
        labels = rng.choice(
            len(languages), batch_size, p=class_weights / class_weights.sum()
        )
        excerpt_idx = (
            np.cumsum(n_excerpts)[labels] - 1 - rng.integers(n_excerpts[labels])
        )
        starts = offsets[excerpt_idx]
        ends = offsets[excerpt_idx + 1]
        window_starts = rng.integers(
            starts, np.maximum(ends - width, starts), endpoint=True
        )
        optimizer.step(
            network.gradients(
                _extract_windows(data, window_starts, ends, width), labels
            ),
            float(lr),
        )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its mean probability as ``score``.

    Reads only ``text``, without truncation, and needs no shuffle. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first. Duplicate rows get the same result, and empty input produces empty
    output.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts)
        return to_struct_array(
            lang_pred=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )

    input_text = F.when(has_letter(), valid_utf8_text()).otherwise("")
    return expand_struct(
        docs, batched_text_udf(predict, "lang_pred string, score double")(input_text)
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter, which it needs to have a language."""
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpt() -> Column:
    """Return an excerpt at a hash-based offset, since texts often start with boilerplate."""
    n_positions = F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)) + 1
    start = F.pmod(F.hash("text"), n_positions) + 1
    return F.substring(valid_utf8_text(), start, F.lit(_EXCERPT_CHARACTERS))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` bytes from each start as (step, window), padded past the end of the text."""
    positions = starts + np.arange(width)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), PAD)
