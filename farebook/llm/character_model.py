"""A character n-gram language model of word spelling, fitted on a whole corpus."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.llm.arrays import (
    MIB,
    decode_code_points,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from farebook.llm.columns import valid_utf8_text

# Model alphabet: a word boundary, a-z, and five hash buckets for all other letters.
BREAK = 0
N_SYMBOLS = 32
_FIRST_CLASS_SYMBOL = 27

# Each symbol is predicted from the previous three in its word, which form the model state.
_CONTEXT_LENGTH = 3
N_STATES = N_SYMBOLS**_CONTEXT_LENGTH

# Costs are negative log probabilities, quantized to this many integer units per nat.
COST_UNIT = 16

# Minimum relative weight of the lower-order model, regardless of how frequent a context is.
_MIN_BACKOFF = 0.02

# String terminator in flat character arrays. It is whitespace, so it never occurs within a word.
END = "\n"


class CharacterModel(NamedTuple):
    """The cost of each symbol in each state, indexed by ``state * N_SYMBOLS + symbol``."""

    costs: np.ndarray

    def worst_costs(self, words: pa.Array) -> np.ndarray:
        """Return the maximum character cost in each word, including its terminator."""
        codes, alphabet, offsets = encode_characters(words)
        return np.maximum.reduceat(
            self.costs[compute_ngram_indices(codes, alphabet)], offsets[:-1]
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a smoothed character 4-gram model on the full, lowercased ``text`` of every document.

    Each task aggregates into a fixed-size table, so the driver collects at most about a million
    counts.
    """
    texts_df = docs.select(valid_utf8_text().alias("text"))
    counts_df = (
        texts_df.mapInArrow(_count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n"))
    )
    ngrams, frequencies = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.bincount(ngrams, frequencies, N_STATES * N_SYMBOLS)

    probabilities = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
    for context_length in range(_CONTEXT_LENGTH + 1):
        order_counts = counts.reshape(-1, N_SYMBOLS**context_length, N_SYMBOLS).sum(
            axis=0
        )
        backoff_probs = np.tile(
            probabilities, (len(order_counts) // len(probabilities), 1)
        )
        totals = order_counts.sum(axis=1, keepdims=True)
        prior = N_SYMBOLS + _MIN_BACKOFF * totals
        probabilities = (order_counts + prior * backoff_probs) / (totals + prior)
    costs = np.rint(-COST_UNIT * np.log(probabilities.ravel())).astype(np.int16)
    costs[BREAK] = 0
    return CharacterModel(costs)


def symbol_of(character: str) -> int:
    """Map a lowercase character to its model symbol. Non-letters map to ``BREAK``."""
    if character in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(character)
    if character.isalpha():
        return _FIRST_CLASS_SYMBOL + ord(character) % (N_SYMBOLS - _FIRST_CLASS_SYMBOL)
    return BREAK


def encode_characters(strings: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Return character codes, alphabet and offsets for the flattened ``END``-terminated strings."""
    terminated = pc.binary_join_element_wise(strings.cast(pa.string()), "", END)
    codes, code_points = pd.factorize(decode_code_points(flatten_bytes(terminated)[0]))
    return (
        codes,
        list(map(chr, code_points)),
        lengths_to_offsets(pc.utf8_length(terminated).to_numpy()),
    )


def compute_ngram_indices(codes: np.ndarray, alphabet: list[str]) -> np.ndarray:
    """Return the cost table index of each observed character from :func:`encode_characters`."""
    symbols = np.array([symbol_of(char) for char in alphabet], np.int32)[codes]
    ngrams, in_word = symbols.copy(), True
    for lag in range(1, _CONTEXT_LENGTH + 1):
        lagged_symbols = np.roll(symbols, lag) * in_word
        ngrams += lagged_symbols * N_SYMBOLS**lag
        in_word = lagged_symbols != BREAK
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_STATES * N_SYMBOLS, np.int64)
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 4 * MIB):
            words = pc.utf8_split_whitespace(pc.utf8_lower(batch["text"][chunk])).values
            distinct_words, word_counts = pc.value_counts(words).flatten()
            codes, alphabet, offsets = encode_characters(distinct_words)
            weights = np.repeat(word_counts.to_numpy(), np.diff(offsets))
            np.add.at(counts, compute_ngram_indices(codes, alphabet), weights)
    # Consecutive word boundaries carry no spelling information.
    counts[BREAK] = 0
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})
