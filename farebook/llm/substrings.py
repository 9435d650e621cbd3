"""Substring deduplication: use recompression to remove passages seen earlier in the corpus.

Consecutive windows with the same high-level symbol (anchor) form a span, and the first shuffle
groups spans by anchor. A span with the same words as an earlier one is a duplicate in its entirety.
If an anchor has only one span left, its windows are first occurrences. Windows are hashed
individually only when an anchor appears in different contexts, such as at the boundary of a copied
passage. A second shuffle then finds the first occurrence of each.

Both stages emit only potential first occurrences, so extra copies of a passage add no data after
the first shuffle. That shuffle salts hot anchors across tasks, and the second resolves the spans
that remain.

A span of n consecutive windows is encoded as a single integer, ``start * width + n - 1``.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farebook.functions.numbers import quoted
from farebook.llm.arrays import (
    MIB,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    iter_text_slices,
)
from farebook.llm.columns import text_or_empty, expand_struct, with_row_key
from farebook.llm.recompression import hash_pair, find_window_anchors, hash_windows
from farebook.operators.joins import find_hot_keys, salt_count
from farebook.session import get_shuffle_partitions
from farebook.sources.scratch import release, stash, unique_name

# Number of documents to sample per task when detecting hot anchors.
_SAMPLES_PER_TASK = 50


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Deduplicate passages, adding ``kept_text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window of ``window_words`` words that also occurs earlier, either in a document with a
    smaller ``doc_id`` or in the same document. Windows are matched against the original input.
    ``kept_text`` is the remaining words joined by single spaces. No duplicate is missed. Windows
    are compared by 96-bit hash, and spans with the same anchor by 64-bit hash.

    A null text has no words, and nothing is removed from a text shorter than a window. Long texts
    are not truncated. Each row is a separate document: rows with the same id are ordered by text
    hash, and a duplicate row counts as a later copy. Null ids sort first. Empty input produces
    empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    keyed, key = with_row_key(docs, "doc_id", "text")
    spans_col = unique_name("open_spans")
    first_spans_col = unique_name("first_spans")
    row = F.col(key).alias("row")
    text = text_or_empty().cast("binary").alias("text")

    deduplicated = _deduplicate_spans(keyed.select(row, text), window_words).toDF(
        key, spans_col
    )
    # Both uses of this join read the same columns, so Spark shuffles the texts only once.
    with_spans = keyed.select(key, "text").join(deduplicated, key, "left")
    unique_spans = F.filter(spans_col, lambda span: span["is_alone"])["span"]
    candidate_spans = F.filter(spans_col, lambda span: ~span["is_alone"])["span"]

    windows = _map_texts(
        with_spans.select(row, text, candidate_spans.alias("spans")),
        partial(_hash_candidate_windows, width=window_words),
        "name long, check int, row long, start int",
    )
    first_seen = windows.groupBy("name", "check").agg(
        F.min("row").alias(key), F.min_by("start", "row").cast("long").alias("start")
    )
    verified = first_seen.groupBy(key).agg(
        F.collect_list(F.col("start") * window_words).alias(first_spans_col)
    )

    new_spans = F.flatten(F.array_compact(F.array(unique_spans, first_spans_col)))
    joined = with_spans.join(verified, key, "left").join(
        keyed.drop("text"), key, "left"
    )
    joined = joined.select(*map(quoted, docs.columns), new_spans.alias(first_spans_col))
    result = expand_struct(
        joined, _make_trim_udf(window_words)(text, first_spans_col)
    ).drop(first_spans_col)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _deduplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Drop duplicate spans and collect the rest per ``row`` as (``span``, ``is_alone``) structs.

    ``is_alone`` marks an anchor's only distinct span. It is always false for a hot anchor, because
    each task sees only some of its spans.
    """
    n_salts = salt_count(F.col("anchor"), _find_hot_anchors(texts, width))
    salt = F.when(n_salts > 1, F.pmod(F.hash("row", "span"), n_salts))
    window_spec = Window.partitionBy("anchor", "salt").orderBy("name", "row", "span")
    prev_hash = F.lag("name").over(window_spec)
    next_hash = F.lead("name").over(window_spec)
    return (
        _extract_spans(texts, width)
        .withColumn("salt", salt)
        .withColumn("is_repeat", F.col("name").eqNullSafe(prev_hash))
        .where(~F.col("is_repeat"))
        .withColumn("is_alone", F.coalesce(prev_hash, next_hash, "salt").isNull())
        .groupBy("row")
        .agg(F.collect_list(F.struct("span", "is_alone")))
    )


def _find_hot_anchors(texts: DataFrame, width: int) -> dict[int, int]:
    """Find anchors that would cause skew. They affect only partitioning, never the result."""
    fraction = min(
        _SAMPLES_PER_TASK * get_shuffle_partitions(texts) / max(texts.count(), 1), 1.0
    )
    sampled = stash(
        _extract_spans(texts.sample(fraction, seed=1), width).select("anchor")
    )
    hot_anchors = find_hot_keys(sampled, F.col("anchor"))
    release(sampled)
    return hot_anchors


def _extract_spans(texts: DataFrame, width: int) -> DataFrame:
    schema = "anchor long, name long, row long, span long"
    return _map_texts(texts, partial(_extract_batch_spans, width=width), schema)


def _map_texts(texts: DataFrame, function: Callable, schema: str) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                function(batch[part])
                for part in iter_text_slices(batch["text"], MIB // 4)
            )

    return texts.mapInArrow(map_batches, schema)


def _extract_batch_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per span of consecutive windows that share an anchor occurrence."""
    doc_words = [_hash_words(text.split()) for text in batch["text"].to_pylist()]
    words = np.concatenate(doc_words)
    lengths = np.array([len(doc) for doc in doc_words])
    anchors, occurrences = find_window_anchors(words, width)

    n_windows = np.maximum(lengths - width + 1, 0)
    doc_idx = np.repeat(np.arange(len(doc_words)), n_windows)
    starts = concat_ranges(np.zeros_like(n_windows), n_windows)
    positions = lengths_to_offsets(lengths)[doc_idx] + starts
    run_starts = np.flatnonzero(run_start_mask(occurrences[positions]))
    offsets = positions[run_starts]
    n_extra = np.diff(run_starts, append=len(positions)) - 1
    # Every window in a span contains its anchor, so the first and last windows cover all its words.
    windows = hash_windows(words, width)
    span_hashes = hash_pair(
        hash_pair(windows[offsets], windows[offsets + n_extra]),
        n_extra.astype(np.uint64),
    )
    return pa.record_batch(
        {
            "anchor": anchors[offsets].view(np.int64),
            "name": span_hashes.view(np.int64),
            "row": batch["row"].take(doc_idx[run_starts]),
            "span": starts[run_starts] * width + n_extra,
        }
    )


def _hash_candidate_windows(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return 96-bit hashes of the windows in the candidate spans, deduplicated per document."""
    words, starts, positions = [], [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
        starts.append(_starts_within(spans, width))
        doc_words = text.split() if len(starts[-1]) else []
        is_needed = _is_covered(starts[-1], len(doc_words), width)
        positions.append(len(words) + np.cumsum(is_needed)[starts[-1]] - 1)
        words += compress(doc_words, is_needed.tobytes())
    rows = np.repeat(
        batch["row"].to_numpy(), [len(doc_starts) for doc_starts in starts]
    )
    starts, positions = np.concatenate(starts).astype(np.int32), np.concatenate(
        positions
    )
    hashes, check_hashes = (
        hash_windows(_hash_words(words, seed), width)[positions] for seed in (1, 2)
    )
    columns = {
        "name": hashes.view(np.int64),
        "check": (check_hashes >> 32).astype(np.int32),
        "row": rows,
    }
    is_first = ~pd.DataFrame(columns).duplicated().to_numpy()
    return pa.record_batch(columns | {"start": starts}).filter(is_first)


def _make_trim_udf(width: int) -> Callable[..., Column]:
    @F.arrow_udf("kept_text binary, n_words long, n_removed long")
    def trim(texts: pa.Array, new_spans: pa.Array) -> pa.Array:
        kept_texts, n_words, n_removed = [], [], []
        for text, spans in zip(texts, new_spans):
            words = text.as_py().split()
            is_removed = _is_covered(
                _starts_outside(spans, len(words), width), len(words), width
            )
            kept_texts.append(b" ".join(compress(words, (~is_removed).tobytes())))
            n_words.append(len(words))
            n_removed.append(np.count_nonzero(is_removed))
        return to_struct_array(
            kept_text=kept_texts, n_words=n_words, n_removed=n_removed
        )

    return trim.asNondeterministic()


def _hash_words(words: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def _starts_within(spans: pa.ListScalar, width: int) -> np.ndarray:
    encoded = (
        np.sort(spans.values.to_numpy()) if spans.is_valid else np.zeros(0, np.int64)
    )
    starts, n_extra = np.divmod(encoded, width)
    return concat_ranges(starts, n_extra + 1)


def _starts_outside(spans: pa.ListScalar, n_words: int, width: int) -> np.ndarray:
    is_outside = np.ones(max(n_words - width + 1, 0), bool)
    is_outside[_starts_within(spans, width)] = False
    return np.flatnonzero(is_outside)


def _is_covered(starts: np.ndarray, n_words: int, width: int) -> np.ndarray:
    """Return a boolean mask of the words covered by the windows at ``starts``."""
    deltas = np.zeros(n_words + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0
