"""Substring deduplication matches a brute-force scan that tracks every window in a set."""

import hashlib
import random

import numpy as np
import pytest

from farebook.llm import queries, substrings
from farebook.llm.recompression import find_window_anchors
from farebook.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql, rows


def brute_force_deduplicate_substrings(records, width):
    seen = set()
    for doc_id, text in sorted(records):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        kept_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), kept_text.decode()


@pytest.mark.parametrize("n_letters", [1, 2, 3, 10, 1000])
@pytest.mark.parametrize("width", [1, 2, 7, 20, 50])
def test_equal_windows_have_equal_anchors_regardless_of_context(n_letters, width):
    rng = np.random.default_rng(width)
    alphabet = rng.integers(2**64, size=n_letters, dtype=np.uint64)
    periodic_runs = [
        np.tile(rng.choice(alphabet, rng.integers(1, 6)), rng.integers(1, 5))
        for _ in range(60)
    ]
    source = np.concatenate(periodic_runs)
    words = np.concatenate(
        [
            source[offset : offset + width + 3]
            for offset in rng.integers(len(source), size=900)
        ]
    )
    anchors = find_window_anchors(words, width)[0]
    anchor_by_window = {}
    for start, anchor in enumerate(anchors):
        assert (
            anchor_by_window.setdefault(words[start : start + width].tobytes(), anchor)
            == anchor
        )


def test_random_text_has_sparse_unique_anchors():
    words = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    anchors, occurrences = find_window_anchors(words, 20)
    assert len(set(anchors)) == len(set(occurrences)) < len(words) / 4


@pytest.mark.parametrize("width", [1, 20])
def test_edge_case_deduplication_matches_brute_force(spark, width):
    rng = random.Random(1)
    passage = generate_text(0, 300).split()
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "x " * 500,
        "x y z " * 90,
        generate_text(1, 30_000),
        "é\xa0b\x1cc\x00 " * 25,
    ]
    for n in range(120):
        start = rng.randrange(260)
        shared_text = "\r\n".join(passage[start : start + rng.choice([19, 20, 21, 40])])
        texts.append(
            f"{generate_text(10 + n, n % 30)} {shared_text}\x0b{generate_text(500 + n, n % 7)}"
        )
    records = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result_df = remove_repeated_passages(make_corpus(spark, records), width)
    expected = list(brute_force_deduplicate_substrings(records, width))
    assert rows(result_df, "doc_id", "n_words", "n_removed", "kept_text") == expected


def test_frequent_passage_triggers_skew_handling_and_is_kept_once(spark):
    passage = generate_text(0, 20)
    texts = [f"{generate_text(n, n % 2)} {passage}" for n in range(3000)] + [
        generate_text(1, 40)
    ]
    records = list(zip(random.Random(2).sample(range(10_000), len(texts)), texts))
    docs = make_corpus(spark, records)
    assert substrings._find_hot_anchors(
        docs.selectExpr("doc_id AS row", "binary(text) AS text"), 20
    )
    actual = rows(
        remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert actual == list(brute_force_deduplicate_substrings(records, 20))


def test_exact_duplicate_documents_skip_window_matching(spark):
    docs = make_corpus(spark, [(n, generate_text(0, 400)) for n in range(5, 50)])
    texts = docs.selectExpr("doc_id AS row", "binary(text) AS text")
    assert rows(substrings._deduplicate_spans(texts, 20), "row") == [(5,)]


def test_duplicate_row_counts_as_later_occurrence_and_null_id_sorts_first(spark):
    first = generate_text(1, 25)
    second = generate_text(2, 30)
    docs = make_corpus(spark, [(5, first), (5, first), (None, second), (1, second)])
    result_df = remove_repeated_passages(
        with_conflicting_columns(docs, "n_words", "spans")
    )
    assert rows(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (1, 30),
        (5, 0),
        (5, 25),
    ]
    assert_extra_columns_preserved(result_df.collect())


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
    assert rows(
        remove_repeated_passages(make_corpus(spark, [(1, None)])),
        "n_words",
        "kept_text",
    ) == [(0, "")]


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate_substrings(
        rows(queries.documents(spark, sample_dir), "doc_id", "text"), 20
    )
    digests = [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    ]
    assert rows(queries.repeated_passages(spark, sample_dir)) == digests


def test_sample_deduplication_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_equals_sql(result_df, queries.REPEATED_PASSAGES_SQL, sample_dir)
