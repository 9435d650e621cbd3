"""Tests for exact and near-duplicate detection against SQL and brute-force references."""

import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from farebook.llm import exact_duplicates, queries
from farebook.llm.exact_duplicates import mark_exact_duplicates
from farebook.llm.simhash import mark_near_duplicates, simhash
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    brute_force_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, assert_equals_sql, rows, settings


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_components(records, max_bits):
    ids = [doc_id for doc_id, _ in records]
    fingerprints = [reference_simhash(text) for _, text in records]
    component_ids = brute_force_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
    )
    return sorted(zip(ids, fingerprints, component_ids))


def test_exact_duplicates_match_sql_on_sample(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_equals_sql(result, queries.EXACT_DUPLICATES_SQL, sample_dir)


def test_exact_duplicates_handle_bucket_collisions_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_BUCKET_BITS", 2)
    texts = [
        None,
        "",
        " ",
        "É",
        "é",
        "ÉA",
        "Éa",
        "abcd",
        "ABCD",
        "abcd\x00",
        "abcdabcd",
        "abcde",
    ]
    texts += (
        ["a" * n for n in range(1, 14)]
        + ["abcdefgh", "efghabcd"]
        + ["The HOT text"] * 700
    )
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result = mark_exact_duplicates(
            make_corpus(spark, enumerate(texts)), block_bytes=4
        )
        assert rows(result, "doc_id", "keep_id", "group_size", "kept") == sorted(
            expected
        )


def test_long_texts_are_compared_in_full(spark):
    long_text = generate_text(1, 200_000)
    docs = make_corpus(
        spark, enumerate([long_text + "a", long_text + "b", long_text.upper() + "A"])
    )
    result = mark_exact_duplicates(docs, block_bytes=2**18)
    assert rows(result, "doc_id", "keep_id") == [(0, 2), (1, 1), (2, 2)]


@pytest.mark.parametrize(
    ("mark", "kept"),
    [
        (mark_exact_duplicates, [(None, "z"), (1, "x"), (1, "y")]),
        (mark_near_duplicates, [(None, "y"), (None, "z"), (1, "x")]),
    ],
)
def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark, mark, kept):
    docs = make_corpus(spark, [(1, "x"), (1, "x"), (1, "y"), (None, "y"), (None, "z")])
    result = mark(with_conflicting_columns(docs, "kept", "fingerprint", "keep_id"))
    assert result.count() == 5 and rows(result.filter("kept"), "doc_id", "text") == kept
    assert_extra_columns_preserved(result.collect())


@pytest.mark.parametrize("mark", [mark_exact_duplicates, mark_near_duplicates])
def test_empty_input_returns_no_rows(spark, mark):
    assert mark(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "É b", "a b c d", "a\xa0b\x0bC d\x1ce", "a b " * 40_000],
    ids=lambda text: repr(text[:12]),
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize("max_bits", [2, 5])
def test_pivot_join_matches_brute_force_with_sharded_cells(spark, max_bits):
    rng = random.Random(2)
    records = [(-1, None), (-2, ""), (-3, " ")]
    for doc_id in rng.sample(range(10_000), 400):
        words = generate_text(doc_id % 3, 120).split()
        for _ in range(doc_id % 4):
            words[rng.randrange(120)] = f"edit{doc_id}"
        records.append((doc_id, " ".join(words)))
    expected = brute_force_simhash_components(records, max_bits)
    result = mark_near_duplicates(
        make_corpus(spark, records), max_bits=max_bits, shard_rows=4
    )
    assert rows(result, "doc_id", "component_id") == [
        (n, component_id) for n, _, component_id in expected
    ]
    assert (
        4
        < len({component_id for *_, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
    )


def test_near_duplicates_match_brute_force_on_sample(spark, sample_dir):
    records = rows(queries.documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (n, f"{fingerprint:016x}", component_id)
        for n, fingerprint, component_id in brute_force_simhash_components(records, 2)
    ]
    result = queries.near_duplicates(spark, sample_dir)
    assert rows(result) == [
        (n, fingerprint, component_id, n == component_id)
        for n, fingerprint, component_id in expected
    ]
