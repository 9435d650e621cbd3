"""Token counts and packed IDs match the tokenizers library; sequences are full and balanced."""

import json
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebook.llm import queries
from farebook.llm.bpe import Vocabulary
from farebook.llm.packing import assemble_sequences, pack_longest_first, pack_documents
from farebook.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, tokenizer_path
from farebook.llm.token_counts import count_tokens
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  what we'll've said,\n\n\tisn't it?  ",
    "<|endoftext|>a <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ é ½ ²3 ４５ 你好 🙂🙂 \x00\x1c\x85\xa0 x",
    "a" * 5001,
    generate_text(1, 3000).replace(" ", ""),
    generate_text(2, 40_000),
]

TEXT_FRAGMENTS = [*"'stdm aA1.\n\t\xa0é́Σ", "re", "ve", "ll", "  ", "<|endoftext|>"]


@cache
def both(name):
    return Vocabulary(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(deadline=None, max_examples=200, database=None)
@given(
    texts=st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
)
def test_vectorized_bpe_matches_reference_token_ids(name, texts):
    encoded = both(name)[0].encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [reference_token_ids(name, text) for text in texts]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary(str(tmp_path / "other.json"))


def test_token_counting_handles_edge_cases_and_avoids_shuffle(spark, sample_dir):
    records = [*enumerate(EDGE_CASE_TEXTS), (1, "twice"), (1, "twice"), (None, "no id")]
    docs = with_conflicting_columns(make_corpus(spark, records), "n_tokens")
    actual = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).collect()
    assert len(actual) == len(records)
    assert all(
        row.n_tokens == len(reference_token_ids(COUNTING_TOKENIZER, row.text))
        for row in actual
    )
    assert_extra_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(queries.token_counts(spark, sample_dir))


def test_sample_token_counts_match_reference(spark, sample_dir):
    texts = rows(queries.documents(spark, sample_dir), "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in sizes
    ]


def test_empty_input_produces_no_counts_or_pieces(spark):
    empty_df = make_corpus(spark, [])
    assert count_tokens(empty_df, tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    assert (
        pack_documents(empty_df, tokenizer_path(TRAINING_TOKENIZER), 2).collect() == []
    )


def test_packing_selects_lowest_cost_sequence_with_capacity():
    def assign_sequences(attention_weight):
        return [
            piece.sequence
            for piece in pack_longest_first([8, 3, 3, 3, 2], 12, attention_weight)
        ]

    assert assign_sequences(attention_weight=0) == [0, 1, 1, 1, 0]
    assert assign_sequences(attention_weight=1) == [0, 1, 1, 1, 1]


@settings(deadline=None, database=None)
@given(sizes=st.lists(st.integers(1, 60)), capacity=st.integers(1, 25))
def test_every_token_is_packed_once_in_fewest_sequences(sizes, capacity):
    sequence_offsets = defaultdict(int)
    doc_offsets = [0] * len(sizes)
    for piece in pack_longest_first(sizes, capacity, 0.1):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.document],
            sequence_offsets[piece.sequence],
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequence_offsets[piece.sequence] += piece.length
        doc_offsets[piece.document] += piece.length
    assert doc_offsets == sizes and len(sequence_offsets) == -(-sum(sizes) // capacity)


def test_packing_round_trips_edge_cases_regardless_of_partitioning(spark):
    def pack(docs):
        return pack_documents(
            docs, tokenizer_path(TRAINING_TOKENIZER), 2, 100, pool_bytes=50_000
        )

    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20 + n, generate_text(n, n)) for n in range(80)],
    ]
    pieces = pack(with_conflicting_columns(make_corpus(spark, records), "start", "ids"))
    assert rows(pieces) == rows(pack(make_corpus(spark, records[::-1], 7)))

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 100).collect()
    }
    restored = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in rows(
        pieces.drop("doc_tokens", "ids")
    ):
        restored[doc_id] += np.frombuffer(sequences[sequence_id].ids, "<u4")[offset:][
            :length
        ].tolist()
    assert restored == {
        doc_id: [*reference_token_ids(TRAINING_TOKENIZER, text), 2]
        for doc_id, text in records
    }


@pytest.mark.parametrize(("n_copies", "width"), [(1, 4), (2, 10), (3, 8)])
def test_packing_keeps_duplicates_and_does_not_pad_power_of_two_lengths(
    spark, n_copies, width
):
    docs = make_corpus(spark, [(7, "a")] * n_copies + [(None, "a")])
    pieces = pack_documents(docs, tokenizer_path(TRAINING_TOKENIZER), 2, 10)
    (sequence,) = assemble_sequences(pieces, 10, pad_id=9).collect()
    tokens = [*reference_token_ids(TRAINING_TOKENIZER, "a"), 2] * (n_copies + 1)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == tokens + [9] * (
        width - len(tokens)
    )


def test_sample_packing_matches_reference_ids_with_minimal_padding(spark, sample_dir):
    texts = rows(queries.documents(spark, sample_dir), "doc_id", "text")
    ids = {
        doc_id: np.array([*reference_token_ids(TRAINING_TOKENIZER, text), 2], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 4096)
