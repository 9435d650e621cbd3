"""Tests for the GRU's gradients and for language identification on held-out documents."""

import numpy as np
import pytest

from farebook.llm import queries
from farebook.llm.gru import PAD, ByteGru
from farebook.llm.language import fit_language_model, identify_language
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

# Two of the synthetic languages use the same letters, so only byte order distinguishes them.
SYLLABLES = {
    "ab": ("ka", "lo", "mi"),
    "ba": ("ak", "ol", "im"),
    "ru": ("да", "но", "ми"),
}

TRAINING_RECORDS = [
    (n, generate_text(n, 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(30)
]


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(param.astype(float) for param in ByteGru.untrained(3, 4, rng)))
    windows = rng.integers(3, size=(6, 5)).astype(np.uint8)
    labels = rng.integers(4, size=5)
    windows[4:, 0] = PAD

    def compute_loss():
        return -np.log(
            network.label(windows)[:, labels, range(5)][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_predictions_ignore_padding_and_use_later_context():
    network = ByteGru.untrained(4, 2, np.random.default_rng(0))

    def predict(text):
        return network.label(np.frombuffer(text, np.uint8)[:, None])

    assert np.allclose(predict(b"abc"), predict(b"abc\xff\xff")[:3])
    assert not np.allclose(predict(b"abc")[0], predict(b"abd")[0])


def test_identifies_language_of_edge_case_rows_from_full_text(spark):
    dirty_records = [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, "word", None),
        TRAINING_RECORDS[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(make_corpus(spark, TRAINING_RECORDS + dirty_records))
    )
    expected = {None: "und", "": "und", "12 + 3 🙂": "und"}
    expected |= {
        generate_text(99, 8, syllables): lang for lang, syllables in SYLLABLES.items()
    }
    expected[
        generate_text(1, 2000, SYLLABLES["ab"])
        + generate_text(1, 50_000, SYLLABLES["ba"]).upper()
    ] = "ba"
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text, "xx") for text in expected] * 2), "score"
    )
    result = identify_language(docs, model).collect()
    assert model.languages == sorted(SYLLABLES) and len(result) == 2 * len(expected)
    assert all(row.lang_pred == expected[row.text] for row in result)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result
    )
    assert_extra_columns_preserved(result)
    assert identify_language(make_corpus(spark, []), model).collect() == []


def test_training_is_independent_of_partitioning_and_row_order(spark):
    corpora = make_corpus(spark, TRAINING_RECORDS, 1), make_corpus(
        spark, TRAINING_RECORDS[::-1], 5
    )
    first, second = (
        fit_language_model(docs, 30, steps_per_language=3) for docs in corpora
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_language_is_undetermined_without_training_data(spark):
    result = identify_language(
        make_corpus(spark, [(1, "word")]), fit_language_model(make_corpus(spark, []))
    )
    assert rows(result, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    result = queries.languages(spark, sample_dir).join(
        queries.documents(spark, sample_dir), "doc_id"
    )
    pairs = rows(result.filter("held_out"), "lang", "lang_pred")
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.98
