"""Tests that raking matches all target marginals and sampling follows the calibrated rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebook.llm import mixing, queries
from farebook.llm.mixing import OTHER, TemperedTarget, fit_mixture, rake, sample_mixture
from farebook.llm.topics import with_topic
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def docs(spark):
    """Create a corpus whose dominant source is skewed toward one language."""
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 2 = 0, 'web', IF(id % 3 = 0, 'books', 'news')) AS source",
        "IF(id % 4 = 0 OR id % 5 < 2, 'en', 'fr') AS lang",
        "IF(id % 7 = 0, NULL, 'law') AS topic",
        "1 + id % 11 AS n",
    )


def token_proportions(token_counts):
    return {value: n / sum(token_counts.values()) for value, n in token_counts.items()}


def test_raking_preserves_odds_ratio_and_matches_both_marginals():
    tokens = np.array([10.0, 20, 30, 40])
    marginals = [
        (np.array([0, 0, 1, 1]), np.array([20.0, 20])),
        (np.array([0, 1, 0, 1]), np.array([10.0, 30])),
    ]
    a, b, c, d = tokens * rake(tokens, marginals, 0.4, cap=10)
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((20, 10, 400 / 600))


@pytest.mark.parametrize(("share", "max_epochs"), [(0.4, 1), (1.5, 4)])
def test_sampling_matches_three_marginals_regardless_of_partitioning(
    docs, share, max_epochs
):
    targets = {
        "source": {"web": 0.2, "books": 0.3, "news": 0.5},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": {"law": 0.8, OTHER: 0.2},
    }
    mixture = fit_mixture(docs, targets, "n", share, max_epochs)
    sampled = sample_mixture(docs, mixture)
    assert mixture.rate.max() == max_epochs
    for dimension, expected in targets.items():
        assert token_proportions(mixture.expected_tokens(dimension)) == pytest.approx(
            expected
        )
        totals = sampled.groupBy(dimension).agg(F.sum(F.expr("n * n_copies")))
        sampled_tokens = dict(totals.fillna(OTHER).collect())
        assert token_proportions(sampled_tokens) == pytest.approx(expected, abs=0.01)
        assert sum(sampled_tokens.values()) == pytest.approx(
            share * mixture.tokens.sum(), rel=0.02
        )
    assert sampled.exceptAll(sample_mixture(docs.repartition(7), mixture)).isEmpty()


def test_scarce_category_is_fully_sampled_and_unlisted_category_is_excluded(docs):
    targets = {"source": {"books": 9, "web": 1}}
    tokens_by_source = fit_mixture(docs, targets, "n", 0.5).expected_tokens("source")
    assert token_proportions(tokens_by_source) == pytest.approx(
        {"books": 1 / 3, "web": 2 / 3, OTHER: 0}, abs=0.001
    )


@pytest.mark.parametrize("dimension", ["source", "lang"])
def test_tempered_target_applies_to_each_long_tail_category(spark, dimension):
    token_counts = {"hot": 40_000, None: 50} | {
        f"small {n}": 100 + n for n in range(300)
    }
    docs = spark.createDataFrame(
        list(token_counts.items()), f"{dimension} string, n long"
    )
    target = queries.MIX_TARGETS[dimension]
    mixture = fit_mixture(docs, {dimension: target}, "n", 0.25)
    sampled = sample_mixture(docs, mixture, F.lit(0.0)).collect()
    sampled_tokens = {row[dimension]: row.n * row.sampling_rate for row in sampled}
    expected = token_proportions(
        {value: n**target.exponent for value, n in token_counts.items()}
    )
    assert token_proportions(sampled_tokens)["hot"] == pytest.approx(expected["hot"])
    assert token_proportions(sampled_tokens) == pytest.approx(expected)
    assert sum(sampled_tokens.values()) == pytest.approx(
        0.25 * sum(token_counts.values())
    )


def test_distributed_raking_matches_in_memory_rates(spark, monkeypatch):
    token_counts = {"hot": 40_000, "empty": 0, None: 1} | {
        f"small {n}": 100 + n for n in range(300)
    }
    records = [
        (source, lang, n + (2_000 if (source, lang) == ("hot", "en") else 0))
        for source, n in token_counts.items()
        for lang in (["en", "fr"] if source else ["en"])
    ]
    docs = spark.createDataFrame(records, "source string, lang string, n long")
    targets = {"source": TemperedTarget(0.5), "lang": {"en": 3, OTHER: 2}}

    def compute_rates():
        sampled = sample_mixture(
            docs, fit_mixture(docs, targets, "n", 0.25), F.lit(0.0)
        )
        return {(row.source, row.lang): row.sampling_rate for row in sampled.collect()}

    in_memory_rates = compute_rates()
    assert in_memory_rates[None, "en"] == pytest.approx(1)
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    monkeypatch.delattr(mixing, "rake")
    assert compute_rates() == pytest.approx(in_memory_rates, rel=1e-8)


def test_warns_on_conflicting_targets(docs):
    targets = {"lang": {"en": 1, "fr": 3}, "same": {"en": 3, "fr": 1}}
    with pytest.warns(UserWarning, match="conflict"):
        fit_mixture(docs.withColumn("same", docs.lang), targets, "n", 0.1)


def test_topic_assignment_uses_full_text_and_picks_first_topic_on_tie(spark):
    texts = [
        None,
        "",
        "Court, PRICE!",
        "price price court rights",
        generate_text(1, 50_000) + "\ttheorem.",
    ]
    result = rows(with_topic(make_corpus(spark, enumerate(texts))), "doc_id", "topic")
    assert result == list(
        enumerate(["general", "general", "commerce", "law", "science"])
    )


def test_production_mix_meets_targets_using_tokenizer_counts(spark, sample_dir):
    docs = queries.documents(spark, sample_dir)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TRAINING_TOKENIZER))
    texts = [text or "" for _, text in rows(docs, "doc_id", "text")]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    mix_pdf = queries.source_mixture(spark, sample_dir).orderBy("doc_id").toPandas()
    assert mix_pdf.n_tokens.tolist() == [len(encoding) for encoding in encodings]

    expected_tokens = mix_pdf.n_tokens * mix_pdf.sampling_rate
    assert expected_tokens.sum() == pytest.approx(
        queries.MIX_SHARE * mix_pdf.n_tokens.sum()
    )
    target_weights = (
        mix_pdf.groupby("lang").n_tokens.sum() ** queries.MIX_TARGETS["lang"].exponent
    )
    assert token_proportions(
        dict(expected_tokens.groupby(mix_pdf.lang).sum())
    ) == pytest.approx(token_proportions(dict(target_weights)))

    sampled_ids = (
        queries.build_training_mix(docs).where("n_copies > 0").select("doc_id")
    )
    assert [doc_id for (doc_id,) in rows(sampled_ids)] == mix_pdf.doc_id[
        mix_pdf.kept
    ].tolist()
    # Only fitting requires tokenization; sampling whole rows needs no Python UDFs.
    assert "Python" not in sampled_ids._jdf.queryExecution().executedPlan().toString()


def test_assigns_sampling_rate_to_all_edge_case_rows(spark):
    records = [
        (None, None, None, None),
        (1, "", "en", "a"),
        (2, "x y", None, "a"),
        (2, "x y", None, "a"),
    ]
    result = queries.build_training_mix(
        with_conflicting_columns(make_corpus(spark, records), "topic", "n_copies")
    ).collect()
    assert [row.sampling_rate for row in result] == [0.5] * 4
    assert len({row.n_copies for row in result if row.doc_id == 2}) == 1
    assert_extra_columns_preserved(result)
    assert queries.build_training_mix(make_corpus(spark, [])).collect() == []
