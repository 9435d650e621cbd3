"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebook.llm import queries
from farebook.llm.character_model import (
    COST_UNIT,
    N_STATES,
    N_SYMBOLS,
    encode_characters,
    symbol_of,
)
from farebook.llm.deobfuscation import (
    readings,
    deobfuscate,
    compute_context_features,
    viterbi_decode,
)
from farebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        return f"{generate_text(n, 40)} you are a good cook " + " ".join(
            INSULTS * (n % 5 == 0)
        )

    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_corpus(
        spark,
        [*[(n, make_text(n)) for n in range(300)], (0, make_text(0)), (None, None)],
    )
    return fit_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("1d10t $tup1d L0S3R", "idiot stupid loser"),
        ("you are a l o s e r", "you are a loser"),
        ("i.d.i.o.t st*pid", "idiot stupid"),
        ("stu pid worth less", "stupid worthless"),
        ("stuuuupid iddiot worthlesssss goooood", "stupid idiot worthless good"),
        ("s - t - u - p - i - d l 0 5 3 r,", "stupid loser,"),
        ("lloosseerr worthle55", "loser worthless"),
        ("ＩＤＩＯＴ stu\u200bpid l\u043es\u0435r", "idiot stupid loser"),
        ("сорока 1 2 3", "сорока 1 2 3"),
        ("A good\ncook, 2024!!", "a good cook, 2024!!"),
        ("", ""),
    ],
)
def test_deobfuscate_restores_words_and_preserves_plain_text(model, written, restored):
    assert deobfuscate(pa.array([written]), model.spelling).to_pylist() == [restored]


@pytest.mark.parametrize("gap", [" ", ".", "_", " - "])
def test_spaced_out_word_is_not_split_into_shorter_words(model, gap):
    words = ["kalomi", "nerusa", "tivoka"]
    obfuscated = pa.array([f"good {gap.join(word)} cook" for word in words])
    assert deobfuscate(obfuscated, model.spelling).to_pylist() == [
        f"good {word} cook" for word in words
    ]


@settings(deadline=None, database=None)
@given(
    spans=st.lists(
        st.lists(st.sampled_from("aidots1$ .*é"), max_size=9, unique=True).map("".join)
    )
)
def test_viterbi_finds_minimum_cost_path(model, spans):
    def path_cost(path):
        state = 0
        total = sum(round(penalty * COST_UNIT) for _, penalty in path)
        for symbol in map(symbol_of, "".join(text for text, _ in path) + " "):
            total += int(model.spelling.costs[state * N_SYMBOLS + symbol])
            state = (state * N_SYMBOLS + symbol) % N_STATES if symbol else 0
        return total

    for span, decoded in zip(
        spans, viterbi_decode(pa.array(spans, pa.string()), model.spelling), strict=True
    ):
        codes, alphabet, _ = encode_characters(pa.array([span]))
        paths = list(
            itertools.product(
                *map(readings, span, *compute_context_features(codes, alphabet))
            )
        )
        matching_paths = [
            path
            for path in paths
            if "".join(text for text, _ in path) == decoded.as_py()
        ]
        assert min(map(path_cost, matching_paths)) == min(map(path_cost, paths))


def test_scoring_handles_edge_cases_and_is_robust_to_obfuscation(spark, model):
    clean = [
        None,
        "",
        " \n",
        "\x00🙂",
        generate_text(1, 50_000),
        "x" * 3000 + "ka" * 500_000,
        generate_text(2, 30),
        generate_text(2, 30),
    ]
    toxic = [
        f"{generate_text(2, 30)} idiot stupid loser",
        f"{generate_text(2, 30)} 1D10T s t u p i d looooser",
        f"{generate_text(1, 50_000)} {'idiot stupid loser ' * 500}",
    ]
    records = [(None, text) for text in clean] + [(1, text) for text in toxic]
    actual = score_toxicity(
        with_conflicting_columns(make_corpus(spark, records), "score"), model
    ).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(records) and scores[toxic[0]] == scores[toxic[1]]
    assert all(0 <= scores[text] < 0.1 for text in clean)
    assert all(scores[text] > 0.5 for text in toxic)
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("records", [[], [(1, None), (2, "idiot")]])
def test_scores_are_near_zero_without_labels(spark, records):
    docs = make_corpus(spark, records)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = rows(score_toxicity(docs, fit_toxicity_model(docs, labels)), "score")
    assert len(scores) == len(records) and all(score < 0.01 for (score,) in scores)


def test_held_out_sample_meets_f1_threshold(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    pairs = rows(scored_df, "toxic", "predicted")
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= 0.8
