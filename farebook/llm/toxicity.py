"""Toxicity scoring for deobfuscated text.

The score is a logistic function of the toxic term frequencies in the deobfuscated text. A term is a
whole word or a prefix of four to eight letters, so stems also match word forms unseen in training.
The toxic vocabulary and its weights are learned from labelled documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.llm.arrays import (
    MIB,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    map_distinct,
    batched_text_udf,
    to_struct_array,
    iter_text_slices,
)
from farebook.llm.character_model import CharacterModel, fit_character_model
from farebook.llm.columns import valid_utf8_text, expand_struct
from farebook.llm.deobfuscation import deobfuscate
from farebook.llm.training import Adam, balanced_sample, count_labels
from farebook.operators.joins import join_summary
from farebook.sources.scratch import release, materialize_with_metrics

_STEM_LENGTHS = range(4, 9)

# Added to each text's word count so that short texts don't get inflated term frequencies.
_SMOOTHING_WORDS = 100

# Candidate term thresholds: toxic document count, and toxic-to-clean document frequency ratio.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_RATE_RATIO = 4

_SPARSITY, _SHRINKAGE = 0.05, 0.1
_FITTING_STEPS = 600


class ToxicityModel(NamedTuple):
    """A character-level spelling model, toxic ``terms``, their ``weights`` and the ``bias``."""

    spelling: CharacterModel
    terms: pa.Array
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8000, max_terms: int = 2000
) -> ToxicityModel:
    """Fit the spelling model on all ``docs`` and the term weights on the labelled ones.

    ``labels`` has columns ``doc_id`` and ``toxic``. At most ``max_documents`` labelled documents
    are sampled, class-balanced where possible; sample weights restore the true class proportions.
    Null labels are dropped, conflicting labels resolve to toxic, and documents are deduplicated.
    If there are no labels, every text scores near 0.
    """
    spelling = fit_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().join(docs, "doc_id", "left_semi")
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    label_counts = count_labels(doc_labels)
    if label_counts:
        doc_labels = balanced_sample(
            doc_labels, label_counts, F.col("doc_id"), max_documents
        )
    labelled = join_summary(
        docs.select("doc_id", valid_utf8_text().alias("text")), doc_labels, ["doc_id"]
    )
    examples = (
        labelled.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
    deobfuscated = batched_text_udf(
        lambda texts: deobfuscate(texts, spelling), "string"
    )("text").alias("text")
    sample, metrics = materialize_with_metrics(
        examples.distinct().select("label", deobfuscated),
        n_toxic=F.count_if("label"),
        n_clean=F.count_if(~F.col("label")),
    )
    terms = _select_candidate_terms(
        sample, max(metrics["n_toxic"], 1), max(metrics["n_clean"], 1), max_terms
    )

    features_udf = batched_text_udf(
        lambda texts: _compute_term_frequencies(texts, terms),
        "term array<long>, density array<double>",
    )
    table = (
        expand_struct(sample, features_udf("text"))
        .withColumn("text", F.xxhash64("text"))
        .toArrow()
    )
    release(sample)
    table = table.sort_by([("text", "ascending"), ("label", "ascending")])
    return ToxicityModel(
        spelling, terms, *_fit_weights(table, len(terms), label_counts)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the deobfuscated text is toxic.

    Reads only ``text`` and needs no shuffle. Null and empty texts get the minimum score, the same
    as a text with no toxic terms. Long texts are scored by term frequency, without truncation.
    Duplicate rows get the same score, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        term_ids, frequencies = _compute_term_frequencies(
            deobfuscate(texts, model.spelling), model.terms
        ).flatten()
        contributions = (
            model.weights[term_ids.values.to_numpy()] * frequencies.values.to_numpy()
        )
        doc_indices = pc.list_parent_indices(term_ids).to_numpy()
        return pa.array(
            _sigmoid(model.bias + np.bincount(doc_indices, contributions, len(texts)))
        )

    return docs.withColumn(
        "score", batched_text_udf(score_batch, "double")(valid_utf8_text())
    )


def _extract_terms(tokens: pa.Array) -> pa.LargeListArray:
    """Return the terms of each whitespace-delimited token. Only whole words end in a space."""
    words = pc.split_pattern_regex(tokens, r"[^\pL\pM]+")
    lengths = pc.utf8_length(words.values).to_numpy()
    forms = [pc.binary_join_element_wise(words.values, "", " ")]
    forms += [
        pc.utf8_slice_codeunits(words.values, 0, length) for length in _STEM_LENGTHS
    ]
    has_form = lengths[:, None] >= [1, *_STEM_LENGTHS]
    word_indices, form_indices = np.nonzero(has_form)
    terms = pa.concat_arrays(forms).take(form_indices * len(lengths) + word_indices)
    return to_list_array(
        terms, lengths_to_offsets(has_form.sum(axis=1))[words.offsets.to_numpy()]
    )


def _compute_term_frequencies(texts: pa.Array, terms: pa.Array) -> pa.StructArray:
    """Return the indices of the ``terms`` in each text and their smoothed counts per 100 words."""

    def lookup_term_ids(tokens: pa.Array) -> pa.Array:
        token_terms = _extract_terms(tokens)
        ids = pc.index_in(token_terms.values, terms).fill_null(-1).to_numpy()
        return to_list_array(
            ids[ids >= 0], lengths_to_offsets(ids >= 0)[token_terms.offsets.to_numpy()]
        )

    tokens = pc.ascii_split_whitespace(texts)
    matches = concat_lists(
        map_distinct(lookup_term_ids, tokens.values), tokens.offsets.to_numpy()
    )
    pairs = pc.list_parent_indices(matches).to_numpy() << 32 | matches.values.to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    doc_indices, term_ids = pairs >> 32, pairs & 0xFFFFFFFF
    frequencies = (
        100
        * counts
        / (np.diff(tokens.offsets.to_numpy())[doc_indices] + _SMOOTHING_WORDS)
    )
    offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    term_ids, frequencies = (
        pa.ListArray.from_arrays(offsets, values) for values in (term_ids, frequencies)
    )
    return to_struct_array(term=term_ids, density=frequencies)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document counts, one batch per slice of texts."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 2 * MIB):
            texts = batch["text"][chunk]
            labels = batch["label"][chunk].to_numpy(zero_copy_only=False)
            terms = _extract_terms(
                pc.ascii_split_whitespace(texts).values.unique()
            ).values.unique()
            doc_terms = _compute_term_frequencies(texts, terms).field("term")
            is_toxic, term_ids = (
                labels[pc.list_parent_indices(doc_terms)],
                doc_terms.values.to_numpy(),
            )
            toxic_counts, clean_counts = (
                np.bincount(term_ids[mask], None, len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )


def _select_candidate_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> pa.Array:
    """Select the terms most strongly associated with toxic documents."""
    counts = sample.mapInArrow(
        _count_document_frequencies, "term string, toxic long, clean long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    candidates = counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (ratio >= _MIN_RATE_RATIO)
    )
    top_terms = candidates.orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term").take(
        max_terms
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _fit_weights(
    table: pa.Table, n_terms: int, label_counts: dict
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative term weights."""
    is_toxic = table["label"].to_numpy()
    term_ids, frequencies = (
        pc.list_flatten(table[name]).to_numpy() for name in ("term", "density")
    )
    doc_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["term"]).to_numpy()
    )
    n_labelled = np.array([label_counts.get(False, 0), label_counts.get(True, 0)])
    class_priors = n_labelled / max(n_labelled.sum(), 1)
    n_sampled = np.maximum(np.bincount(is_toxic, minlength=2), 1)
    sample_weights = (len(table) * class_priors / n_sampled)[is_toxic.astype(int)]

    weights = np.zeros(n_terms)
    bias = np.array([-5.0])
    optimizer = Adam([weights, bias])
    for learning_rate in np.linspace(0.1, 0, _FITTING_STEPS, endpoint=False):
        scores = _sigmoid(
            bias + np.bincount(doc_indices, weights[term_ids] * frequencies, len(table))
        )
        errors = sample_weights * (scores - is_toxic)
        gradients = np.bincount(term_ids, errors[doc_indices] * frequencies, n_terms)
        optimizer.step(
            [gradients + _SPARSITY + _SHRINKAGE * weights, errors.sum()], learning_rate
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
