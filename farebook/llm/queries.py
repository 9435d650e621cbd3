"""Queries that run each corpus operator on a dataset directory with production settings."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.columns import text_or_empty
from farebook.llm.embeddings import mark_similar_vectors
from farebook.llm.exact_duplicates import mark_exact_duplicates, normalized_text
from farebook.llm.language import fit_language_model, identify_language
from farebook.llm.mixing import (
    TemperedTarget,
    document_draw,
    fit_mixture,
    sample_mixture,
)
from farebook.llm.packing import pack_documents
from farebook.llm.personal_data import replace_personal_data
from farebook.llm.simhash import mark_near_duplicates
from farebook.llm.substrings import remove_repeated_passages
from farebook.llm.token_counts import count_tokens
from farebook.llm.topics import with_topic
from farebook.llm.toxicity import fit_toxicity_model, score_toxicity
from farebook.sources.dataset import table_path
from farebook.sources.parquet import read_table
from farebook.sources.scratch import stash

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096

# Sample half of the tokens, downweighting large sources, languages and topics.
MIX_SHARE = 0.5
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9),
}

SURROGATE_KEY_SETTING = "spark.farebook.surrogateSecret"
_DEMO_SURROGATE_KEY = "a public key, for trials only"

EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW equal_texts AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id,
           row_number() OVER (ORDER BY doc_id NULLS FIRST) AS turn,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT turn, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
windows AS (
    SELECT *,
           string_agg(word, ' ') OVER (
               PARTITION BY turn ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
           ) AS passage
    FROM words
),
repeats AS (
    SELECT turn, place, word,
           place + 20 <= n_words
               AND row_number() OVER (PARTITION BY passage ORDER BY turn, place) > 1 AS is_repeat
    FROM windows
),
kept AS (
    SELECT turn, place, word
    FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY turn ORDER BY place ROWS 19 PRECEDING)
),
trimmed AS (
    SELECT turn, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept
    GROUP BY turn
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN trimmed USING (turn)
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, table_path(data_dir, "documents"))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory`` (default: ``TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Add the production mix's sampling results to ``docs``, weighted by training token count."""
    return _fit_and_sample_mixture(_with_topic_and_tokens(docs), document_draw())


def _with_topic_and_tokens(docs: DataFrame) -> DataFrame:
    return count_tokens(with_topic(docs), tokenizer_path(TRAINING_TOKENIZER))


def _fit_and_sample_mixture(enriched: DataFrame, draw: Column) -> DataFrame:
    mixture = fit_mixture(enriched, MIX_TARGETS, "n_tokens", MIX_SHARE)
    return sample_mixture(enriched, mixture, draw)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production tokenizer and sequence length, and add checksums."""
    tokenizer = tokenizer_path(TRAINING_TOKENIZER)
    chunks = pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize personal data in each text, using the secret key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    if key == _DEMO_SURROGATE_KEY:
        warnings.warn(
            f"set {SURROGATE_KEY_SETTING}: the default key is public", stacklevel=2
        )
    replaced = replace_personal_data(documents(spark, data_dir), key)
    n_entities = F.size("surrogates").cast("long").alias("n_entities")
    kinds = F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",").alias(
        "kinds"
    )
    return replaced.select("doc_id", "text", n_entities, kinds)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows; return word counts and a digest of each remaining text."""
    trimmed = remove_repeated_passages(documents(spark, data_dir), window_words=20)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_words", "n_removed", digest)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors within each label at a cosine similarity threshold of 0.93."""
    marked = mark_similar_vectors(
        read_table(spark, table_path(data_dir, "embeddings")), 0.93
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, table_path(data_dir, "labels")).filter(~is_held_out())
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 2."""
    marked = mark_near_duplicates(
        documents(spark, data_dir), shingle_words=3, max_bits=2
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return marked.select("doc_id", fingerprint_hex, "component_id", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling rate in the mix and whether it was sampled."""
    enriched = _with_topic_and_tokens(documents(spark, data_dir))
    columns = ["doc_id", *MIX_TARGETS, "n_tokens"]
    # Materialize without the text column, so that fitting and sampling don't both tokenize it.
    metadata = stash(enriched.select(*columns, document_draw().alias("draw")))
    is_kept = (F.col("n_copies") > 0).alias("kept")
    return _fit_and_sample_mixture(metadata, F.col("draw")).select(
        *columns, "sampling_rate", is_kept
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the 4,096-token sequences."""
    chunks = pack_training_documents(documents(spark, data_dir))
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    docs = documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalized_text(), 256)
    )
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 1,024-token context."""
    counted = count_tokens(
        documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > 1024).alias("over_limit")
    return counted.select("doc_id", n_bytes, "n_tokens", over_limit)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = documents(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
