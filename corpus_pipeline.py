"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last only filter rows and preserve the input schema. To run the pipeline as a job::

    spark-submit corpus_pipeline.py --data corpus --output sequences
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.columns import filter_rows
from farebook.llm.exact_duplicates import mark_exact_duplicates
from farebook.llm.language import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_language,
)
from farebook.llm.packing import assemble_sequences
from farebook.llm.queries import (
    SEQUENCE_TOKENS,
    documents,
    build_training_mix,
    pack_training_documents,
)
from farebook.llm.simhash import mark_near_duplicates
from farebook.session import get_spark_session
from farebook.sources.paths import exists
from farebook.sources.scratch import release, materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language probability below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the labels in the ``lang`` column. If every label is null, only
    documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return filter_rows(docs, lambda df: identify_language(df, model).filter(is_known))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return filter_rows(docs, lambda df: mark_exact_duplicates(df).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep the smallest ID per cluster."""
    return filter_rows(
        docs,
        lambda df: mark_near_duplicates(df, shingle_words=3, max_bits=2).filter("kept"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents sampled for the training mix. A null source or language is its own group."""
    return filter_rows(
        docs, lambda df: build_training_mix(df).filter(F.col("n_copies") > 0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. A stage's input and intermediate tables are
    released as soon as its output is written.
    """
    docs = documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write padded training sequences for a corpus, failing fast if the output path exists."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    spark = get_spark_session("corpus-pipeline")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    assemble_sequences(run(spark, args.data), SEQUENCE_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
