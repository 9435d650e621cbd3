"""Each pipeline stage filters the input of the next, and all remaining documents are packed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from farebook.llm.queries import documents
from farebook.sources.parquet import overwrite_table
from farebook.sources.scratch import create_scratch_dir
from tests.llm.support import make_corpus, with_conflicting_columns
from tests.support import rows


def test_each_stage_filters_rows_and_preserves_columns(spark, sample_dir, tmp_path):
    sample = documents(spark, sample_dir).drop("n_chars")
    long_text = " ".join(text for (text,) in rows(sample.filter("lang = 'de'"), "text"))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "12 34"),
        (None, "?"),
        (-4, long_text),
        (-4, long_text),
        (-5, f"{long_text} und"),
    ]
    docs = with_conflicting_columns(
        sample.union(make_corpus(spark, edge_cases)), "kept", "score", "topic"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = overwrite_table(
            stage(spark, docs, sample_dir), str(tmp_path / name)
        )
        assert filtered_df.dtypes == docs.dtypes
        assert rows(filtered_df.select("kept", "score").distinct()) == [("mine",) * 2]
        docs, ids_by_stage[name] = filtered_df, [
            doc_id for (doc_id,) in rows(filtered_df, "doc_id")
        ]

    edge_case_ids = [
        [doc_id for doc_id in ids if doc_id < 0] for ids in ids_by_stage.values()
    ]
    assert edge_case_ids[:3] == [[-5, -4, -4], [-5, -4], [-5]]
    assert (
        len(ids_by_stage["language_id"]) > 995
        and len(ids_by_stage["exact_dedup"]) < 950
    )
    assert (
        0.3
        < len(ids_by_stage["source_mixing"]) / len(ids_by_stage["simhash_near_dedup"])
        < 0.7
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    packed_ids = [doc_id for (doc_id,) in rows(pieces.filter("start = 0"), "doc_id")]
    assert packed_ids == ids_by_stage["source_mixing"]


@pytest.mark.parametrize("n_rows", [0, 40])
def test_pipeline_runs_from_data_directory(spark, sample_dir, tmp_path, n_rows):
    documents(spark, sample_dir).limit(n_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scratch_root = Path(urlparse(create_scratch_dir(spark, "marker")).path).parent
    existing_paths = set(scratch_root.iterdir())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
    assert bool(pieces) == bool(n_rows) and all(
        len(row.ids) == 4 * row.length for row in pieces
    )


def test_job_writes_full_sequences_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path
):
    documents(spark, sample_dir).limit(200).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = str(tmp_path / "sequences")
    arguments = ["--data", str(tmp_path), "--output", output]
    corpus_pipeline.main(arguments)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    sequences = spark.read.parquet(output).collect()
    assert len(sequences) > 1 and sum(4096 - row.n_tokens for row in sequences) < 4096
    assert all(sum(row.piece_lengths) == row.n_tokens for row in sequences)


def test_no_known_languages_drops_only_texts_without_letters(spark):
    docs = make_corpus(spark, [(1, "word"), (2, "42"), (3, None)])
    assert rows(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        (1,)
    ]
