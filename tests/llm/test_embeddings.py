"""Tests that the subspace similarity join matches a brute-force comparison of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from farebook.llm.embeddings import mark_similar_vectors
from tests.llm.support import (
    assert_extra_columns_preserved,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support import rows

EMBEDDING_SCHEMA = pa.schema(
    [("vec_id", "int64"), ("embedding", pa.list_(pa.float64())), ("label", "int32")]
)
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, records):
    row_dicts = [dict(zip(EMBEDDING_SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, EMBEDDING_SCHEMA)
    ).repartition(3)


@pytest.mark.parametrize(
    ("length", "block_size", "cell_rows"), [(64, 8, 2048), (13, 3, 6)]
)
def test_links_near_threshold_are_counted_once(spark, length, block_size, cell_rows):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, length))[rng.integers(12, size=700)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.1, 0.5, (700, 1)
    )
    vectors[:40] = vectors[0]
    vectors[40:160] = vectors[0] + rng.normal(0, 0.01, (120, length))
    ids = rng.permutation(700).tolist()
    labels = rng.integers(2, size=700)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = brute_force_component_ids(ids, lambda a, b: adjacency[a, b])
    expected = [
        (vec_id, degree - 1, root, vec_id == root)
        for vec_id, degree, root in zip(ids, adjacency.sum(1), component_ids)
    ]
    embeddings = table(spark, zip(ids, vectors, labels))
    assert rows(
        mark_similar_vectors(embeddings, 0.93, block_size, cell_rows), *RESULT_COLUMNS
    ) == sorted(expected)


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    linked = [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (3, [1e300, 1e300], 1),
        (4, [1e-300] * 2, 1),
    ]
    null_id_pair = [(None, [1.0], 2), (5, [2.0], 2)]
    embeddings = table(spark, isolated + linked + null_id_pair).withColumnRenamed(
        "label", "group"
    )
    embeddings = with_conflicting_columns(embeddings, "kept")
    result = mark_similar_vectors(embeddings.withColumn("label", embeddings["group"]))
    assert rows(result, *RESULT_COLUMNS) == [
        (None, 1, None, True),
        (2, 3, 2, False),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (4, 3, 2, False),
        (5, 1, None, False),
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in isolated],
    ]
    assert_extra_columns_preserved(result.withColumn("label", result["name"]).collect())


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_vectors(table(spark, [])).collect() == []
