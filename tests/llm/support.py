"""Small test corpora. All texts, names, numbers and credentials in them are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names that operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row name value key count label node cell pool bucket size id _salt a.b".split()
)


def make_corpus(spark, records, n_partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    row_dicts = [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, DOCUMENT_SCHEMA)
    ).repartition(n_partitions)


def with_conflicting_columns(docs, *result_names):
    """Add columns to ``docs`` whose names collide with intermediate and result columns."""
    names = [*INTERNAL_COLUMN_NAMES, *result_names]
    return docs.selectExpr(
        "*", "map(1, 2) AS extras", *[f"'mine' AS `{name}`" for name in names]
    )


def assert_extra_columns_preserved(result_rows):
    assert result_rows
    assert all(
        row[name] == "mine" for row in result_rows for name in INTERNAL_COLUMN_NAMES
    )


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo")
):
    """Generate random words of up to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def brute_force_component_ids(ids, is_linked):
    """Return the minimum ID in each element's connected component by comparing all index pairs."""
    component_ids = list(ids)
    edges = [(a, b) for a in range(len(ids)) for b in range(a) if is_linked(a, b)]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
