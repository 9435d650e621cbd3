"""Check every query that has a reference SQL file against DuckDB's result for that SQL."""

from pathlib import Path

import pytest

import farebook
from farebook.catalog import named_queries
from tests.support import assert_equals_sql

SQL_FILES = sorted(Path(farebook.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    result = named_queries()[statement.stem](spark, data_dir)
    assert_equals_sql(result, statement.read_text(), data_dir)
