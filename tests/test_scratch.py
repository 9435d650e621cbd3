"""Check that a step deletes its intermediate scratch tables and keeps only its result."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from farebook.sources.scratch import release, stash, materialize_with_cleanup
from tests.support import rows


def folder_of(table):
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_step_deletes_intermediate_tables_and_preserves_input(spark):
    input_df, scratch_dirs = stash(spark.range(3)), []

    def step():
        doubled_df = stash(input_df.selectExpr("2 * id AS id"))
        nested_df = materialize_with_cleanup(spark, lambda: doubled_df.filter("id > 0"))
        release(stash(input_df))
        scratch_dirs.extend(map(folder_of, (doubled_df, nested_df)))
        return nested_df

    assert rows(materialize_with_cleanup(spark, step)) == [(2,), (4,)]
    assert rows(input_df) == [(0,), (1,), (2,)]
    assert [path.exists() for path in scratch_dirs] == [False, False]


def test_failed_step_deletes_intermediate_tables(spark):
    scratch_dirs = []

    def step():
        scratch_dirs.append(folder_of(stash(spark.range(3))))
        raise ValueError("the step failed")

    with pytest.raises(ValueError, match="the step failed"):
        materialize_with_cleanup(spark, step)
    assert not scratch_dirs[0].exists()
