"""Column expressions and row key helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farebook.sources.scratch import stash, unique_name

# Columns read by the document operators.
_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``lower`` is several times faster than ``translate`` and equivalent for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii & F.is_valid_utf8(text), F.lower(text)).otherwise(translated)


def uniform_hash(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing columns of the same name."""
    temp_col = unique_name("result")
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def filter_rows(
    docs: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``filter_func``, leaving rows unaffected by any columns it adds."""
    aliases = [
        name if name.lower() in _INPUT_COLUMNS else unique_name("aside")
        for name in docs.columns
    ]
    return filter_func(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_row_key(
    df: DataFrame, id_column: str, *content_columns: str
) -> tuple[DataFrame, str]:
    """Add a unique long key that increases with the ID; return the DataFrame and key column name.

    Unique integer IDs are used directly. If IDs are duplicated, null or non-integer, surrogate keys
    are generated and the result is materialized once. Null IDs sort first, and ties are broken by a
    hash of ``content_columns``.
    """
    key_col = unique_name("row")
    if isinstance(df.select(id_column).schema[0].dataType, IntegralType):
        counts_df = df.groupBy(F.col(id_column).alias("id")).count()
        if not counts_df.filter((F.col("count") > 1) | F.col("id").isNull()).count():
            return df.withColumn(key_col, F.col(id_column).cast("long")), key_col
    # Salt the sort with the partition ID so duplicate rows can be spread across tasks.
    salted_df = df.withColumn(key_col, F.spark_partition_id())
    sorted_df = salted_df.orderBy(id_column, F.xxhash64(*content_columns), key_col)
    return (
        stash(sorted_df.withColumn(key_col, F.monotonically_increasing_id())),
        key_col,
    )
