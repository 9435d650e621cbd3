"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into blocks, which are sorted so that equal blocks get the same integer ID (the
``name`` column). Adjacent IDs are then paired and encoded the same way, level by level, until a
single ID represents each text. IDs come from comparing values rather than hashes, so different
texts cannot collide.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.numbers import ceil_div, trunc_div
from farebook.llm.columns import ascii_lower, let, text_or_empty, with_row_key
from farebook.operators.joins import find_hot_keys, join_summary, salt_count
from farebook.sources.scratch import materialize_with_metrics, unique_name

# Values are sorted within buckets. An ID has the rank in its high bits, the bucket in its low bits.
_BUCKET_BITS = 24


def normalized_text() -> Column:
    """Return the default deduplication key: ASCII-lowercased text, with null treated as empty."""
    return ascii_lower(text_or_empty())


def mark_exact_duplicates(
    docs: DataFrame, content: Column | None = None, block_bytes: int = 1024
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``; among duplicates, keep the largest ``doc_id``.

    ``content`` is the deduplication key and defaults to :func:`normalized_text`. It is shuffled
    once, in blocks; each later level shuffles only IDs and halves their count. Blocks shared by
    many documents are salted across tasks, so a large duplicate group never lands in a single task.

    Null and empty texts compare equal. Longer texts only need more levels. Exactly one row per
    group is marked as kept, even among identical rows, and a null ID sorts lowest. Empty input
    produces empty output.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    keyed, row_key = with_row_key(docs, "doc_id", "text")
    content = normalized_text() if content is None else F.coalesce(content, F.lit(""))
    blocks = _split_into_blocks(content, block_bytes)
    hot_keys = find_hot_keys(
        keyed, F.explode(F.transform(blocks, lambda block: F.xxhash64(block)))
    )
    texts = keyed.select(F.col(row_key).alias("row"), "doc_id", blocks.alias("blocks"))
    content_ids = _compute_content_ids(texts, hot_keys)

    keep_aggs = F.max("row").alias("keep_row"), F.max("doc_id").alias("keep_id")
    groups = content_ids.groupBy("level", "name").agg(
        *keep_aggs, F.count("*").alias("size")
    )
    duplicates = join_summary(
        content_ids, groups.filter(F.col("size") > 1), ["level", "name"]
    )
    group_col = unique_name("group")
    duplicates = duplicates.select("row", F.struct("keep_row", "keep_id", "size")).toDF(
        row_key, group_col
    )
    output_cols = {
        "keep_id": F.coalesce(F.col(group_col)["keep_id"], "doc_id"),
        "group_size": F.coalesce(F.col(group_col)["size"], F.lit(1)),
        "kept": F.coalesce(F.col(group_col)["keep_row"] == F.col(row_key), F.lit(True)),
    }
    return (
        keyed.join(duplicates, row_key, "left")
        .withColumns(output_cols)
        .drop(row_key, group_col)
    )


def _split_into_blocks(content: Column, block_bytes: int) -> Column:
    """Split ``content`` into byte blocks. The last may be short; empty text has one empty block."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(block_bytes))
        )

    return let(content.cast("binary"), split_bytes)


def _compute_content_ids(texts: DataFrame, hot: dict[int, int]) -> DataFrame:
    """Reduce each row's blocks to one ID, and return it as ``name`` with its final ``level``."""
    parts = texts.select("*", F.size("blocks").alias("n_parts")).select(
        "row", "doc_id", "n_parts", F.posexplode_outer("blocks").alias("place", "value")
    )
    parts = parts.withColumn("n_salts", salt_count(F.xxhash64("value"), hot))
    level_results = []
    while True:
        encoded, max_parts = _assign_value_ids(parts)
        level = F.lit(len(level_results)).alias("level")
        level_results.append(
            encoded.filter(F.col("n_parts") == 1).select("row", "doc_id", level, "name")
        )
        if max_parts <= 1:
            return reduce(DataFrame.union, level_results)
        parts = _pair_adjacent_ids(encoded.filter(F.col("n_parts") > 1))


def _assign_value_ids(parts: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with its ID (``name``), and also return the maximum parts per row.

    A salted value is sorted in one bucket per salt and gets an ID in each. One representative row
    per bucket retains the value, and the smallest ID among the representatives replaces the others.
    """
    salt = F.pmod(F.xxhash64("row", "place"), F.col("n_salts"))
    bucket = F.shiftrightunsigned(F.xxhash64("value", salt), 64 - _BUCKET_BITS)
    window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.shiftleft(
        F.dense_rank().over(window).cast("long"), _BUCKET_BITS
    ) + F.col("bucket")
    is_representative = (F.col("n_salts") > 1) & (
        F.rank().over(window) == F.row_number().over(window)
    )
    ranked = parts.withColumn("bucket", bucket).withColumns(
        {"name": value_id, "value": F.when(is_representative, F.col("value"))}
    )
    encoded, metrics = materialize_with_metrics(
        ranked.drop("bucket"), most_parts=F.max("n_parts"), n_witnesses=F.count("value")
    )
    if metrics["n_witnesses"]:
        by_value = encoded.filter(F.col("value").isNotNull()).groupBy("value")
        id_map = by_value.agg(
            F.collect_list("name").alias("name"), F.min("name").alias("least")
        )
        id_map = id_map.select(F.explode("name").alias("name"), "least")
        encoded = join_summary(encoded, id_map, ["name"], "left")
        encoded = encoded.withColumn("name", F.coalesce("least", "name"))
    return encoded.drop("value", "least"), metrics["most_parts"] or 0


def _pair_adjacent_ids(encoded: DataFrame) -> DataFrame:
    """Pair each even-position ID with the next, padding the end with 0 (never a valid ID)."""
    pair_fields = [
        F.max(F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(0)).alias(
            field_name
        )
        for parity, field_name in enumerate(("left", "right"))
    ]
    return encoded.groupBy("row", "doc_id", trunc_div("place", 2).alias("place")).agg(
        ceil_div(F.max("n_parts"), 2).alias("n_parts"),
        F.struct(*pair_fields).alias("value"),
        # A pair is no more frequent than its rarer element, so the smaller salt count is enough.
        F.min("n_salts").alias("n_salts"),
    )
