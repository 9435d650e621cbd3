"""Near-duplicate detection using SimHash fingerprints and a pivot-based similarity join.

A distance table holds each fingerprint's Hamming distance to many reference fingerprints (pivots).
By the triangle inequality, two fingerprints within k bits differ by at most k in every coordinate,
so pairs with a larger difference are pruned. The rest are verified by exact Hamming distance.

The pivots are chosen so that the table also provides blocking keys. One pivot is zero, and each of
the others has bits set in only one of k + 2 bands. The distance to such a pivot minus the distance
to zero depends only on that band. A matching pair has at least two identical bands, so it agrees
on all their coordinates and is hashed to the same bucket (``cell``).
"""

from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebook.llm.arrays import batched_text_udf, run_start_mask
from farebook.llm.columns import text_or_empty, expand_struct, with_row_key
from farebook.llm.links import UnionFind, assign_tiles, with_components
from farebook.operators.joins import join_summary
from farebook.session import get_shuffle_partitions
from farebook.sources.scratch import stash, materialize_with_metrics, unique_name

_HASH_SEED = 42
_PIVOTS_PER_BAND = 16
_ROWS_PER_BATCH = 50_000

# Process this many shingles at a time, so that the 16-bit counters don't overflow.
_SHINGLES_PER_COUNT = 2**15


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, shard_rows: int = 512
) -> DataFrame:
    """Cluster near duplicates, adding ``fingerprint``, ``component_id`` and ``kept``.

    Documents match if their fingerprints differ in at most ``max_bits`` bits; no match is missed.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Fingerprints are deduplicated before the join, and buckets with more than ``shard_rows``
    rows are split into tiles.

    A text that is null or has no words gets fingerprint zero and is matched like any other. Long
    texts are not truncated. Exactly one row per component is kept, even with duplicate rows, and
    null ids sort first. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_bits <= 30:
        raise ValueError("shingle_words must be positive, and max_bits from 0 to 30")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    keyed, key = with_row_key(docs, "doc_id", "text")
    fingerprint = batched_text_udf(compute_fingerprints, "long")(
        text_or_empty().cast("binary")
    )
    hashed = stash(keyed.select(key, "doc_id", fingerprint.alias("fingerprint")))
    first_row_aggs = F.min(key).alias("node"), F.min_by("doc_id", key).alias("id")
    distinct = hashed.groupBy("fingerprint").agg(
        *first_row_aggs, F.count("*").alias("n_rows")
    )
    nodes, metrics = materialize_with_metrics(distinct, n_nodes=F.count("*"))

    clustered = with_components(
        nodes, _find_spanning_edges(nodes, metrics["n_nodes"], max_bits, shard_rows)
    )
    duplicates = clustered.filter(
        (F.col("n_rows") > 1) | (F.col("component") != F.col("node"))
    )
    duplicates = duplicates.select("fingerprint", "component", "component_id")
    is_kept = F.coalesce(F.col("component") == F.col(key), F.lit(True))
    component_id = F.when(is_kept, F.col("doc_id")).otherwise(F.col("component_id"))
    result_col = unique_name("result")
    fields = F.struct(
        "fingerprint", component_id.alias("component_id"), is_kept.alias("kept")
    )
    marked = join_summary(hashed, duplicates, ["fingerprint"], "left").select(
        key, fields.alias(result_col)
    )
    return expand_struct(keyed.join(marked, key), F.col(result_col)).drop(
        key, result_col
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of
    a shingle counts, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])


def _find_spanning_edges(
    nodes: DataFrame, n_nodes: int, max_bits: int, shard_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full match graph."""
    pivots = _generate_band_pivots(max_bits + 2)
    buckets = [
        F.xxhash64(*pair) for pair in combinations(map(_band_coordinates, pivots), 2)
    ]
    bucketed = nodes.select(
        "node", "fingerprint", F.explode(F.array(*buckets)).alias("cell")
    )
    tiled = assign_tiles(bucketed, F.col("cell"), F.lit(False), shard_rows)
    tiled = tiled.select(
        "node", "fingerprint", F.xxhash64("cell", "low", "high").alias("tile")
    )

    def find_batch_edges(batch: pa.Table) -> pa.Table:
        node, fingerprint, tile = (
            batch[name].to_numpy() for name in ("node", "fingerprint", "tile")
        )
        union_find = UnionFind(node)
        for left, right in _iter_close_pairs(
            fingerprint.view(np.uint64), tile, pivots, max_bits
        ):
            union_find.link(left, right)
        min_nodes = union_find.least_nodes()
        return pa.table({"a": node, "b": min_nodes}).filter(node != min_nodes)

    # Most tiles hold only one or two fingerprints, so batch many tiles into each UDF call.
    n_batches = max(
        4 * get_shuffle_partitions(nodes), n_nodes * len(buckets) // _ROWS_PER_BATCH
    )
    batched = tiled.withColumn("batch", F.pmod("tile", F.lit(n_batches)))
    return batched.groupBy("batch").applyInArrow(find_batch_edges, "a long, b long")


def _generate_band_pivots(n_bands: int) -> np.ndarray:
    """Generate random fingerprints indexed by (band, pivot), each masked to its band's bits."""
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    random_bits = np.random.default_rng(0).integers(
        2**64, size=(n_bands, _PIVOTS_PER_BAND), dtype=np.uint64
    )
    return random_bits & np.array(masks, np.uint64)[:, None]


def _band_coordinates(pivots: np.ndarray) -> Column:
    """Hash the distances to one band's pivots, subtracting the distance to zero from each."""
    signed = pivots.view(np.int64).tolist()
    offsets = ", ".join(
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in signed
    )
    return F.expr(f"xxhash64({signed[0]}L, {offsets})")


def _iter_close_pairs(
    fingerprints: np.ndarray, tiles: np.ndarray, pivots: np.ndarray, max_bits: int
):
    """Yield batches of index pairs for fingerprints in the same tile and within ``max_bits``."""
    popcounts = np.bitwise_count(fingerprints)
    order = np.lexsort((popcounts, tiles))
    fingerprints = fingerprints[order]
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots.ravel()).astype(np.int8)
    # The key leaves a wide gap between tiles and orders each tile by distance to the zero pivot.
    sort_key = np.cumsum(run_start_mask(tiles[order])) * 256 + popcounts[order]
    upper_bounds = np.searchsorted(sort_key, sort_key + max_bits, "right")
    active = np.arange(len(order))
    for lag in count(1):
        active = active[active + lag < upper_bounds[active]]
        if not len(active):
            return
        left = active[
            np.abs(distances[active] - distances[active + lag]).max(axis=1) <= max_bits
        ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + lag]) <= max_bits
        ]
        yield order[left], order[left + lag]
