"""Detect near-duplicate vectors with a subspace similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. Vectors
are rotated to spread that distance evenly, then their coordinates are split into blocks. In at
least one block, a matching pair must be within that block's proportional share of the distance. A
range join per block therefore finds every match, and each candidate is verified by exact cosine
similarity.

The range joins are partitioned by grids whose resolution grows with the number of vectors per
label. Coordinates are quantized to integers for these joins, so all tasks agree exactly on the
first block in which a pair matches and count it only there.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import is_finite
from farebook.llm.arrays import concat_ranges
from farebook.llm.columns import expand_struct, with_row_key
from farebook.llm.links import UnionFind, assign_tiles, with_components
from farebook.operators.joins import join_summary
from farebook.sources.scratch import stash, unique_name

# Quantization scale for unit vectors. Products of the rounded values are exact in float32.
_SCALE = 1024
_STRIP_ROWS = 128


def mark_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    block_size: int = 8,
    cell_rows: int = 2048,
) -> DataFrame:
    """Flag near-duplicate vectors by adding ``n_links``, ``component_id`` and ``kept``.

    Requires ``vec_id``, ``embedding`` and ``label`` columns. Two rows are linked if they share a
    label and their double-precision cosine similarity is at least ``min_cosine``; there are no
    false negatives. ``component_id`` is the smallest ``vec_id`` in the connected component, and
    that row is kept. Identical vectors are deduplicated before the join, and tasks return counts
    and spanning trees instead of all pairs. Grid cells hold about ``cell_rows`` vectors; oversized
    cells are split into tiles.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to
    each other, and exactly one row per component is kept. Null IDs sort first. Empty input produces
    empty output.
    """
    if not -1 <= min_cosine <= 1 or block_size < 1:
        raise ValueError("min_cosine must be from -1 to 1, and block_size positive")
    keyed_df, key_col = with_row_key(embeddings, "vec_id", "label", "embedding")
    digest_col = unique_name("digest")
    result_col = unique_name("result")
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    content_hash = F.sha2(F.to_json(F.struct("label", "embedding")), 256)
    hashed_df = keyed_df.withColumn(
        digest_col, F.when(F.col("label").isNotNull() & is_valid, content_hash)
    )
    nodes_df = stash(
        hashed_df.where(F.col(digest_col).isNotNull())
        .groupBy(digest_col, "label", "embedding")
        .agg(
            F.min(key_col).alias("node"),
            F.min_by("vec_id", key_col).alias("id"),
            F.count("*").alias("n"),
        )
    )

    tile_links_df = stash(
        _compute_tile_links(
            nodes_df, partial(Subspaces, min_cosine, block_size), cell_rows
        )
    )
    edges_df = tile_links_df.where(F.col("node") != F.col("least")).selectExpr(
        "node AS a", "least AS b"
    )
    link_counts_df = tile_links_df.groupBy("node").agg(
        F.sum("n_links").alias("n_links")
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    linked_df = (
        with_components(nodes_df.select(digest_col, "node", "id", "n"), edges_df)
        .join(link_counts_df, "node", "left")
        .select(
            digest_col, F.struct(n_links, "component", "component_id").alias(result_col)
        )
        .where(F.col(result_col)["n_links"] > 0)
    )
    result = F.col(result_col)
    is_kept = F.coalesce(result["component"] == F.col(key_col), F.lit(True))
    fields = F.struct(
        F.coalesce(result["n_links"], F.lit(0)).alias("n_links"),
        F.when(is_kept, F.col("vec_id"))
        .otherwise(result["component_id"])
        .alias("component_id"),
        is_kept.alias("kept"),
    )
    joined_df = join_summary(hashed_df, linked_df, [digest_col], "left")
    return expand_struct(joined_df, fields).drop(key_col, digest_col, result_col)


class Subspaces:
    """The rotation, coordinate blocks and squared-distance thresholds for a given vector length."""

    def __init__(self, min_cosine: float, block_size: int, length: int):
        self.min_cosine = min_cosine
        self.blocks = np.array_split(np.arange(length), math.ceil(length / block_size))
        # Rounding moves two points apart by at most 1 in each coordinate.
        radius = _SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(length)
        self.budgets = [
            math.ceil(radius**2 * len(block) / length) for block in self.blocks
        ]
        self._signs = np.random.default_rng(0).choice([-1.0, 1.0], (2, length))

    def points(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors with random sign flips and two Hartley transforms, then quantize them."""
        for signs in self._signs:
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        return np.rint(_SCALE * unit_vectors).astype(np.float32)


def _compute_tile_links(
    nodes_df: DataFrame, make_subspaces: partial, cell_rows: int
) -> DataFrame:
    """Return ``n_links`` and the smallest connected node (``least``) per tile and linked node."""
    vectors_df = nodes_df.select(
        "node", "n", "label", "embedding", F.size("embedding").alias("length")
    )
    depth = F.greatest(F.floor(F.log2(F.col("count") / cell_rows)), F.lit(0)).alias(
        "depth"
    )
    groups_df = vectors_df.groupBy("label", "length").count().where(F.col("count") > 1)
    vectors_df = join_summary(
        vectors_df, groups_df.select("label", "length", depth), ["label", "length"]
    )

    def assign_batch_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                batch.select(["length", "depth"])
                .to_pandas()
                .groupby(["length", "depth"])
            )
            for (length, n_splits), row_idx in grouped.indices.items():
                for chunk in np.array_split(row_idx, math.ceil(len(row_idx) / 512)):
                    yield from _assign_cells(
                        batch.take(chunk), make_subspaces(length), int(n_splits)
                    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, make_subspaces(tile["length"][0].as_py()))

    new_cols = {
        "block": F.lit(0).cast("long"),
        "cell": F.lit(0).cast("long"),
        "away": F.lit(False),
    }
    cells_df = vectors_df.mapInArrow(
        assign_batch_cells, vectors_df.withColumns(new_cols).schema
    )
    cell_keys = ["label", "length", "block", "cell"]
    tiles_df = assign_tiles(
        cells_df, F.struct(*cell_keys), F.col("away"), 4 * cell_rows
    )
    schema = "node long, n_links long, least long"
    return tiles_df.groupBy(*cell_keys, "low", "high").applyInArrow(join_tile, schema)


def _assign_cells(
    batch: pa.RecordBatch, subspaces: Subspaces, depth: int
) -> Iterator[pa.RecordBatch]:
    """Assign each row a primary cell per block and replicate it to higher-numbered cells in range.

    The grid has ``2**depth`` cells, split at the expected quantiles of the rotated coordinates.
    """
    points = subspaces.points(_normalize_vectors(batch["embedding"]))
    distribution = NormalDist(0, _SCALE / math.sqrt(points.shape[1]))
    for block_idx, (block, max_sq_dist) in enumerate(
        zip(subspaces.blocks, subspaces.budgets)
    ):
        row_idx, sq_dist = np.arange(len(batch)), np.zeros(len(batch))
        primary_cell = cell = np.zeros(len(batch), np.int64)
        for step, axis in enumerate(block[:depth]):
            n_bins = 2 ** len(range(step, depth, len(block)))
            quantiles = [distribution.inv_cdf(i / n_bins) for i in range(1, n_bins)]
            bin_edges = np.array([-np.inf, *quantiles, np.inf])
            primary_cell = primary_cell * n_bins + np.searchsorted(
                quantiles, points[:, axis]
            )
            coords, radius = (
                points[row_idx, axis],
                np.sqrt(np.maximum(max_sq_dist - sq_dist, 0)) + 0.01,
            )
            first_bin = np.searchsorted(quantiles, coords - radius)
            n_in_range = np.searchsorted(quantiles, coords + radius) - first_bin + 1
            bin_idx = concat_ranges(first_bin, n_in_range)
            row_idx, cell, sq_dist, coords = (
                np.repeat(values, n_in_range)
                for values in (row_idx, cell, sq_dist, coords)
            )
            cell = cell * n_bins + bin_idx
            sq_dist += (
                coords - np.clip(coords, bin_edges[bin_idx], bin_edges[bin_idx + 1])
            ) ** 2
        keep_mask = cell >= primary_cell[row_idx]
        row_idx, cell = row_idx[keep_mask], cell[keep_mask]
        new_cols = {
            "block": np.full(len(cell), block_idx),
            "cell": cell,
            "away": cell != primary_cell[row_idx],
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.take(row_idx).columns)) | new_cols
        )


def _join_tile(tile: pa.Table, subspaces: Subspaces) -> pa.Table:
    node, row_counts, shard, is_replica = (
        tile[name].to_numpy() for name in ("node", "n", "shard", "away")
    )
    block_idx, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    points = subspaces.points(unit_vectors)
    *previous_blocks, current_block = [
        (points[:, subspaces.blocks[b]], subspaces.budgets[b])
        for b in range(block_idx + 1)
    ]

    # Sweep the block's last axis, comparing each strip of primary rows only with rows in range.
    coords = current_block[0][:, -1]
    radius = math.ceil(math.sqrt(current_block[1]))
    order = np.argsort(coords)
    primary_idx = order[((shard == low) & ~is_replica)[order]]
    candidate_idx = order[(shard == high)[order]]
    union_find = UnionFind(node)
    n_links = np.zeros(len(node), np.int64)
    for start in range(0, len(primary_idx), _STRIP_ROWS):
        left = primary_idx[start : start + _STRIP_ROWS]
        bounds = np.searchsorted(
            coords[candidate_idx],
            [coords[left[0]] - radius, coords[left[-1]] + radius + 1],
        )
        right = candidate_idx[slice(*bounds)]
        is_candidate = _within_distance(*current_block, left, right)
        if low == high:
            is_candidate &= is_replica[right] | (left[:, None] < right)
        for block in previous_blocks:
            left, right, is_candidate = _prune_inactive(left, right, is_candidate)
            is_candidate &= ~_within_distance(*block, left, right)
        left, right, is_candidate = _prune_inactive(left, right, is_candidate)
        rows, columns = np.nonzero(
            is_candidate
            & (unit_vectors[left] @ unit_vectors[right].T >= subspaces.min_cosine)
        )
        left, right = left[rows], right[columns]
        np.add.at(n_links, left, row_counts[right])
        np.add.at(n_links, right, row_counts[left])
        union_find.link(left, right)
    result = pa.table(
        {"node": node, "n_links": n_links, "least": union_find.least_nodes()}
    )
    return result.filter(n_links > 0)


def _within_distance(
    points: np.ndarray, max_sq_dist: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the left/right pairs whose squared distance is at most ``max_sq_dist``."""
    left_points = points[left]
    right_points = points[right]
    thresholds = max_sq_dist - (left_points**2).sum(axis=1, keepdims=True)
    return (right_points**2).sum(axis=1) - (
        2 * left_points
    ) @ right_points.T <= thresholds


def _prune_inactive(
    left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray
) -> tuple:
    """Drop the rows and columns that have no candidate pairs."""
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    return left[rows], right[columns], is_candidate[:, columns][rows]


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale by the largest absolute coordinate first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
