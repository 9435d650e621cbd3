"""Packing of tokenized documents into full training sequences with balanced compute cost."""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.llm.arrays import MIB, iter_text_slices
from farebook.llm.bpe import Vocabulary
from farebook.llm.columns import text_or_empty, valid_utf8_text, with_row_key
from farebook.session import get_shuffle_partitions

# Size of the sequence ID range reserved for each pool.
_IDS_PER_POOL = 2**32

# Per-row overhead on top of the text size, so that pools of empty texts are also bounded.
_ROW_BYTES = 64


class Piece(NamedTuple):
    """A span of ``length`` document tokens from ``start``, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    attention_weight: float = 1 / (6 * 4096),
    pool_bytes: int = 8 * MIB,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them with :func:`pack_longest_first`.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset``, and ``ids`` as little-endian unsigned 32-bit integers. Other columns are ignored.

    A piece of n tokens costs ``n + attention_weight * n**2``. For a transformer with hidden size d,
    the weight is about ``1 / (6 * d)``. Documents are hash-partitioned into pools of about
    ``pool_bytes`` of text, which mixes sources and spreads out skewed ones. Each pool is tokenized
    once and packed independently, with less than one sequence of padding in total. The result does
    not depend on file layout.

    A null or empty text yields only ``eos_id``. A text longer than ``capacity`` fills whole
    sequences first. Every row is packed, including duplicates and rows with null IDs. Ties go to
    the smaller document ID and sequence. Empty input produces no pieces.
    """
    if capacity < 1 or attention_weight < 0:
        raise ValueError(
            "capacity must be positive, and attention_weight must not be negative"
        )
    vocabulary = Vocabulary(tokenizer_path)
    keyed, row_key = with_row_key(docs.select("doc_id", "text"), "doc_id", "text")
    n_bytes = keyed.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)).first()[0]
    pool = F.pmod(F.xxhash64(row_key), F.lit(math.ceil((n_bytes or 1) / pool_bytes)))

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(row_key)
        ids = list(_iter_token_ids(table["text"].combine_chunks(), vocabulary, eos_id))
        sizes = np.array([len(token_ids) for token_ids in ids])
        pieces = list(pack_longest_first(sizes.tolist(), capacity, attention_weight))
        document, start, length, sequence, offset = np.array(pieces).T
        return pa.table(
            {
                "doc_id": table["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": sizes[document],
                "sequence_id": table["pool"][0].as_py() * _IDS_PER_POOL + sequence,
                "offset": offset,
                "ids": [
                    ids[p.document][p.start : p.start + p.length].tobytes()
                    for p in pieces
                ],
            }
        )

    schema = (
        f"doc_id {dict(keyed.dtypes)['doc_id']}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    pooled = keyed.select(
        pool.cast("int").alias("pool"),
        row_key,
        "doc_id",
        valid_utf8_text().alias("text"),
    )
    # Pools are few and similar in size, so round-robin partitioning balances better than hashing.
    partitioned = pooled.repartitionById(get_shuffle_partitions(docs), F.col("pool"))
    return partitioned.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``piece_lengths`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences.select("sequence_id", "n_tokens", lengths, padded.alias("ids"))


def pack_longest_first(
    sizes: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[Piece]:
    """Assign each document, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences that can hold all tokens. If a document fits in none, it
    fills the sequence with the most free space, and the remainder is requeued.
    """
    n_sequences = -(-sum(sizes) // capacity)
    costs = [0.0] * n_sequences
    free_space = [capacity] * n_sequences
    pending = sorted(
        (-size, document, 0) for document, size in enumerate(sizes) if size
    )
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    # Sequences too full for the current size stay in this max-heap until a smaller document fits.
    space_heap: list[tuple[int, int]] = []
    while pending:
        negated_size, document, start = heapq.heappop(pending)
        size = -negated_size
        while space_heap and -space_heap[0][0] >= size:
            sequence = heapq.heappop(space_heap)[1]
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        while cost_heap and free_space[cost_heap[0][1]] < size:
            sequence = heapq.heappop(cost_heap)[1]
            heapq.heappush(space_heap, (-free_space[sequence], sequence))

        sequence = heapq.heappop(cost_heap or space_heap)[1]
        length = min(size, free_space[sequence])
        yield Piece(document, start, length, sequence, capacity - free_space[sequence])
        free_space[sequence] -= length
        costs[sequence] += length + attention_weight * length**2
        if free_space[sequence]:
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if length < size:
            heapq.heappush(pending, (length - size, document, start + length))


def _iter_token_ids(
    texts: pa.Array, vocabulary: Vocabulary, eos_id: int
) -> Iterator[np.ndarray]:
    for batch in iter_text_slices(texts, 5 * MIB):
        encoded = vocabulary.encode(texts[batch])
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy().astype("<u4"), ends, eos_id)
        yield from np.split(ids, ends[:-1] + np.arange(1, len(ends)))
