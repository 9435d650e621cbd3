"""Recompression of word sequences, following Jeż (2015), used to select window anchors.

Each round replaces every run of identical symbols with a new symbol, then does the same for every
left-right pair. A new symbol is identified by a hash of the symbols it replaces, and one bit of
that hash classifies it as left or right. Hashes are therefore globally consistent without a shared
dictionary: identical passages get the same symbols in every task, except near their boundaries.

Every symbol tracks its context: the range of words examined to build it. A symbol is interior to a
window that contains its entire context. Identical windows have exactly the same interior symbols,
so they also share the highest-ranked one, which is their anchor.
"""

from typing import NamedTuple

import numpy as np

from farebook.llm.arrays import run_start_mask


class Symbols(NamedTuple):
    """Symbol hashes (``name``), word ranges ``[begin, end)`` and contexts ``[low, high)``."""

    name: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at ``indices``."""
        return Symbols(*(field.take(indices) for field in self))


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into an order-sensitive 64-bit hash, using the SplitMix64 constants."""
    combined = left * 0x9E3779B97F4A7C15 + right
    combined ^= combined >> 30
    combined *= 0xBF58476D1CE4E5B9
    combined ^= combined >> 27
    return combined


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeatedly combining shorter ranges."""
    hashes, covered = words, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hash_pair(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def find_window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's anchor hash and an id for that occurrence of the anchor.

    The anchor is the longest interior symbol, with ties broken by highest hash, then creation order.
    Its hash also covers its context, which keeps accidental matches rare in a large corpus. A window
    with no compound interior symbol falls back to its first word.
    """
    n_windows = max(len(words) - width + 1, 0)
    # Pad both ends so that every real word has two neighbours. No window includes the padding.
    padded = np.pad(words, 1)
    symbols = _build_compound_symbols(padded, width)
    prefix_sums = np.concatenate([padded[:1], np.cumsum(padded)])
    hashes = hash_pair(
        symbols.name, prefix_sums[symbols.high] - prefix_sums[symbols.low]
    )

    size = np.minimum(symbols.end - symbols.begin, 255).astype(np.uint64)
    priority = (
        size << 56 | (hashes >> 40) << 32 | ~np.arange(len(hashes), dtype=np.uint32)
    )
    starts = np.maximum(symbols.high - width, 0)
    best = _max_over_covering_ranges(starts, symbols.low + 1, priority, len(padded))[
        1 : n_windows + 1
    ]
    anchor_idx = np.where(
        best > 0, ~best.astype(np.uint32), len(hashes) + np.arange(n_windows)
    )
    return np.concatenate([hashes, words])[anchor_idx], anchor_idx


def _build_compound_symbols(words: np.ndarray, width: int) -> Symbols:
    """Return the run and pair symbols, from all rounds, whose context fits in a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    compounds = []
    # Symbols grow by a third each round. Once they exceed a sixth of a window, few contexts fit.
    for round_number in range(max(int(np.log(width / 6) / np.log(4 / 3)), 1)):
        symbols, runs = _compress_runs(symbols, words)
        symbols, pairs = _compress_pairs(symbols, round_number)
        compounds += [
            new.at(np.flatnonzero(new.high - new.low <= width)) for new in (runs, pairs)
        ]
    return Symbols(*map(np.concatenate, zip(*compounds)))


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each run into one symbol; return the compressed sequence and the new symbols."""
    hashes, begin, end, low, high = symbols
    # One adjacent word is usually enough to show that a neighbouring symbol differs. A run boundary
    # depends on the neighbour's entire context only if that word could be part of a repeat.
    low = np.minimum(low, begin - 1)
    high = np.maximum(high, end + 1)
    ambiguous = np.flatnonzero(~run_start_mask(words[end - 1]))
    low[ambiguous] = np.minimum(low[ambiguous], symbols.low[ambiguous - 1])
    high[ambiguous] = np.maximum(high[ambiguous], symbols.high[ambiguous - 1])
    ambiguous = np.flatnonzero(~run_start_mask(words[begin])) - 1
    low[ambiguous] = np.minimum(low[ambiguous], symbols.low[ambiguous + 1])
    high[ambiguous] = np.maximum(high[ambiguous], symbols.high[ambiguous + 1])
    low = np.maximum(low, 0)
    high = np.minimum(high, len(words))

    run_starts = np.flatnonzero(run_start_mask(hashes))
    lengths = np.diff(run_starts, append=len(hashes))
    contexts = np.minimum.reduceat(low, run_starts), np.maximum.reduceat(
        high, run_starts
    )
    merged = Symbols(
        hashes[run_starts], begin[run_starts], end[run_starts + lengths - 1], *contexts
    )
    runs = np.flatnonzero(lengths > 1)
    merged.name[runs] = hash_pair(merged.name[runs], lengths[runs].astype(np.uint64))
    return merged, merged.at(runs)


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Merge each left-right pair; return the compressed sequence and the new symbols."""
    hashes, begin, end, low, high = symbols
    is_left = hashes & np.uint64(1 << 63 - round_number) != 0
    # A left symbol depends on the next symbol and a right symbol on the previous, even if unpaired.
    neighbour_idx = np.arange(-1, len(hashes) - 1) + 2 * is_left
    low = np.minimum(low, low.take(neighbour_idx, mode="clip"))
    high = np.maximum(high, high.take(neighbour_idx, mode="clip"))

    left_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    merged = Symbols(hashes.copy(), begin, end.copy(), low, high)
    merged.name[left_idx] = hash_pair(hashes[left_idx], hashes[left_idx + 1])
    merged.end[left_idx] = end[left_idx + 1]
    return merged.at(np.delete(np.arange(len(hashes)), left_idx + 1)), merged.at(
        left_idx
    )


def _max_over_covering_ranges(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Works like a sparse table in reverse: each range is stored as two power-of-two blocks, which
    are repeatedly halved down to single positions.
    """
    maxima = np.zeros(size, np.uint64)
    levels = np.frexp(stops - starts)[1] - 1
    for level in range(levels.max(initial=-1), -1, -1):
        block_size = 1 << level
        range_idx = np.flatnonzero(levels == level)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[range_idx], values[range_idx])
        np.maximum.at(maxima, stops[range_idx] - block_size, values[range_idx])
    return maxima
