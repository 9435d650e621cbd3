"""Vectorized byte-pair encoding (BPE) that applies merges in rank order across a whole batch."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from farebook.llm.arrays import (
    flatten_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    map_distinct,
)
from farebook.llm.pretokens import pretokenize

# Expected normalizers and pre-tokenizer pattern for tokenizers with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Sentinel rank for pairs with no merge rule: a failed lookup (-1) cast to uint32.
_NO_MERGE = np.iinfo(np.uint32).max


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

    Supports two tokenizer families: those that preserve whitespace and case, and those that
    lowercase, drop whitespace and use an end-of-word suffix. Other configurations are rejected to
    avoid incorrect token counts.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported_tokenizer(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        model = config["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._marks_word_ends = bool(suffix)
        self._byte_ids = np.array(
            [ids[char] for char in _build_byte_alphabet()], np.int32
        )
        self._last_byte_ids = np.array(
            [ids[char + suffix] for char in _build_byte_alphabet()], np.int32
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each text as token IDs. Special tokens map to one ID and are never inserted."""
        special_pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        if (
            not special_pattern
            or not pc.any(pc.match_substring_regex(texts, special_pattern)).as_py()
        ):
            return self._encode_plain(texts)
        parts = pa.array(
            [re.split(f"({special_pattern})", text) for text in texts.to_pylist()]
        )
        special_idx = pc.index_in(parts.values, pa.array(list(self._special_ids)))
        plain_ids = self._encode_plain(parts.values)
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], plain_ids.type
        )
        return concat_lists(
            pc.coalesce(special_ids.take(special_idx), plain_ids),
            parts.offsets.to_numpy(),
        )

    def _encode_plain(self, texts: pa.Array) -> pa.LargeListArray:
        if not self._marks_word_ends:
            return self._encode_normalized(texts)
        # Whitespace is dropped, so each distinct word only needs to be normalized once.
        words = pc.ascii_split_whitespace(texts)
        ids = map_distinct(
            lambda distinct: self._encode_normalized(_normalize_words(distinct)),
            words.values,
        )
        return concat_lists(ids, words.offsets.to_numpy())

    def _encode_normalized(self, texts: pa.Array) -> pa.LargeListArray:
        pretokens = pretokenize(texts, keep_spaces=not self._marks_word_ends)
        return concat_lists(
            map_distinct(self._merge, pretokens.values), pretokens.offsets.to_numpy()
        )

    def _merge(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Repeatedly merge the lowest-ranked pair in each pre-token until no merges apply.

        All pre-tokens share one flat array. Finished pre-tokens are removed from it, and each of
        their symbols is written to the output at the position of its first byte.
        """
        data, offsets = flatten_bytes(pretokens)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = self._ranks(symbols, positions)
        output_ids = np.full(len(data), -1, np.int32)
        while len(symbols):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            output_ids[positions[finished_idx]] = symbols[finished_idx]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[pair_starts] = self._merged_ids[ranks[pair_starts]]
            is_active[pair_starts + 1] = False
            compacted_idx = lengths_to_offsets(is_active)
            lengths = np.diff(compacted_idx[ends], prepend=0)[min_ranks != _NO_MERGE]
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            changed_idx = np.concatenate(
                [compacted_idx[pair_starts] - 1, compacted_idx[pair_starts]]
            )
            ranks[changed_idx] = self._ranks(symbols, changed_idx)
        is_symbol = output_ids >= 0
        return to_list_array(
            output_ids[is_symbol], lengths_to_offsets(is_symbol)[offsets]
        )

    def _ranks(self, symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
        """Look up the merge ranks of the symbol pairs at ``pair_starts``."""
        pairs = symbols[pair_starts].astype(np.int64) << 32 | symbols.take(
            pair_starts + 1, mode="clip"
        )
        return self._pairs.get_indexer(pairs).astype(np.uint32)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlaps, as in a run of one symbol, by keeping every other pair from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) & 1 == 0]


def _normalize_words(words: pa.Array) -> pa.Array:
    """NFC-normalize and lowercase words using the ``tokenizers`` library's Unicode tables."""
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    normalized = pa.array(
        [normalize(word) for word in words.filter(is_non_ascii).to_pylist()], words.type
    )
    return pc.replace_with_mask(pc.ascii_lower(words), is_non_ascii, normalized)


def _build_byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else chr(next(fallback_code_points))
        for char in characters
    ]


def _is_supported_tokenizer(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("end_of_word_suffix"):
        expected = ([{"Regex": _WORD_PATTERN}], False, _WORD_NORMALIZERS)
    else:
        expected = ([], True, [{}])
    normalizer = config["normalizer"] or {}
    actual = (
        [step.get("pattern") for step in split_steps],
        byte_level.get("use_regex", True),
        normalizer.get("normalizers", [normalizer]),
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(normalizer and token["normalized"])
    is_byte_level = (
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]
    )
    return (
        "merges" in model
        and is_byte_level
        and actual == expected
        and not any(unsupported_options)
    )
