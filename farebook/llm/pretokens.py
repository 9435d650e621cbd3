"""Pre-tokenization: splitting texts into the spans within which byte-pair merges apply.

A pre-token is an English contraction or a run of one character class: letters, numbers, whitespace
or other. Boundaries are computed for a whole batch at once from each byte's character class.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from farebook.llm.arrays import (
    decode_code_points,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
)

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretokenize(texts: pa.Array, keep_spaces: bool) -> pa.LargeListArray:
    """Split each text into pre-tokens, returned as bytes.

    With ``keep_spaces``, whitespace is preserved and a space attaches to the run that follows it.
    Otherwise, whitespace is dropped and each digit is a separate pre-token, as expected by
    vocabularies with end-of-word markers.
    """
    data, offsets = flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    if keep_spaces:
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_boundary[1:-1]
        )
        while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
            last_spaces -= is_continuation
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    else:
        is_boundary[:-1] |= (classes == _NUMBER) & ~_is_continuation_byte(data)
    _split_contractions(data, offsets, is_boundary)

    boundaries = np.flatnonzero(is_boundary)
    pretokens = unflatten_bytes(data, boundaries)
    starts = boundaries[:-1]
    if not keep_spaces:
        is_non_space = classes[starts] != _SPACE
        pretokens = pretokens.filter(is_non_space)
        starts = starts[is_non_space]
    return to_list_array(pretokens, np.searchsorted(starts, offsets))


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _split_contractions(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    bytes_left = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[bytes_left >= len(suffix)]
        for position, byte in enumerate(suffix, 1):
            matches = matches[data[matches + position] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _classify_code_points(np.arange(0x80)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, uniques = pd.factorize(decode_code_points(data[non_ascii]))
    classes[non_ascii] = _classify_code_points(uniques)[codes][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

    def classify_char(char: str) -> int:
        matches = (
            char_class
            for char_class, example in examples.items()
            if len(split(example + char)) == 1
        )
        return next(matches, _SPACE)

    return np.array(
        [classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )
