"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each observed character has a few candidate decodings,
each with a cost: itself, a lookalike letter, or deletion. The candidates form a lattice, and the
Viterbi algorithm finds the path that minimizes the combined channel and character model cost.

Obfuscation tends to be applied throughout a word, so corrections are cheaper where the context
suggests it: a digit among letters, a separator in a sequence of single letters, or a doubled letter
among other doubled letters.
"""

import unicodedata
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    map_distinct,
    concat_ranges,
    run_start_mask,
)
from farebook.llm.character_model import (
    BREAK,
    COST_UNIT,
    END,
    N_STATES,
    N_SYMBOLS,
    CharacterModel,
    encode_characters,
    compute_ngram_indices,
    symbol_of,
)

# Candidate letters for each leetspeak character. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Cyrillic and Greek letters mapped to their Latin lookalikes.
HOMOGLYPHS = dict(zip("аеікорсухѕјαικνορυ", "aeikopcyxsjaikvopu", strict=True))

# Channel costs, in nats.
_LOOKALIKE_COST = 3.0
_PLAIN_DIGIT_COST = 2.0
_SEPARATOR_COST = 3.5
# Costs of keeping a digit or homoglyph among letters, and a separator in a spaced-out word.
_SUSPECT_GLYPH_COST = 6.0
_SUSPECT_GAP_COST = 3.0
# Costs of deleting a repeated letter in a run of two (1) and in a longer run (2).
_REPEAT_COSTS = {1: 6.0, 2: 0.25}

# A word with a character cost above this threshold may be a fragment of a spaced-out word.
_FRAGMENT_COST = 7.0

# Prune paths that cost at least this much more than the best path at the same position.
_BEAM_THRESHOLD = 20.0

# Minimum number of successive gaps or doubled letters that indicates obfuscation.
_MIN_SERIES_LENGTH = 3

_DROPPED = -1
_END, _GLYPH, _GAP = range(3)
_TRAILING_PUNCTUATION = "\"'),.:;?!"


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely original of each text, lowercased and with whitespace normalized.

    The model state resets at word boundaries, so texts are split into independent spans and each
    distinct span is decoded once. A space stays inside a span, where it can be deleted, if it is
    between single characters or next to a word that the model scores as unlikely.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = words.values.dictionary_encode()
    normalized = [
        _normalize_word(word)
        for word in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    vocab = pc.utf8_lower(pa.array(normalized, pa.string()))
    codes = encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy()
    is_single = (
        pc.utf8_length(pc.utf8_trim(vocab, _TRAILING_PUNCTUATION)).to_numpy() <= 1
    )[codes]
    is_fragment = (model.worst_costs(vocab) > _FRAGMENT_COST * COST_UNIT)[codes]
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = ~(
        is_single[:-1] & is_single[1:] | is_fragment[:-1] | is_fragment[1:]
    )
    is_boundary[offsets] = True
    span_offsets = np.flatnonzero(is_boundary)

    spans = pc.binary_join(to_list_array(vocab.take(codes), span_offsets), " ")
    decoded = map_distinct(lambda distinct: viterbi_decode(distinct, model), spans)
    return pc.binary_join(
        to_list_array(decoded, np.searchsorted(span_offsets, offsets)), " "
    )


def _normalize_word(word: str) -> str:
    """Remove invisible format characters and normalize full-width or styled letters with NFKC."""
    if not word.isprintable():
        word = "".join(char for char in word if unicodedata.category(char) != "Cf")
    return unicodedata.normalize("NFKC", word)


def readings(character: str, repeat: int, is_suspect: bool) -> list[tuple[str, float]]:
    """Return the candidate decodings of an observed character and their channel costs.

    ``repeat`` and ``is_suspect`` come from :func:`compute_context_features`.
    """
    if character == END:
        return [(END, 0.0)]
    lookalikes = LOOKALIKES.get(
        character, HOMOGLYPHS.get(character, "") if is_suspect else ""
    )
    substitutions = [(letter, _LOOKALIKE_COST) for letter in lookalikes]
    if character.isalpha():
        deletions = [("", _REPEAT_COSTS[repeat])] if repeat else []
        return [
            (character, _SUSPECT_GLYPH_COST if substitutions else 0.0),
            *substitutions,
            *deletions,
        ]
    if character.isdigit():
        deletions = [("", _SEPARATOR_COST)] if repeat else []
        keep_cost = _SUSPECT_GLYPH_COST if is_suspect else _PLAIN_DIGIT_COST
        return [(character, keep_cost), *substitutions, *deletions]
    if is_suspect and not substitutions:
        return [(character, _SUSPECT_GAP_COST), ("", 0.0)]
    return [(character, 0.0), *substitutions, ("", _SEPARATOR_COST)]


def compute_context_features(
    codes: np.ndarray, alphabet: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the repeat level and suspected-obfuscation flag of each character in the spans.

    The repeat level is 1 for the second character in a run of two. It is 2 for all but the first
    character of a longer run, or of a run within a series of doubled characters. A gap is suspect
    if it belongs to a series of gaps between single characters. Any other character is suspect if
    its word, joined across such gaps, contains a letter a-z.
    """
    classes = np.array([_classify_character(char) for char in alphabet], np.int8)[codes]
    is_repeat = ~run_start_mask(codes) & (classes != _END)
    is_long_run = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    repeat = is_repeat.astype(np.int8) + (
        is_long_run | _in_alternating_series(is_repeat)
    )

    run_starts = np.flatnonzero(run_start_mask(classes))
    run_lengths = np.diff(run_starts, append=len(classes))
    is_single = (classes[run_starts] == _GLYPH) & (run_lengths == 1)
    is_letter_gap = (
        (classes[run_starts] == _GAP) & np.roll(is_single, 1) & np.roll(is_single, -1)
    )
    is_spacing = np.repeat(_in_alternating_series(is_letter_gap), run_lengths)

    word_ids = np.cumsum((classes != _GLYPH) & ~is_spacing)
    has_latin = np.zeros(len(codes) + 1, bool)
    has_latin[
        word_ids[np.array(["a" <= char <= "z" for char in alphabet], bool)[codes]]
    ] = True
    return repeat, is_spacing | (classes == _GLYPH) & has_latin[word_ids]


def _classify_character(character: str) -> int:
    if character == END:
        return _END
    return _GLYPH if character.isalnum() or character in LOOKALIKES else _GAP


def _in_alternating_series(mask: np.ndarray) -> np.ndarray:
    """Flag true values in a series of at least ``_MIN_SERIES_LENGTH`` at alternating positions."""
    shifts = range(0, 2 * _MIN_SERIES_LENGTH, 2)
    is_series_start = np.logical_and.reduce([np.roll(mask, -shift) for shift in shifts])
    return np.logical_or.reduce([np.roll(is_series_start, shift) for shift in shifts])


def viterbi_decode(spans: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the minimum-cost decoding of each span.

    All paths converge to one state at the end of a span and after three unambiguous characters.
    The ambiguous segments between these points are independent, so they are decoded in parallel,
    one character per step. The step count depends on the longest segment, not on word length.
    """
    codes, alphabet, _ = encode_characters(spans)
    repeat, is_suspect = compute_context_features(codes, alphabet)
    nodes = 2 * (3 * codes + repeat) + is_suspect
    arcs_by_node = list(starmap(readings, product(alphabet, range(3), (False, True))))
    n_arcs = np.array([len(node_arcs) for node_arcs in arcs_by_node], np.int64)
    arc_offsets = lengths_to_offsets(n_arcs)
    arcs = [arc for node_arcs in arcs_by_node for arc in node_arcs]
    arc_code_point = np.array(
        [ord(text) if text else _DROPPED for text, _ in arcs], np.int32
    )
    arc_symbol = np.array(
        [symbol_of(text) if text else _DROPPED for text, _ in arcs], np.int64
    )
    arc_cost = np.array([round(cost * COST_UNIT) for _, cost in arcs], np.int64)

    is_end = np.array([char == END for char in alphabet], bool)[codes]
    is_unambiguous = n_arcs[nodes] == 1
    is_converged = is_end | is_unambiguous & np.roll(
        is_end | is_unambiguous & np.roll(is_unambiguous, 1), 1
    )

    # Each active path tracks its next input position, state, cost and backpointer into the trellis.
    pos = np.flatnonzero(~is_unambiguous & np.roll(is_converged, 1))
    state = compute_ngram_indices(codes, alphabet)[pos] // N_SYMBOLS
    cost = backpointer = np.zeros(len(pos), np.int64)
    trellis = []
    while len(pos):
        node = nodes[pos]
        parent = np.repeat(np.arange(len(pos)), n_arcs[node])
        arc = concat_ranges(arc_offsets[node], n_arcs[node])
        pos = pos[parent]
        state = state[parent]
        symbol = arc_symbol[arc]
        ngram = state * N_SYMBOLS + symbol
        is_emitted = symbol != _DROPPED
        cost = cost[parent] + arc_cost[arc] + model.costs[ngram] * is_emitted
        state = np.where(is_emitted, (ngram & N_STATES - 1) * (symbol != BREAK), state)

        best, cost = _best_per_state(pos, state, cost)
        code_point = arc_code_point[arc[best]]
        trellis.append(
            (
                pos[best].astype(np.int32),
                code_point,
                backpointer[parent[best]].astype(np.int32),
            )
        )
        backpointer = np.flatnonzero(~is_converged[pos[best]])
        active = best[backpointer]
        pos, state, cost = pos[active] + 1, state[active], cost[active]

    decoded = np.array([ord(char) for char in alphabet], "<i4")[codes]
    for pos, code_point, predecessors in reversed(trellis):
        backpointer = np.concatenate([backpointer, np.flatnonzero(is_converged[pos])])
        decoded[pos[backpointer]] = code_point[backpointer]
        backpointer = predecessors[backpointer]
    decoded_text = decoded[decoded != _DROPPED].tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([decoded_text]), END).values[:-1]


def _best_per_state(pos: np.ndarray, state: np.ndarray, cost: np.ndarray) -> tuple:
    """Select the minimum-cost path within the beam for each position and state.

    Return the selected indices, and all costs relative to the minimum at their position.
    """
    run_starts = np.flatnonzero(run_start_mask(pos))
    relative_cost = cost - np.repeat(
        np.minimum.reduceat(cost, run_starts), np.diff(run_starts, append=len(cost))
    )
    threshold = int(_BEAM_THRESHOLD * COST_UNIT)
    beam_idx = np.flatnonzero(relative_cost < threshold)
    group_key = pos[beam_idx] * N_STATES + state[beam_idx]
    order = np.argsort(group_key * threshold + relative_cost[beam_idx], kind="stable")
    return beam_idx[order[run_start_mask(group_key[order])]], relative_cost
