"""Regex-free pre-tokenization: split texts into the pieces a byte-level tokenizer merges within.

A piece (pre-token) is an English contraction suffix; a run of letters, numbers or other symbols
with an optional leading space; or a run of whitespace. The last character of a whitespace run is
split off when more text follows.

A small finite-state machine finds the boundaries. Each character maps to a state transition
function. Function composition is associative, so a parallel prefix scan computes all prefixes in
a few vectorized passes.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import (
    all_characters,
    to_byte_buffer,
    character_offsets,
    code_points,
    from_byte_buffer,
)

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """A character's class, determined with two characters of lookahead."""

    SYMBOL, LETTER, NUMBER, SPACE = range(4)
    LAST_BLANK, LAST_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)


class SplitterState(IntEnum):
    """The state that determines which characters can extend the current piece."""

    NOTHING, SYMBOLS, LETTERS, NUMBERS, SPACES, ANY_RUN, ONE_LETTER, TWO_LETTERS = (
        range(8)
    )


_START_STATES = {
    CharClass.SYMBOL: SplitterState.SYMBOLS,
    CharClass.LETTER: SplitterState.LETTERS,
    CharClass.NUMBER: SplitterState.NUMBERS,
    CharClass.SPACE: SplitterState.SPACES,
    CharClass.LAST_BLANK: SplitterState.ANY_RUN,
    CharClass.LAST_SPACE: SplitterState.NOTHING,
    CharClass.SHORT_CONTRACTION: SplitterState.ONE_LETTER,
    CharClass.LONG_CONTRACTION: SplitterState.TWO_LETTERS,
}
_CONTINUATION_STATES = {
    (SplitterState.LETTERS, CharClass.LETTER): SplitterState.LETTERS,
    (SplitterState.NUMBERS, CharClass.NUMBER): SplitterState.NUMBERS,
    (SplitterState.SPACES, CharClass.SPACE): SplitterState.SPACES,
    (SplitterState.ANY_RUN, CharClass.LETTER): SplitterState.LETTERS,
    (SplitterState.ANY_RUN, CharClass.NUMBER): SplitterState.NUMBERS,
    (SplitterState.TWO_LETTERS, CharClass.LETTER): SplitterState.ONE_LETTER,
    (SplitterState.ONE_LETTER, CharClass.LETTER): SplitterState.NOTHING,
} | {
    (state, char_class): SplitterState.SYMBOLS
    for state in (SplitterState.SYMBOLS, SplitterState.ANY_RUN)
    for char_class in (
        CharClass.SYMBOL,
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    )
}

Transition = tuple[int, ...]


def _compose(first: Transition, second: Transition) -> Transition:
    return tuple(second[state] for state in first)


def _compute_closure(transitions: list[Transition]) -> list[Transition]:
    """Return the closure of ``transitions`` under composition, with the inputs listed first."""
    while new_transitions := {
        _compose(f, g) for f in transitions for g in transitions
    } - set(transitions):
        transitions = transitions + sorted(new_transitions)
    return transitions


def _classify_code_points() -> np.ndarray:
    characters = all_characters()
    char_classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    char_classes[np.asarray(pc.utf8_is_alpha(characters))] = CharClass.LETTER
    char_classes[np.asarray(pc.utf8_is_numeric(characters))] = CharClass.NUMBER
    char_classes[np.asarray(pc.utf8_is_space(characters))] = CharClass.SPACE
    # Arrow treats the four information separators as whitespace; Unicode does not.
    char_classes[0x1C:0x20] = CharClass.SYMBOL
    return char_classes


class PreTokenizer:
    """A state machine pre-tokenizer whose lookup tables are built once per task."""

    def __init__(self) -> None:
        self._kinds = _classify_code_points()
        inner_transitions = [
            tuple(
                _CONTINUATION_STATES.get((s, c), _START_STATES[c])
                for s in SplitterState
            )
            for c in CharClass
        ]
        start_transitions = [
            (_START_STATES[c],) * len(SplitterState) for c in CharClass
        ]
        transitions = _compute_closure(inner_transitions + start_transitions)
        self._composed = np.array(
            [
                [transitions.index(_compose(f, g)) for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._is_settled = np.array(
            [len(set(transition)) == 1 for transition in transitions]
        )
        self._opens = np.array(
            [
                [(transition[0], c) not in _CONTINUATION_STATES for c in CharClass]
                for transition in transitions
            ]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return a flat array of pieces as bytes, with per-text offsets.

        The offsets hold the index of each text's first piece, followed by the total piece count.
        """
        data, text_offsets = to_byte_buffer(texts)
        char_offsets = character_offsets(data)
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
        char_classes = self._classify(code_points(data), is_text_start)
        prefixes = self._scan(
            char_classes + is_text_start[:-1] * np.uint16(len(CharClass))
        )
        is_piece_start = is_text_start.copy()
        is_piece_start[1:-1] |= self._opens.take(
            prefixes[:-1] * len(CharClass) + char_classes[1:]
        )
        piece_offsets = char_offsets[is_piece_start]
        return from_byte_buffer(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _classify(
        self, char_codes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return the `CharClass` of each character. Lookahead never crosses a text boundary."""
        char_classes = self._kinds.take(char_codes)
        is_space = char_classes == CharClass.SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        )
        char_classes[last_spaces] = np.where(
            char_codes[last_spaces] == ord(" "),
            CharClass.LAST_BLANK,
            CharClass.LAST_SPACE,
        )
        apostrophes = np.flatnonzero(char_codes == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[char_codes[matches + offset] == ord(letter)]
            char_classes[matches] = (
                CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharClass.LONG_CONTRACTION
            )
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run a prefix scan until each composed transition maps all states to a single state."""
        stride = 1
        while not self._is_settled.take(transitions).all():
            pair_indices = (
                transitions[:-stride] * len(self._composed) + transitions[stride:]
            )
            transitions[stride:] = self._composed.take(pair_indices)
            stride *= 2
        return transitions
