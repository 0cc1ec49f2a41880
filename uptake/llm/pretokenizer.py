r"""Pre-tokenize texts into pieces for byte-level BPE, without using a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point maps to a character class, and each class to a transition function of a small finite automaton. Function
composition is associative, so a parallel prefix scan computes every state in a batch with a few array operations.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uptake.llm.kernels import unflatten_bytes

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SURROGATES = range(0xD800, 0xE000)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    """Character classes. The last four require lookahead within the same text."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    WHITE = 3
    SPACE_BEFORE_WORD = 4
    WHITE_BEFORE_WORD = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class _State(IntEnum):
    """Automaton states. The first four represent a run of the `_CharClass` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    WHITES = 3
    AFTER_SPACE = 4
    BETWEEN_PIECES = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def _transition(state: int, char_class: _CharClass) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    match char_class:
        case _CharClass.LETTER if state == _State.TWO_LETTERS_DUE:
            return _State.ONE_LETTER_DUE, False
        case _CharClass.LETTER if state == _State.ONE_LETTER_DUE:
            return _State.BETWEEN_PIECES, False
        case _CharClass.LETTER | _CharClass.NUMBER | _CharClass.OTHER:
            return _State(char_class), state not in (
                _State(char_class),
                _State.AFTER_SPACE,
            )
        case _CharClass.WHITE:
            return _State.WHITES, state != _State.WHITES
        case _CharClass.SPACE_BEFORE_WORD:
            return _State.AFTER_SPACE, True
        case _CharClass.WHITE_BEFORE_WORD:
            return _State.BETWEEN_PIECES, True
        case _ if state in (_State.OTHERS, _State.AFTER_SPACE):
            return _State.OTHERS, False
        case _CharClass.SHORT_CONTRACTION:
            return _State.ONE_LETTER_DUE, True
        case _:
            return _State.TWO_LETTERS_DUE, True


class _TransitionFunctions(NamedTuple):
    """Lookup tables for every state transition function that a text can produce, each identified by an integer id.

    The constant functions come first, each with an id equal to the state it returns.
    """

    of_class: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_transition_functions() -> _TransitionFunctions:
    class_functions = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_State) for state in _State] + class_functions)
    )

    def register_composition(first: tuple, second: tuple) -> int:
        composed = tuple(second[state] for state in first)
        if composed not in functions:
            functions.append(composed)
        return functions.index(composed)

    # Compute the closure under composition: the list grows during iteration until no new function appears.
    for function in functions:
        for class_function in class_functions:
            register_composition(function, class_function)
    return _TransitionFunctions(
        np.array(
            [functions.index(class_function) for class_function in class_functions],
            np.uint16,
        ),
        np.array(
            [
                [register_composition(first, second) for second in functions]
                for first in functions
            ],
            np.uint16,
        ),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _State
            ]
        ),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = unflatten_bytes(data, _find_char_offsets(data)).cast(pa.large_string())
    table = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        _CharClass.LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _CharClass.NUMBER
    table[_WHITE_SPACE] = _CharClass.WHITE
    return table


def find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece, followed by the total length, for UTF-8 texts from `flatten_bytes`."""
    char_offsets = _find_char_offsets(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True

    classes = _classify_code_points(code_points, is_text_start)
    states = _scan_states(classes, np.flatnonzero(is_text_start[:-1]))
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= _build_transition_functions().starts_piece.take(
        states[:-1] * len(_CharClass) + classes[1:]
    )
    return char_offsets[is_piece_start]


def _find_char_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Classify each code point. `is_text_start` marks the start of each text and the position after the last text."""
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == _CharClass.WHITE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "),
        _CharClass.SPACE_BEFORE_WORD,
        _CharClass.WHITE_BEFORE_WORD,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
    return classes


def _scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each code point by prefix scan, doubling the stride until every function is constant."""
    functions = _build_transition_functions()
    function_ids = functions.of_class.take(classes)
    function_ids[text_starts] = functions.composed[
        _State.BETWEEN_PIECES, function_ids[text_starts]
    ]
    stride = 1
    while function_ids.max(initial=0) >= len(_State):
        function_ids[stride:] = functions.composed.take(
            function_ids[:-stride] * len(functions.composed) + function_ids[stride:]
        )
        stride *= 2
    return function_ids
