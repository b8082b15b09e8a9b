"""The byte-level BPE split pattern as a deterministic transducer, vectorized over the chunks of a text.

The transducer reads character classes and emits piece boundaries. Each chunk is first run from
every state to build its state map. A prefix scan then composes the maps to find each chunk's
actual initial state (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

import sys
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import tiktoken

from riskloom.llm.arrays import pack_rows, unpack_rows

# The pattern that the transducer implements, as published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BLANK is whitespace other than a plain space; END is a sentinel appended to every text.
Symbol = IntEnum(
    "Symbol", "END LETTER STMD RV E L DIGIT SPACE BLANK QUOTE OTHER", start=0
)
State = IntEnum(
    "State", "START LETTERS DIGITS OTHERS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)
_STARTS_HERE, _STARTED_BEFORE = 1, 2
_CHUNK_SIZE = 256


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    """Return the next state and flags for whether a piece starts at the current or previous character."""
    new_piece_state = {
        Symbol.END: State.START,
        Symbol.DIGIT: State.DIGITS,
        Symbol.SPACE: State.SPACE,
        Symbol.BLANK: State.BLANK,
        Symbol.QUOTE: State.QUOTE,
        Symbol.OTHER: State.OTHERS,
    }.get(symbol, State.LETTERS)
    # Inside a piece, an apostrophe is treated as ordinary punctuation.
    continuation_state = State.OTHERS if symbol is Symbol.QUOTE else new_piece_state
    match state, symbol:
        case (
            (State.QUOTE, Symbol.STMD)
            | (State.QUOTE_RV, Symbol.E)
            | (State.QUOTE_L, Symbol.L)
        ):
            return State.START, 0
        case State.QUOTE, Symbol.RV:
            return State.QUOTE_RV, 0
        case State.QUOTE, Symbol.L:
            return State.QUOTE_L, 0
        case State.QUOTE, _:
            return _transition(State.OTHERS, symbol)
        case State.QUOTE_RV | State.QUOTE_L, _:
            next_state, flags = _transition(State.LETTERS, symbol)
            return next_state, flags | _STARTED_BEFORE
        case State.SPACE | State.BLANK, Symbol.SPACE | Symbol.BLANK | Symbol.END:
            return new_piece_state, 0
        case State.SPACE, _:
            return continuation_state, _STARTED_BEFORE
        case State.BLANK, _:
            return new_piece_state, _STARTED_BEFORE | _STARTS_HERE
    return (
        (state, 0) if continuation_state is state else (new_piece_state, _STARTS_HERE)
    )


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``Symbol``.

    The set of letters depends on the Unicode version, so this uses tiktoken's regex engine rather than
    Python's. With a vocabulary of single bytes, encoding simply returns the matched bytes.
    """
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def find_matching_chars(pattern: str) -> str:
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return bytes(encoding.encode_ordinary(characters)).decode()

    chars_by_symbol = {
        Symbol.LETTER: find_matching_chars(r"\p{L}+"),
        Symbol.DIGIT: find_matching_chars(r"\p{N}+"),
        Symbol.BLANK: find_matching_chars(r"\s+"),
        Symbol.STMD: "stmd",
        Symbol.RV: "rv",
        Symbol.E: "e",
        Symbol.L: "l",
        Symbol.SPACE: " ",
        Symbol.QUOTE: "'",
    }
    classes = np.full(sys.maxunicode + 1, Symbol.OTHER, np.uint8)
    for symbol, text in chars_by_symbol.items():
        classes[_to_code_points(text)] = symbol
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose state maps with a prefix scan in O(log n) steps. Output row ``i`` covers chunks 0 through ``i``."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class Pretokenizer:
    """Splits texts into matches of ``SPLIT_PATTERN``. Use ``compile_pretokenizer`` to create an instance."""

    def __init__(
        self,
        classes: np.ndarray,
        transition_table: np.ndarray,
        output_table: np.ndarray,
    ):
        self._classes = classes
        self._following = transition_table
        self._emitted = output_table

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split non-null texts, returning a flat array of pieces and each text's offset into it."""
        data, offsets = unpack_rows(texts)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self._classes[_to_code_points(data.tobytes().decode())]
        symbols = np.insert(
            symbols, np.searchsorted(char_offsets, offsets[1:]), Symbol.END
        )
        flags = self._run(symbols)
        is_start = (flags & _STARTS_HERE) > 0
        is_start[:-1] |= (flags[1:] & _STARTED_BEFORE) > 0
        starts = char_offsets[is_start[symbols != Symbol.END.value]]
        return pack_rows(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        padded = np.pad(
            symbols,
            (0, _CHUNK_SIZE - len(symbols) % _CHUNK_SIZE),
            constant_values=Symbol.END,
        )
        # Row i holds the i-th symbol of every chunk, as an offset into the transition and output tables.
        steps = np.ascontiguousarray(padded.reshape(-1, _CHUNK_SIZE).T) * np.uint8(
            len(State)
        )
        state_maps = np.arange(len(State), dtype=np.uint8)[:, None]
        for step in steps:
            state_maps = self._following.take(step + state_maps)
        states = np.insert(
            compose_prefixes(state_maps.T)[:-1, State.START], 0, State.START
        )
        for step in steps:
            step += states
            states = self._following.take(step)
        return self._emitted[steps].T.ravel()[: len(symbols)]


@cache
def compile_pretokenizer() -> Pretokenizer:
    transitions = np.array(
        [_transition(state, symbol) for symbol, state in product(Symbol, State)],
        np.uint8,
    )
    return Pretokenizer(
        _build_character_classes(), *np.ascontiguousarray(transitions.T)
    )
