"""Token counting with a byte-level BPE tokenizer compiled into two deterministic transducers.

``PreTokenizer`` reads characters and marks where the tokenizer's regex splits a text into pieces.
Each chunk of text defines a state transition map. These maps compose, so a parallel prefix scan
computes the state at every character without a sequential pass over the text.

``BpeMerger`` reads the bytes of a piece. Its state is the pending bytes whose tokens are not yet
final, and each transition emits the number of tokens it finalizes. It resets at every boundary, so
each piece reduces to a count, and counts combine by prefix sum. Tokens are never materialized.
"""

import json
import re
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import accumulate, pairwise
from os.path import commonprefix
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from panelgrade.errors import ModelError
from panelgrade.llm.texts import (
    SLICE_BYTES,
    RaggedArray,
    TextBatch,
    counts_to_offsets,
    map_text_batches,
    broadcast_model,
)

# Character classes and automaton states for the pre-tokenizer regex:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L NUMBER APOSTROPHE SYMBOL BLANK WHITE", start=0
)
State = IntEnum(
    "State", "START LETTERS NUMBERS SYMBOLS BLANK WHITE QUOTE WANTS_E WANTS_L", start=0
)
NAMED_CHARACTERS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.APOSTROPHE,
    " ": Kind.BLANK,
}
UNKNOWN_KIND = 255

# Pre-tokenizer transition flags: split before the current character, or before the previous one.
CUT, LATE_CUT = 1, 2

# BpeMerger compiles transitions lazily and clears its cache at this size (about 100 MB).
MAX_TRANSITIONS = 400_000

NO_MERGE = 1 << 30


def _initial_state(kind: Kind) -> State:
    """Return the state after the first character of a piece."""
    non_letter_states = (
        State.NUMBERS,
        State.QUOTE,
        State.SYMBOLS,
        State.BLANK,
        State.WHITE,
    )
    return (
        State.LETTERS if kind < Kind.NUMBER else non_letter_states[kind - Kind.NUMBER]
    )


def _split_step(state: State, kind: Kind, is_text_start: bool) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and split flags."""
    initial_state = _initial_state(kind)
    run_state = State.SYMBOLS if initial_state == State.QUOTE else initial_state
    if state in (State.WANTS_E, State.WANTS_L):
        if kind == (Kind.E if state == State.WANTS_E else Kind.L) and not is_text_start:
            return State.START, 0
        next_state, flags = _split_step(State.LETTERS, kind, is_text_start)
        return next_state, flags | LATE_CUT
    if is_text_start:
        return initial_state, CUT
    if state in (State.BLANK, State.WHITE):
        if initial_state in (State.BLANK, State.WHITE):
            return initial_state, 0
        return (
            (run_state, LATE_CUT)
            if state == State.BLANK
            else (initial_state, LATE_CUT | CUT)
        )
    if state == State.QUOTE:
        contractions = {
            Kind.STMD: State.START,
            Kind.RV: State.WANTS_E,
            Kind.L: State.WANTS_L,
        }
        if kind in contractions:
            return contractions[kind], 0
        state = State.SYMBOLS
    return (state, 0) if run_state == state else (initial_state, CUT)


def _classify_character(character: str) -> Kind:
    """Classify a character by probing ``tokenizers``, so both use the same Unicode version."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for probe, kind in (("a", Kind.LETTER), ("1", Kind.NUMBER), ("!", Kind.SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return kind
    return Kind.WHITE


class PreTokenizer:
    """The split regex as transition tables. A symbol is a Kind, plus ``len(Kind)`` at text start.

    Attributes:
        maps: the small set of all state transition maps that a chunk of text can produce.
        composed: for each pair of maps, the index of the map equal to applying them in order.
    """

    def __init__(self) -> None:
        symbols = [
            (kind, is_text_start) for is_text_start in (False, True) for kind in Kind
        ]
        transitions = np.array(
            [[_split_step(state, *symbol) for state in State] for symbol in symbols]
        )
        symbol_maps = list(map(tuple, transitions[..., 0].tolist()))
        maps = list(dict.fromkeys(symbol_maps))
        for state_map in maps:
            maps += sorted(
                {
                    self._compose(state_map, symbol_map) for symbol_map in symbol_maps
                }.difference(maps)
            )
        self.marks = transitions[..., 1].astype(np.uint8)
        self.maps = np.array(maps, np.uint8)
        self.map_of_symbol = np.array(list(map(maps.index, symbol_maps)), np.uint8)
        self.composed = np.array(
            [
                [maps.index(self._compose(first, second)) for second in maps]
                for first in maps
            ],
            np.uint8,
        )
        self.kinds = np.full(0x110000, UNKNOWN_KIND, np.uint8)
        for characters, kind in NAMED_CHARACTERS.items():
            self.kinds[list(map(ord, characters))] = kind

    @staticmethod
    def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def entry_states(self, map_ids: np.ndarray, state: int) -> np.ndarray:
        """Compute the state before each chunk with a work-efficient prefix scan over their maps."""
        states = np.full(len(map_ids), state, np.uint8)
        if len(map_ids) > 1:
            left, right = map_ids[0::2], map_ids[1::2]
            pair_map_ids = left.copy()
            pair_map_ids[: len(right)] = self.composed[left[: len(right)], right]
            states[0::2] = self.entry_states(pair_map_ids, state)
            states[1::2] = self.maps[left, states[0::2]][: len(right)]
        return states

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the final end offset."""
        # Append a sentinel text to terminate the last piece.
        raw = texts.raw + b" "
        is_char_start = np.frombuffer(raw, np.uint8) & 0xC0 != 0x80
        is_text_start = np.zeros(len(raw), bool)
        is_boundary = np.zeros(len(raw), bool)
        is_text_start[texts.offsets] = True
        state, prev_offset = State.START, 0
        for start in range(0, len(raw), SLICE_BYTES):
            offsets = start + np.flatnonzero(is_char_start[start : start + SLICE_BYTES])
            characters = raw[offsets[0] : offsets[-1] + 4].decode(errors="ignore")[
                : len(offsets)
            ]
            symbols = self._kinds_of(characters) + is_text_start[offsets] * np.uint8(
                len(Kind)
            )
            map_ids = self.map_of_symbol[symbols]
            states = self.entry_states(map_ids, state)
            flags = self.marks[symbols, states]
            is_boundary[prev_offset] |= flags[0] >= LATE_CUT
            is_boundary[offsets] = flags & CUT | np.append(flags[1:] >= LATE_CUT, False)
            state = self.maps[map_ids[-1], states[-1]]
            prev_offset = offsets[-1]
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, characters: str) -> np.ndarray:
        code_points = np.frombuffer(characters.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        for code_point in np.unique(
            code_points[self.kinds[code_points] == UNKNOWN_KIND]
        ):
            self.kinds[code_point] = _classify_character(chr(code_point))
        return self.kinds[code_points]


@dataclass
class BpeMerger:
    """BPE merge rules as a transducer. A state ID is its index in ``_open`` times 256.

    Attributes:
        ranks: the merge rank of each token pair; lower ranks merge first.
        unfinished: all non-empty proper prefixes of tokens.
    """

    ranks: dict[tuple[bytes, bytes], int]
    unfinished: frozenset[bytes]
    max_transitions: int = MAX_TRANSITIONS
    _open: list[bytes] = field(default_factory=lambda: [b""])
    _states: dict[bytes, int] = field(default_factory=lambda: {b"": 0})
    _transitions: dict[int, tuple[int, int]] = field(default_factory=dict)
    _known_ends: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def from_merges(cls, merges: list[tuple[bytes, bytes]]) -> Self:
        tokens = [left + right for left, right in merges]
        prefixes = frozenset(
            token[:end] for token in tokens for end in range(1, len(token))
        )
        return cls({pair: rank for rank, pair in enumerate(merges)}, prefixes)

    def count(self, piece: bytes) -> int:
        """Count a piece's tokens: those emitted by transitions plus those pending at the end."""
        state = n_tokens = 0
        transitions = self._transitions
        for byte in piece:
            state, n_emitted = transitions.get(state + byte) or self._compile(
                state, byte
            )
            n_tokens += n_emitted
        return n_tokens + len(self._token_ends(self._open[state >> 8]))

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compute a transition and cache it, or clear the cache if it is full.

        For any continuation, a token ends either here or where a trailing token prefix starts, and
        the bytes before that boundary merge independently. Tokens common to all cases are final.
        """
        data = self._open[state >> 8] + bytes([byte])
        candidates = [
            data[:end] for end in range(len(data)) if data[end:] in self.unfinished
        ]
        final_ends = commonprefix(
            [self._token_ends(candidate) for candidate in (*candidates, data)]
        )
        pending = data[final_ends[-1] :] if final_ends else data
        if len(self._transitions) >= self.max_transitions:
            self._open, self._states, self._known_ends = [b""], {b"": 0}, {}
            self._transitions.clear()
            return self._state_of(pending), len(final_ends)
        transition = self._transitions[state + byte] = self._state_of(pending), len(
            final_ends
        )
        return transition

    def _state_of(self, data: bytes) -> int:
        if data not in self._states:
            self._states[data] = len(self._open) << 8
            self._open.append(data)
        return self._states[data]

    def _token_ends(self, data: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a short byte string in rank order and return token end offsets."""
        if data not in self._known_ends:
            tokens = [data[i : i + 1] for i in range(len(data))]
            while len(tokens) > 1:
                ranks = [self.ranks.get(pair, NO_MERGE) for pair in pairwise(tokens)]
                best_index = ranks.index(min(ranks))
                if ranks[best_index] == NO_MERGE:
                    break
                tokens[best_index] += tokens.pop(best_index + 1)
            self._known_ends[data] = tuple(accumulate(map(len, tokens)))
        return self._known_ends[data]


@dataclass(frozen=True)
class TokenCounter:
    """A compiled tokenizer. ``special`` is a regex for special tokens, each counted as one."""

    splitter: PreTokenizer
    merger: BpeMerger
    special: str

    def count(self, texts: pa.Array) -> pa.Array:
        n_parts = np.ones(len(texts), np.int64)
        if self.special:
            parts = pc.split_pattern_regex(texts, self.special)
            texts = parts.flatten()
            n_parts = parts.value_lengths().to_numpy()
        ordinary_counts = self._count_ordinary(TextBatch.from_arrow(texts))
        return pa.array(
            RaggedArray(ordinary_counts, counts_to_offsets(n_parts)).sums()
            + n_parts
            - 1
        )

    def _count_ordinary(self, texts: TextBatch) -> np.ndarray:
        boundaries = self.splitter.cuts(texts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.raw)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.merger.count, unique_pieces), np.int64, len(unique_pieces)
        )
        token_offsets = counts_to_offsets(counts[pieces.indices.to_numpy()])
        return np.diff(token_offsets[np.searchsorted(boundaries, texts.offsets)])


def compile_tokenizer(path: str | Path) -> TokenCounter:
    """Compile a ``tokenizers`` JSON file. Raise ModelError unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ModelError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable non-space bytes as is and maps the rest to code points from 256 up.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), start=256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return TokenCounter(
        PreTokenizer(),
        BpeMerger.from_merges(merges),
        "|".join(map(re.escape, special_tokens)),
    )


def with_token_counts(
    docs_df: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text encoded without adding special tokens.

    A special token in the text counts as one token. Null and empty texts have 0 tokens, and there
    is no length limit. Rows are counted independently, so duplicates are kept and empty input gives
    empty output. An existing n_tokens column is overwritten; no other column is read or changed.
    """
    broadcast_counter = broadcast_model(docs_df.sparkSession, counter)
    n_tokens = map_text_batches(
        text_column, "long", lambda texts: broadcast_counter.value.count(texts)
    )
    return docs_df.withColumn("n_tokens", n_tokens)
