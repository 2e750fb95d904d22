"""Compile a byte-pair encoding (BPE) tokenizer into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund, Martens and van der Merwe, 2024). A nondeterministic automaton (NFA) that guesses each token and validates
it against the previous one therefore has one accepting run per word. It is determinised with the weighted subset
construction and runs downstream of the automaton that splits text into words.

The full transducer has far more states than any text visits, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Hashable

import numpy as np
from tokenizers import Tokenizer

from postvigil.llm.arrays import HASH_MULTIPLIERS

# START is the state between words. BLANK is the whitespace symbol, which resets any state to START.
START, BLANK = 0, 0

# The transition cache is cleared, between texts, once it exceeds this size.
MAX_TRANSITIONS = 1_500_000

# The only supported splitting and normalisation settings, as they appear in tokenizer files.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_CONTRACTION_PREFIXES = {
    word[:length] for word in CONTRACTIONS for length in range(1, len(word))
}

# Sentinels. A lone surrogate never occurs in text, so it can mark a special token. No token contains the other two.
_SPECIAL = "\ud800"
_WORD_END = "\ufffe"
_BEYOND = "\uffff"
_LETTER = "letter"
_DIGIT = "digit"
_SIGN = "sign"
_SPACE = "space"


class _IdAllocator(dict):
    """Assigns each value a sequential ID on first lookup."""

    def __init__(self):
        self.by_number = []

    def __missing__(self, value: Hashable) -> int:
        self[value] = len(self.by_number)
        self.by_number.append(value)
        return self[value]


class WordAutomaton:
    """Counts the BPE tokens in a single word.

    An NFA state (a "guess") is the token prefix read so far plus the set of candidate tokens it could complete to.
    A deterministic state is a flat tuple of NFA states, each followed by its count of completed but unemitted tokens.
    """

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]
        marked_tokens = {
            token: token.replace(suffix, _WORD_END) for token in model["vocab"]
        }
        # Sorting makes tokens with a common prefix contiguous, so a set of them fits in a compact bitset.
        self._tokens = sorted(marked_tokens.values())
        token_ids = {
            token: bisect_left(self._tokens, marked)
            for token, marked in marked_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        self._left, self._right, merged = (
            np.array(merges, np.int32).reshape(-1, 3).T.copy()
        )
        self._rank = np.full(len(self._tokens), -1)
        self._rank[merged] = np.arange(len(merged))
        self._arrange_by_first_part(merges)
        self._followers = {}
        self._guesses = _IdAllocator()
        self._moves = {}
        self.start = (self._guesses["", (1 << len(self._tokens)) - 1], 0)

    def step(self, state: tuple, units: str) -> tuple[tuple, int]:
        """Consume the byte ``units`` and return the new state and the number of tokens completed on every path."""
        paths = zip(state[::2], state[1::2])
        for unit in units:
            paths = [
                (target, count + delta)
                for source, count in paths
                for target, delta in self._move(source, unit)
            ]
        emitted = min(count for _, count in paths)
        return (
            tuple(
                [
                    value
                    for nfa_state, count in paths
                    for value in (nfa_state, count - emitted)
                ]
            ),
            emitted,
        )

    def finish(self, state: tuple) -> int:
        """Return the number of tokens left to emit at the end of the word."""
        return self.step(state, _WORD_END)[1]

    def _move(self, nfa_state: int, unit: str) -> tuple[tuple[int, int], ...]:
        """Return the NFA transitions on ``unit``, which may extend the current token, complete it, both or neither."""
        key = nfa_state << 16 | ord(unit)
        if key not in self._moves:
            prefix, candidates = self._guesses.by_number[nfa_state]
            base, start, end = (
                bisect_left(self._tokens, prefix + suffix)
                for suffix in ("", unit, unit + _BEYOND)
            )
            candidates = (candidates >> (start - base)) & ((1 << (end - start)) - 1)
            transitions = []
            if candidates & 1 and self._tokens[start] == prefix + unit:
                candidates -= 1
                transitions.append(
                    (
                        (
                            self.start[0]
                            if unit == _WORD_END
                            else self._guess_after(start)
                        ),
                        1,
                    )
                )
            if candidates:
                transitions.append((self._guesses[prefix + unit, candidates], 0))
            self._moves[key] = tuple(transitions)
        return self._moves[key]

    def _guess_after(self, token: int) -> int:
        """Return the NFA state after ``token``, allowing any successor not ruled out by a cross-boundary merge."""
        if token not in self._followers:
            size, boundary_merges = len(self._tokens) + 1, []
            suffix_token, merge_rank = token, len(self._left)
            while merge_rank >= 0:
                boundary_merges.append(
                    np.flatnonzero(self._left[:merge_rank] == suffix_token)
                )
                merge_rank = self._rank[suffix_token]
                suffix_token = self._right[merge_rank]
            ranks = np.concatenate(boundary_merges)
            range_starts = np.bincount(self._place[self._right[ranks]], minlength=size)
            conflicts = (
                range_starts - np.bincount(self._barred_until[ranks], minlength=size)
            ).cumsum()[self._place]
            allowed = int.from_bytes(
                np.packbits(conflicts == 0, bitorder="little").tobytes(), "little"
            )
            self._followers[token] = self._guesses["", allowed]
        return self._followers[token]

    def _arrange_by_first_part(self, merges: list[tuple[int, int, int]]) -> None:
        """Number the tokens in preorder, with each merged token a child of its left part and the latest merges first.

        The tokens that still start with a merge's right part when that merge applies then form a contiguous range.
        """
        subtree_sizes = [1] * len(self._tokens)
        for left, _, merged in reversed(merges):
            subtree_sizes[left] += subtree_sizes[merged]
        ends = np.cumsum(np.where(self._rank < 0, subtree_sizes, 0))
        positions = ends - subtree_sizes
        ends = ends.tolist()
        conflict_ends = []
        for left, right, merged in merges:
            conflict_ends.append(ends[right])
            ends[merged] = ends[left]
            positions[merged] = ends[left] = ends[left] - subtree_sizes[merged]
        self._place, self._barred_until = positions, np.array(conflict_ends)


class Transducer:
    """Consumes characters and emits token counts matching the tokenizer defined by the JSON ``description``."""

    def __init__(self, description: str):
        tokenizer = Tokenizer.from_str(description)
        config = validate_tokenizer(description)
        self._words = WordAutomaton(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or _SPECIAL)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._symbols = _IdAllocator()
        self._states = _IdAllocator()
        self._symbol_of = np.full(sys.maxunicode + 1, -1, np.int32)
        self._symbol_of[ord(" ")] = self._symbols[self._describe(" ")]
        self._between_words = self._states.by_number[self._states[(_SPACE,)]]
        self.transitions = 0
        self._keys = np.full(1 << 12, -1)
        self._values = np.zeros(1 << 12, np.int64)

    def prepare(self, text: str) -> str:
        """Replace each special token with a sentinel character and normalise any text that is not already NFC."""
        return _SPECIAL.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else self._normalizer.normalize_str(part)
            )
            for part in self._special.split(text)
        )

    def symbols(self, prepared_text: str) -> np.ndarray:
        """Map each character to a symbol ID. Characters that the tokenizer treats identically share an ID."""
        code_points = np.frombuffer(
            prepared_text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        while (symbols := self._symbol_of.take(code_points)).min(initial=0) < 0:
            for code_point in np.flatnonzero(np.bincount(code_points[symbols < 0])):
                self._symbol_of[code_point] = self._symbols[
                    self._describe(chr(code_point))
                ]
        return symbols

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        while 2 * (self.transitions + len(states)) > len(self._keys):
            occupied = self._keys >= 0
            keys = self._keys[occupied]
            values = self._values[occupied]
            self._keys, self._values = np.full(2 * len(occupied), -1), np.zeros(
                2 * len(occupied), np.int64
            )
            self._values[self._slots(keys)[0]] = values
        slots, new_slots = self._slots(states << 21 | symbols)
        for slot in new_slots:
            self._values[slot] = self._compile(*divmod(int(self._keys[slot]), 1 << 21))
        self.transitions += len(new_slots)
        values = self._values.take(slots)
        return values >> 24, values & 0xFFFFFF

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Find or insert keys in the transition table by linear probing. Return their slots and the new slots."""
        size = len(self._keys)
        slots = (
            (keys.view(np.uint64) * HASH_MULTIPLIERS[0]) >> (65 - size.bit_length())
        ).view(np.int64)
        new_slots = set()
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            if len(to_insert := unresolved[self._keys[slots[unresolved]] < 0]):
                self._keys[slots[to_insert]] = keys[to_insert]
                new_slots.update(slots[to_insert].tolist())
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & (size - 1)
        return slots, new_slots

    def _describe(self, char: str) -> tuple[tuple[str, str], ...]:
        """Return the kind and byte units of each character that ``char`` normalises to.

        Delegates to the ``tokenizers`` library because its Unicode version may differ from Python's.
        """
        if char == _SPECIAL:
            return ((_SPECIAL, ""),)
        split = self._splitter.pre_tokenize_str
        descriptors = []
        for part in self._normalizer.normalize_str(char):
            kinds = {
                0: _SPACE,
                2: _DIGIT,
                1: _LETTER if len(split("a" + part)) == 1 else _SIGN,
            }
            descriptors.append(
                (
                    kinds[len(split(2 * part))],
                    "".join(units for units, _ in split(part)),
                )
            )
        return tuple(descriptors)

    def _compile(self, state_id: int, symbol_id: int) -> int:
        next_state, emitted = self._read(
            self._states.by_number[state_id], self._symbols.by_number[symbol_id]
        )
        return self._states[next_state] << 24 | emitted

    def _read(
        self, state: tuple, characters: tuple[tuple[str, str], ...]
    ) -> tuple[tuple, int]:
        """Consume ``characters`` and return the new state and the number of tokens emitted.

        A state is either the current word's kind followed by its :class:`WordAutomaton` state, or a contraction prefix.
        """
        automaton, emitted = self._words, 0
        for kind, units in characters:
            mode = state[0]
            if mode in _CONTRACTION_PREFIXES:
                if mode + units in CONTRACTIONS:
                    state = self._between_words
                    count = automaton.step(automaton.start, mode + units + _WORD_END)[1]
                elif units and mode + units in _CONTRACTION_PREFIXES:
                    state, count = (mode + units,), 0
                else:
                    replay_chars = (
                        (_SIGN, "'"),
                        *((_LETTER, letter) for letter in mode[1:]),
                        (kind, units),
                    )
                    state, count = self._read((_SIGN, *automaton.start), replay_chars)
            elif kind == mode and kind in (_LETTER, _SIGN):
                word_state, count = automaton.step(state[1:], units)
                state = (kind, *word_state)
            else:
                emitted += 0 if mode == _SPACE else automaton.finish(state[1:])
                if kind in (_SPACE, _SPECIAL) or units == "'":
                    state = (units,) if units else self._between_words
                    count = int(kind == _SPECIAL)
                else:
                    word_state, count = automaton.step(automaton.start, units)
                    state = (kind, *word_state)
            emitted += count
        return state, emitted


def validate_tokenizer(description: str) -> dict:
    """Parse ``description``, raising ``ValueError`` unless it is a lowercasing BPE with an end-of-word suffix."""
    config = json.loads(description)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not any(
            pre_tokenizers[1].get(option)
            for option in ("add_prefix_space", "use_regex")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "normalized")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only a lower-casing byte-pair tokenizer with an end-of-word suffix can be compiled"
        )
    return config
