"""Tokenize a batch of texts and build its skip-chain CRF graph within a single task."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from postvigil.llm.arrays import run_start_mask, sizes_to_offsets, scramble
from postvigil.llm.pii_patterns import Span
from postvigil.llm.skip_chain import Graph
from postvigil.llm.span_crc import crc32_of_spans

FEATURE_BITS = 18

# Edges link a token to the next token, to its next occurrence, and to the next distinct token with the same stem.
NUM_EDGE_TYPES = 3

# Closer tokens get no skip edge. Nearby repeats form short cycles, in which weak evidence would reinforce itself.
MIN_SKIP_LENGTH = 4

# The stem is a prefix for words and a suffix for tokens that contain digits.
STEM_LETTERS, STEM_DIGITS = 5, 4

# Bit flags for the character classes within a token. All other characters have a class of 8 or more.
_SMALL, _CAPITAL, _DIGIT = 1, 2, 4
_TEXT_SEPARATOR = "\n" * 3
_MAX_SHAPE_LENGTH = 20


class Alphabet:
    """Lazily populated lookup table from code point to character class and case-folded byte."""

    def __init__(self) -> None:
        self._table = np.zeros(sys.maxunicode + 1, np.uint16)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class and case-folded byte of each code point."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        entries = self._table[code_points]
        if not entries.all():
            for code_point in np.unique(code_points[entries == 0]):
                self._table[code_point] = self._entry(chr(code_point))
            entries = self._table[code_points]
        return (entries >> 8).astype(np.uint8), entries.astype(np.uint8)

    @staticmethod
    def _entry(char: str) -> int:
        category = unicodedata.category(char)[0]
        lowered = ord(char.lower()[0])
        if category in "LMN":
            char_class = (
                _DIGIT if category == "N" else _CAPITAL if char.isupper() else _SMALL
            )
        else:
            char_class = ord(
                "\n"
                if char in "\r\n"
                else " " if char.isspace() else char if " " < char < "~" else "~"
            )
        return char_class << 8 | (lowered if lowered < 128 else 128 + lowered % 127)


class Tokens:
    """Alphanumeric tokens of a batch of texts, in order, with ``text`` indices and ``starts`` and ``ends`` offsets."""

    def __init__(self, texts: Sequence[str], alphabet: Alphabet):
        self._looks, self._folded = alphabet.read(
            _TEXT_SEPARATOR.join(["", *texts, ""])
        )
        self._origins = sizes_to_offsets(
            np.array([len(text) + len(_TEXT_SEPARATOR) for text in texts])
        ) + len(_TEXT_SEPARATOR)
        boundaries = np.flatnonzero(np.diff(self._looks <= _DIGIT)) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self._made_of = np.bitwise_or.reduceat(self._looks, boundaries)[::2]
        token_counts = np.diff(np.searchsorted(self.starts, self._origins))
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), token_counts)
        self._keys = crc32_of_spans(self._folded, self.starts, self.ends)

    def within(self, text_id: int, span: Span) -> slice:
        """Return the slice of tokens that overlap ``span`` in the given text."""
        start = self._origins[text_id] + span.start
        end = min(self._origins[text_id] + span.end, self._origins[text_id + 1])
        return slice(
            self.ends.searchsorted(start, "right"), self.starts.searchsorted(end)
        )

    def span(self, kind: str, first: int, last: int) -> Span:
        """Return the span from token ``first`` through token ``last``, with offsets relative to their text."""
        text_offset = self._origins[self.text[first]]
        return Span(
            kind,
            int(self.starts[first] - text_offset),
            int(self.ends[last] - text_offset),
        )

    def graph(self, hints: np.ndarray) -> Graph:
        """Build the graph of hashed token features and edges. ``hints`` holds one extra feature value per token."""
        features = [
            (scramble(*columns, template) >> 64 - FEATURE_BITS).astype(np.int32)
            for template, columns in enumerate(self._templates(hints))
        ]
        chain_sources = np.flatnonzero(self.text[:-1] == self.text[1:])
        return Graph.of(
            np.array(features),
            [(chain_sources, chain_sources + 1), *self._skip_edges()],
        )

    def _templates(self, hints: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        case = self._made_of << 3 | self._looks[self.starts]
        shape = (
            np.minimum(self.ends - self.starts, _MAX_SHAPE_LENGTH).astype(np.uint16)
            << 6
            | case
        )
        before = self._looks_at(self.starts - 2)
        after = self._looks_at(self.ends)
        prev_word = self._shifted(self._keys, 1)
        yield from (
            (hints, case),
            (self._keys,),
            (shape,),
            (case, before),
            (case, after),
            (shape, before, after),
        )
        yield from (
            (case, prev_word),
            (case, prev_word, before),
            (case, self._shifted(self._keys, 2)),
        )
        yield case, self._shifted(case, 1), before, self._shifted(
            before, 1
        ), self._shifted(hints, 1)
        yield case, self._shifted(case, -1), after, self._shifted(
            after, -1
        ), self._shifted(hints, -1)
        yield case, self._shifted(self._keys, -1), after

    def _skip_edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build repeat and stem edges among tokens of three or more characters, except standalone lowercase words."""
        lengths = self.ends - self.starts
        prev_class = self._looks[self.starts - 1]
        next_class = self._looks[self.ends]
        in_compound = (prev_class > ord(" ")) | (next_class > ord(" ")) & (
            self._looks[self.ends + 1] <= _DIGIT
        )
        candidates = np.flatnonzero(
            (lengths >= 3) & ((self._made_of != _SMALL) | in_compound)
        )
        repeat_edges, heads = self._chained(candidates, self._keys[candidates])
        starts = self.starts[heads]
        ends = self.ends[heads]
        has_digit = self._made_of[heads] >= _DIGIT
        stem_starts = np.where(
            has_digit, np.maximum(ends - STEM_DIGITS, starts), starts
        )
        stem_ends = np.where(has_digit, ends, np.minimum(starts + STEM_LETTERS, ends))
        return [
            repeat_edges,
            self._chained(heads, crc32_of_spans(self._folded, stem_starts, stem_ends))[
                0
            ],
        ]

    def _chained(
        self, tokens: np.ndarray, keys: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Link each token to the next with the same key and text. Return the edges and each chain's first token."""
        group_keys = self.text[tokens].astype(np.int64) << 32 | keys
        order = np.argsort(group_keys, kind="stable")
        tokens = tokens[order]
        is_head = run_start_mask(group_keys[order])
        targets = np.flatnonzero(
            ~is_head & (np.diff(tokens, prepend=0) >= MIN_SKIP_LENGTH)
        )
        return (tokens[targets - 1], tokens[targets]), np.sort(tokens[is_head])

    def _looks_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._looks[positions].astype(np.uint16) << 8 | self._looks[positions + 1]
        )

    def _shifted(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value ``lag`` tokens earlier, or 0 where that falls outside the text."""
        source = np.arange(len(values)) - lag
        same_text = (
            (source >= 0)
            & (source < len(values))
            & (np.roll(self.text, lag) == self.text)
        )
        return np.roll(values, lag) * same_text
