"""Reading many texts at once as arrays of hashed words, inside a task."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postvigil.llm.arrays import (
    HASH_MULTIPLIERS,
    sizes_to_offsets,
    scramble,
    batch_slices,
    segment_indices,
)

# Texts are taken in lots of this size. A longer text is a lot of its own, so memory follows the longest text.
LOT_BYTES = 1 << 20

# Where a text is read in pieces, each has this many characters of its own, and a margin of context on both sides.
PIECE_CHARS, MARGIN_CHARS = 1 << 19, 1 << 12

_GAP, _UNSEEN = ord(" "), sys.maxunicode + 1


def iter_text_batches(texts: pa.Array, size: int = LOT_BYTES) -> Iterator[list[str]]:
    """The texts of each lot. Null reads as empty, and a byte that is not UTF-8 as U+FFFD."""
    data = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for rows in batch_slices(pc.binary_length(data).to_numpy(), size):
        yield [text.decode(errors="replace") for text in data[rows].to_pylist()]


def apply_text_udf(
    start: Callable[[], Callable[[list[str]], pa.Array]], returns: str
) -> Column:
    """A column computed from ``text``. Each task calls ``start`` for a function, which it applies lot by lot."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield work(texts)

    # Without the mark, a filter on the result would be given its own copy of the computation.
    return F.arrow_udf(apply, returns).asNondeterministic()(F.col("text"))


def to_list_array(counts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive records as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(counts).astype(np.int32), record(**fields)
    )


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of records."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def letters_and_digits(char: str) -> str:
    """Reads words as runs of letters, digits and accents, in any case."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LNM" else " "


def letters(char: str) -> str:
    """Reads words as runs of letters, in any case."""
    return char.lower()[0] if char.isalpha() else " "


@dataclass
class TokenizedTexts:
    """The words of some texts, in order. Positions count code points in the texts joined by spaces."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray
    _inverse_powers: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The number of each text's first word, followed by the number of all words."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return scramble(
            self.hash_between(self.starts, self.ends), self.ends - self.starts
        )

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A polynomial hash of each stretch of characters, with everything between words read as spaces."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def offsets(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """``start`` and ``end``, in their own text, of the spans from the words ``first`` to the words ``last``."""
        origin = self.text_starts[self.text[first]]
        edges = {"start": self.starts[first], "end": self.ends[last]}
        return {name: (edge - origin).astype(np.int32) for name, edge in edges.items()}


@dataclass
class TokenizedChunks:
    """The ``words`` of some pieces of texts. The ``own`` ones are in no margin, and have their place in a ``text``."""

    words: TokenizedTexts
    own: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordTokenizer:
    """Splits texts into :class:`Words`. ``fold`` maps each character to the one it counts as, or to a space."""

    def __init__(self, fold: Callable[[str], str]):
        self._fold = fold
        self._folded = np.full(_UNSEEN, _UNSEEN, np.uint32)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def read(self, texts: Sequence[str]) -> TokenizedTexts:
        """All words of ``texts``."""
        codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        folded = self._folded.take(codes)
        if folded.max() == _UNSEEN:
            for code in np.flatnonzero(np.bincount(codes[folded == _UNSEEN])):
                self._folded[code] = ord(self._fold(chr(code)))
            folded = self._folded.take(codes)
        if len(codes) > len(self._powers):
            bases = (HASH_MULTIPLIERS[0], pow(HASH_MULTIPLIERS[0], -1, 1 << 64))
            size = len(codes) * 5 // 4
            self._powers, self._inverse_powers = (
                np.full(size, base, np.uint64).cumprod() for base in bases
            )
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            np.multiply(folded, self._powers[: len(codes)], out=sums[1:]), out=sums[1:]
        )
        edges = np.flatnonzero(np.diff(folded != _GAP)) + 1
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        return TokenizedTexts(
            text_starts,
            edges[::2].copy(),
            edges[1::2].copy(),
            sums,
            self._inverse_powers,
        )

    def read_in_pieces(self, texts: Sequence[str]) -> Iterator[TokenizedChunks]:
        """All words of ``texts`` in order, in lots whose size doesn't depend on that of a text."""
        lengths = np.array([len(text) for text in texts], np.int64)
        text, number = segment_indices(lengths // PIECE_CHARS + 1)
        begin = (number * PIECE_CHARS - MARGIN_CHARS).clip(0)
        end = np.minimum((number + 1) * PIECE_CHARS + MARGIN_CHARS, lengths[text])
        for some in batch_slices(end - begin, LOT_BYTES):
            words = self.read(
                [
                    texts[row][low:high]
                    for row, low, high in zip(text[some], begin[some], end[some])
                ]
            )
            shift = np.repeat(begin[some] - words.text_starts[:-1], words.counts)
            starts = words.starts + shift
            ends = words.ends + shift
            own = np.flatnonzero(
                starts // PIECE_CHARS == np.repeat(number[some], words.counts)
            )
            yield TokenizedChunks(
                words, own, text[some][words.text[own]], starts[own], ends[own]
            )
