"""Reading many texts as the UTF-8 bytes of their words, inside a task.

By default, a word is a run of ASCII letters, ASCII digits and characters outside ASCII. Only A-Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postvigil.llm.arrays import (
    sizes_to_offsets,
    scramble,
    batch_slices,
    segment_indices,
)

# Words are handed on in lots of about this size, also those of one long text.
LOT_BYTES = 1 << 18

_SPACE = ord(" ")

# What each byte counts as, for the usual words and for those that only ASCII white space ends.
ALPHANUMERIC_FOLDING = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()
WHITESPACE_FOLDING = bytes(
    _SPACE if chr(code) in string.whitespace else code for code in range(256)
).lower()


@dataclass
class ByteWords:
    """Words laid end to end in ``data``, each followed by one space.

    ``offsets`` says where each begins, and ``row`` which text it is from. The first ``repeated`` words closed the
    lot before.
    """

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    repeated: int

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """The place of each word in a :func:`vocabulary_of`, or -1."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.row), buffers)
        return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word. Every eight bytes are scrambled together with their distance from the end."""
        windows = np.ndarray(
            len(self.data), "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )

        def chunks(begins: np.ndarray, left: np.ndarray) -> np.ndarray:
            return scramble(
                windows[begins] << (64 - 8 * np.minimum(left, 8)).view(np.uint64), left
            )

        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets) - 1
        keys = chunks(starts, sizes)
        long = np.flatnonzero(sizes > 8)
        which, further = segment_indices((sizes[long] - 1) // 8)
        word, skipped = long[which], 8 * (further + 1)
        np.add.at(keys, word, chunks(starts[word] + skipped, sizes[word] - skipped))
        return keys


def split_words(text: Column | str) -> Column:
    """The same words as :func:`read_words` finds, as a column."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def encode_vocabulary(words: list[str]) -> pa.Array:
    """``words`` in the form that :meth:`ByteWords.numbers_in` compares with."""
    return pa.array([f"{word} ".encode() for word in words], pa.large_binary())


def read_words(
    texts: pa.Array, overlap: int = 0, folding: bytes = ALPHANUMERIC_FOLDING
) -> Iterator[ByteWords]:
    """All words of ``texts``, in order. Where a text goes on in the next lot, ``overlap`` words come again."""
    data = pc.fill_null(texts.cast(pa.large_binary()), b"")
    sizes = pc.binary_length(data).to_numpy() + 1
    for rows in batch_slices(sizes, LOT_BYTES):
        folded = b" ".join([*data[rows].to_pylist(), b""]).translate(folding)
        text_starts = sizes_to_offsets(sizes[rows])
        begin = 0
        end = 0
        repeated = 0
        while end < len(folded):
            end = folded.index(b" ", min(end + LOT_BYTES, len(folded) - 1)) + 1
            window = np.frombuffer(folded, np.uint8)[begin:end]
            inside = window != _SPACE
            follows_word = np.r_[False, inside[:-1]]
            starts = np.flatnonzero(inside & ~follows_word) + begin
            packed = window[inside | follows_word]
            row = np.repeat(
                np.arange(rows.start, rows.stop),
                np.diff(np.searchsorted(starts, text_starts)),
            )
            yield ByteWords(
                packed, np.r_[0, np.flatnonzero(packed == _SPACE) + 1], row, repeated
            )
            repeated = min(overlap, len(starts))
            begin = starts[-repeated] if repeated else end
