"""NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd multipliers whose bits are well mixed: the golden ratio, and the two of the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def scramble(*columns: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each row of the integer ``columns``. All but the first may be single numbers."""
    state = np.full(len(columns[0]), HASH_MULTIPLIERS[0], np.uint64)
    for column in columns:
        state += np.asarray(column).astype(np.uint64, copy=False)
        state *= HASH_MULTIPLIERS[1]
        state ^= state >> 32
    state *= HASH_MULTIPLIERS[2]
    state ^= state >> 29
    return state


def hash_bucket(buckets: int, *columns: np.ndarray) -> np.ndarray:
    """A number below ``buckets`` for each row, equal for equal rows."""
    return ((scramble(*columns) & 0xFFFFFFFF) * buckets >> 32).view(np.int64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before. The first does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of the given sizes begin when laid end to end, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of pieces of the given sizes, its piece and its place in that piece."""
    pieces = np.repeat(np.arange(len(sizes)), sizes)
    return pieces, np.arange(len(pieces)) - sizes_to_offsets(sizes)[pieces]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger element is a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class RowGroups:
    """The rows of integer columns, sorted so that equal rows are neighbours and keep their order.

    Sorting one word per row, made of a shortened hash and the row number, is several times faster than comparing
    columns. Only rows whose shortened hashes clash are sorted by their values, so the groups are exact.
    """

    def __init__(self, *columns: np.ndarray):
        count = len(columns[0])
        bits = max(count - 1, 1).bit_length()
        keys = scramble(*columns) >> bits << bits | np.arange(count, dtype=np.uint64)
        keys.sort()
        self.order = (keys & ((1 << bits) - 1)).view(np.int64)
        keys >>= bits
        heads = run_start_mask(*(column[self.order] for column in columns))
        clashes = heads & ~run_start_mask(keys)
        if clashes.any():
            places = np.flatnonzero(np.isin(keys, keys[clashes]))
            rows = self.order[places]
            self.order[places] = rows[
                np.lexsort([*(column[rows] for column in columns), keys[places]])
            ]
            heads = run_start_mask(*(column[self.order] for column in columns))
        self.starts = np.flatnonzero(heads)
        self.sizes = np.diff(self.starts, append=count)
        self.firsts = self.order[self.starts]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per group, from one per row."""
        return operation.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per row, from one per group."""
        per_row = np.empty(len(self.order), values.dtype)
        per_row[self.order] = np.repeat(values, self.sizes)
        return per_row

    def numbers(self) -> np.ndarray:
        """The number of each row's group."""
        return self.spread(np.arange(len(self.starts)))
