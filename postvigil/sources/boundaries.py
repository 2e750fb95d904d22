"""Find candidate record boundaries in a chunk of a CSV or JSON file without reading the rest of the file.

A chunk may start inside or outside quotes, so it is scanned for both initial states. Each scan uses a few
vectorized operations on the quote offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_QUOTE, _COMMA, _CR, _LF, _OPEN, _CLOSE = b'",\r\n{}'


class ChunkScan(NamedTuple):
    """Scan result for a chunk, including its final quote state and net change in brace depth (``deeper``).

    ``ends`` contains the exclusive end offsets of records closed at the chunk's minimum depth, ``floor``. These are
    true record boundaries only if the absolute depth there, measured from the start of the file, is 0.
    """

    ends_quoted: bool
    deeper: int
    floor: int
    ends: np.ndarray


class FormatSyntax(NamedTuple):
    """A format's ``separator`` for Spark's line reader, with functions to ``rejoin`` lines and ``read`` a chunk."""

    separator: str
    rejoin: Callable[[Sequence[bytes], bool], bytes]
    read: Callable[[bytes], list[ChunkScan]]


def read_csv(piece: bytes) -> list[ChunkScan]:
    """Scan a chunk of complete CSV lines, starting outside and then inside quotes. Blank lines do not end a record.

    Consecutive quotes form a run. Even-length runs have no effect. An odd-length run at the start of a field toggles
    the quote state. Any other odd run resets it to unquoted: it closes a quoted field or is literal, as in ``5" tall``.
    """
    data = np.frombuffer(b"\n\n" + piece, np.uint8)
    run_bounds = np.flatnonzero(np.diff(data == _QUOTE)) + 1
    odd_run_starts = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
    is_toggle = np.isin(data[odd_run_starts - 1], (_COMMA, _LF))
    newlines = np.flatnonzero(data == _LF)[2:]
    newlines = newlines[data[newlines - 1 - (data[newlines - 1] == _CR)] != _LF]
    scans = []
    for starts_quoted in (0, 1):
        toggle_counts = np.cumsum(np.r_[starts_quoted, is_toggle])
        in_quotes = (
            toggle_counts
            - np.maximum.accumulate(toggle_counts * np.r_[False, ~is_toggle])
        ) % 2 == 1
        scans.append(
            ChunkScan(
                bool(in_quotes[-1]),
                0,
                0,
                newlines[~in_quotes[odd_run_starts.searchsorted(newlines)]] - 1,
            )
        )
    return scans


def read_json(piece: bytes) -> list[ChunkScan]:
    """Scan a JSON chunk, starting outside and then inside a string. Each outermost object is a record."""
    data = np.frombuffer(piece.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    braces = np.flatnonzero((data == _OPEN) | (data == _CLOSE))
    scans = []
    for starts_quoted in (0, 1):
        unquoted_braces = braces[quotes.searchsorted(braces) % 2 == starts_quoted]
        is_closing = data[unquoted_braces] == _CLOSE
        depths = np.cumsum(np.r_[0, 1 - 2 * is_closing])
        end_offsets = unquoted_braces[is_closing & (depths[1:] == depths.min())] + 1
        scans.append(
            ChunkScan(
                len(quotes) % 2 != starts_quoted,
                int(depths[-1]),
                int(depths.min()),
                end_offsets,
            )
        )
    return scans


SYNTAX_BY_FORMAT = {
    "csv": FormatSyntax(
        "\n", lambda lines, is_first_chunk: b"\n".join([*lines, b""]), read_csv
    ),
    # Split JSON on closing braces, since an entire array may be on a single line.
    "json": FormatSyntax(
        "}",
        lambda lines, is_first_chunk: b"}".join(
            lines if is_first_chunk else [b"", *lines]
        ),
        read_json,
    ),
}
