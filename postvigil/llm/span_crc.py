"""Vectorized CRC-32 over many spans of one buffer.

A CRC is linear over XOR. Each byte's contribution depends only on its value and its distance from the end, and the
initial value's contribution depends only on the length. A span's CRC is therefore an XOR of table entries, with no
per-byte loop. Spans longer than the table are split into blocks, whose results are shifted to the end and XORed.
"""

from __future__ import annotations

import numpy as np

from postvigil.llm.arrays import sizes_to_offsets, batch_slices, segment_indices

# The reflected polynomial and initial value of the CRC-32 used by zip and PNG.
POLYNOMIAL, START = 0xEDB88320, 0xFFFFFFFF

BLOCK_BYTES = 64

_BYTES_PER_BATCH = 1 << 16


def _build_zero_shift_table(registers: np.ndarray) -> np.ndarray:
    """Return a ``[n, register]`` table of each register's state after ``n`` zero bytes, up to one block."""
    states = [registers]
    for _ in range(8 * BLOCK_BYTES):
        states.append(states[-1] >> 1 ^ (states[-1] & 1) * np.uint32(POLYNOMIAL))
    return np.array(states[::8])


_CRC_BY_DISTANCE = _build_zero_shift_table(np.arange(256, dtype=np.uint32))[1:]
_CRC_BY_LENGTH = _build_zero_shift_table(np.array([START], np.uint32))[:, 0]


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of ``data[start:end]`` for each span. Spans may overlap but must not be empty."""
    full_blocks, head_sizes = np.divmod(ends - starts - 1, BLOCK_BYTES)
    head_sizes += 1
    registers = _contributions(data, starts, head_sizes) ^ _CRC_BY_LENGTH[head_sizes]
    long_spans = np.flatnonzero(full_blocks)
    if len(long_spans):
        span, block = segment_indices(full_blocks[long_spans])
        crcs = _contributions(
            data,
            ends[long_spans][span] - (block + 1) * BLOCK_BYTES,
            np.full(len(span), BLOCK_BYTES),
        )
        combined = np.bitwise_xor.reduceat(
            _shift_registers(crcs, block),
            sizes_to_offsets(full_blocks[long_spans])[:-1],
        )
        registers[long_spans] = (
            _shift_registers(registers[long_spans], full_blocks[long_spans]) ^ combined
        )
    return ~registers


def _contributions(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the XOR of the per-byte CRC contributions, for spans of at most one block."""
    registers = np.empty(len(starts), np.uint32)
    for batch in batch_slices(sizes, _BYTES_PER_BATCH):
        span_sizes = sizes[batch]
        offsets = sizes_to_offsets(sizes[batch])
        distances = np.repeat(offsets[1:] - 1, span_sizes) - np.arange(offsets[-1])
        values = data.take(
            np.repeat(starts[batch] + span_sizes - 1, span_sizes) - distances
        )
        registers[batch] = np.bitwise_xor.reduceat(
            _CRC_BY_DISTANCE.take(distances << 8 | values), offsets[:-1]
        )
    return registers


def _shift_registers(registers: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
    """Advance each register by its ``num_blocks`` blocks of zeros, using repeated squaring."""

    def apply_shift(values: np.ndarray, table: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [row[values >> 8 * byte & 0xFF] for byte, row in enumerate(table)]
        )

    # A register acts like the first four bytes of the block that follows it.
    registers, table = registers.copy(), _CRC_BY_DISTANCE[:-5:-1]
    for bit in range(int(num_blocks.max()).bit_length()):
        to_shift = np.flatnonzero(num_blocks >> bit & 1)
        registers[to_shift] = apply_shift(registers[to_shift], table)
        table = apply_shift(table, table)
    return registers
