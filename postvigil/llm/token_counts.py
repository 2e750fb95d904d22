"""Compute exact token counts with a compiled tokenizer, without materialising the tokens.

Texts are split into fixed-length chunks regardless of word boundaries, and all chunks in a batch run through the
transducer in parallel. Each chunk produces a state map from every possible entry state to its exit state and emitted
token count. Composing maps is associative, so a parallel prefix scan gives the cumulative count at every chunk.
Documents are processed in the tasks that read them, with no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postvigil.llm.arrays import sizes_to_offsets, segment_indices
from postvigil.llm.transducer import (
    BLANK,
    MAX_TRANSITIONS,
    START,
    Transducer,
    validate_tokenizer,
)
from postvigil.llm.words import apply_text_udf

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CHUNK_CHARS, CHUNKS_AT_ONCE = 128, 1 << 14

# Number of preceding characters the transducer reads to predict a chunk's entry state.
_LOOKBACK_CHARS = 16
_STATE_MASK = (1 << 32) - 1


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for each full text without added BOS/EOS tokens.

    ``tokenizer_path`` is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR``
    directory. A special token's string inside a text counts as one token. Null, empty and blank texts have zero
    tokens. Rows are counted independently.
    """
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    validate_tokenizer(tokenizer_json)
    # Python workers reuse broadcast values across tasks, so this also caches the compiled transitions.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"description": tokenizer_json}
    )

    def count_batch(texts: list[str]) -> pa.Array:
        cache = tokenizer_broadcast.value
        if (
            "transducer" not in cache
            or cache["transducer"].transitions > MAX_TRANSITIONS
        ):
            cache.pop("transducer", None)
            cache["transducer"] = Transducer(cache["description"])
        return pa.array(count_tokens_per_text(cache["transducer"], texts))

    return docs.withColumn("n_tokens", apply_text_udf(lambda: count_batch, "long"))


def count_tokens_per_text(transducer: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    prepared = [transducer.prepare(text) for text in texts]
    chunk_counts = [len(text) // CHUNK_CHARS + 1 for text in prepared]
    # Padding terminates each text's last word, so a single scan handles all texts.
    stream = "".join(
        text.ljust(n_chunks * CHUNK_CHARS)
        for text, n_chunks in zip(prepared, chunk_counts)
    )
    running_totals = [np.zeros(1, np.int64)]
    state = START
    for start in range(0, len(stream), CHUNK_CHARS * CHUNKS_AT_ONCE):
        symbols = transducer.symbols(
            stream[start : start + CHUNK_CHARS * CHUNKS_AT_ONCE]
        )
        counts, state = _build_state_maps(
            transducer, symbols.reshape(-1, CHUNK_CHARS), state
        ).scan()
        running_totals.append(running_totals[-1][-1] + counts)
    return np.diff(
        np.concatenate(running_totals)[
            sizes_to_offsets(np.array(chunk_counts, np.int64))
        ]
    )


@dataclass
class StateMaps:
    """State maps indexed by ``[chunk, entry]``, where ``entry`` enumerates the chunk's possible entry states."""

    next_entry: np.ndarray
    emitted: np.ndarray
    last_exits: np.ndarray

    def scan(self) -> tuple[np.ndarray, int]:
        """Return the cumulative token count after each chunk, and the final state.

        The prefix scan starts from the first chunk's only entry state.
        """
        next_entry = self.next_entry
        emitted = self.emitted
        stride = 1
        while stride < len(emitted):
            entry_idx = next_entry[:-stride]
            emitted[stride:] = emitted[:-stride] + np.take_along_axis(
                emitted[stride:], entry_idx, 1
            )
            next_entry[stride:] = np.take_along_axis(next_entry[stride:], entry_idx, 1)
            stride *= 2
        return emitted[:, 0], int(self.last_exits[next_entry[-1, 0]])


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Run each chunk from its predicted entry state, adding states until all its predecessor's exits are covered."""
    lookback = chunks[:-1, -_LOOKBACK_CHARS:]
    before_last_blank = np.logical_or.accumulate(lookback[:, ::-1] == BLANK, axis=1)[
        :, ::-1
    ]
    predicted_states, _ = _run(
        transducer,
        np.full(len(lookback), START),
        np.where(before_last_blank, BLANK, lookback),
    )
    sync_chunks = np.append(
        np.flatnonzero((chunks == BLANK).any(axis=1)), len(chunks) - 1
    )

    entries = exits = emitted = np.empty(0, np.int64)
    pending = _entry(np.arange(len(chunks)), np.r_[initial_state, predicted_states])
    lookahead = 1
    while len(pending):
        new_exits, counts = _run(
            transducer, pending & _STATE_MASK, chunks[pending >> 32]
        )
        entries = np.r_[entries, pending]
        exits = np.r_[exits, new_exits]
        emitted = np.r_[emitted, counts]
        chunk, state = np.divmod(
            _find_missing(_entry((pending >> 32) + 1, new_exits), entries), 1 << 32
        )
        chunk, state = chunk[chunk < len(chunks)], state[chunk < len(chunks)]
        # A long periodic word cycles through a few states, so try each on a growing window of subsequent chunks.
        source, offset = segment_indices(
            np.minimum(
                sync_chunks[np.searchsorted(sync_chunks, chunk)] - chunk + 1, lookahead
            )
        )
        pending = _find_missing(_entry(chunk[source] + offset, state[source]), entries)
        lookahead = min(2 * lookahead, len(chunks) // max(len(chunk), 1) + 1)

    order = np.argsort(entries)
    entries, exits, chunk = entries[order], exits[order], entries[order] >> 32
    entry_idx = segment_indices(np.bincount(chunk))[1]
    is_last_chunk = chunk == len(chunks) - 1
    maps = StateMaps(
        *np.zeros((2, len(chunks), entry_idx.max() + 1), np.int64), exits[is_last_chunk]
    )
    next_entry_idx = entry_idx.take(
        np.searchsorted(entries, _entry(chunk + 1, exits)), mode="clip"
    )
    maps.next_entry[chunk, entry_idx] = np.where(
        is_last_chunk, entry_idx, next_entry_idx
    )
    maps.emitted[chunk, entry_idx] = emitted[order]
    return maps


def _entry(chunk: np.ndarray, state: np.ndarray) -> np.ndarray:
    return chunk << 32 | state


def _find_missing(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    known = np.sort(known)
    return np.unique(
        wanted[known.take(np.searchsorted(known, wanted), mode="clip") != wanted]
    )


def _run(
    transducer: Transducer, states: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(rows.T):
        states, emitted = transducer.step(states, symbols)
        token_counts += emitted
    return states, token_counts
