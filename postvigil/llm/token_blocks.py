"""Tokenise a corpus once and store it in blocks of about a million tokens.

Each block is dictionary-encoded: its vocabulary holds the 64-bit hashes of its distinct words, and each token is an
index into that vocabulary. Blocks exchange data with the rest of the corpus once per distinct word or bigram, so even
the most frequent one costs only one record per block. A long text can span several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.llm import parcels
from postvigil.llm.arrays import run_start_mask
from postvigil.llm.byte_words import WHITESPACE_FOLDING, read_words
from postvigil.llm.parcels import (
    SINGLE_PASS,
    RecordLayout,
    Records,
    ShufflePass,
    group_by_bucket,
    coalesce_batches,
    select,
)
from postvigil.sources.scratch import Scratch

# End-of-text token, also used as the context of a text's first word.
END_TOKEN = 0

# A block's sorted word hashes and their counts in its training texts.
VOCABULARY_LAYOUT = RecordLayout(word="u8", count="i4")

_TOKENS_LAYOUT = RecordLayout(place="i4")
_TEXTS_LAYOUT = RecordLayout(row_key="u8", training="?", n_tokens="i8", ends="i8")
_COLUMNS = "task long, turn long, n_words long, n_tokens long, vocabulary binary, tokens binary, texts binary"


@dataclass(frozen=True)
class TokenBlocks:
    """The stored blocks and their total sizes. Each block has a unique ``bucket`` less than ``buckets``.

    ``vocabularies`` is a separate table because it is large and only needed until the words have been counted.
    """

    table: DataFrame
    vocabularies: DataFrame
    buckets: int
    n_words: int
    n_tokens: int

    def grouped(self, shuffle_pass: ShufflePass = SINGLE_PASS) -> GroupedData:
        """Return one group per block in ``shuffle_pass``, to be decoded by :class:`Block`."""
        return group_by_bucket(
            self.table.where(shuffle_pass.has(F.col("bucket"))), self.buckets
        )


class Block:
    """A single block, decoded inside a task.

    ``context``, ``word`` and ``customers`` (the count in training texts) describe its distinct bigrams, and ``pair``
    maps each token to its bigram. ``texts`` describes the runs of tokens that belong to the same row.
    """

    def __init__(self, group: pa.Table):
        [row] = group.to_pylist()
        self.bucket = row["bucket"]
        self.n_words = row["n_words"]
        self.texts = _TEXTS_LAYOUT.unpack(row["texts"])
        word_ids = _TOKENS_LAYOUT.unpack(row["tokens"]).place.astype(np.int64)
        bigrams, self.pair = np.unique(
            word_ids[:-1] * self.n_words + word_ids[1:], return_inverse=True
        )
        self.context, self.word = np.divmod(bigrams, self.n_words)
        is_training = np.repeat(self.texts.training, self.texts.n_tokens)
        self.customers = np.bincount(self.pair[is_training], minlength=len(bigrams))


def build_token_blocks(texts: DataFrame, scratch: Scratch) -> TokenBlocks:
    """Tokenise and store ``texts``, which must have ``row_key``, ``training`` and ``text`` columns."""
    block_size = parcels.BUCKET_RECORDS

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            select(tokens, indices)
            for tokens in coalesce_batches(_read_tokens(batches))
            for indices in np.array_split(
                np.arange(len(tokens.word)), max(len(tokens.word) // block_size, 1)
            )
        )
        for index, block in enumerate(blocks):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": TaskContext.get().partitionId(),
                        "turn": index,
                        **_pack_block(block),
                    }
                ]
            )

    packed_df, totals = scratch.store_and_measure(
        texts.mapInArrow(split_into_blocks, _COLUMNS),
        tasks=zero_if_null(F.max("task")) + 1,
        turns=zero_if_null(F.max("turn")) + 1,
        n_words=zero_if_null(F.sum("n_words")),
        n_tokens=zero_if_null(F.sum("n_tokens")),
    )
    bucketed_df = packed_df.withColumn(
        "bucket", F.col("turn") * totals["tasks"] + F.col("task")
    )
    blocks_df = scratch.store(
        bucketed_df.select("bucket", "n_words", "tokens", "texts")
    )
    vocab_df = scratch.store(bucketed_df.select("bucket", "vocabulary"))
    scratch.release(packed_df)
    return TokenBlocks(
        blocks_df,
        vocab_df,
        totals["tasks"] * totals["turns"],
        totals["n_words"],
        totals["n_tokens"],
    )


def _pack_block(tokens: Records) -> dict:
    # The first ID is that of the word preceding the block.
    word_ids, vocabulary = pd.factorize(
        np.r_[tokens.context[:1], tokens.word], sort=True
    )
    counts = np.bincount(word_ids[1:][tokens.training], minlength=len(vocabulary))
    text_starts = np.flatnonzero(run_start_mask(tokens.row_key, tokens.training))
    return {
        "n_words": len(vocabulary),
        "n_tokens": len(tokens.word),
        "vocabulary": VOCABULARY_LAYOUT.pack(word=vocabulary, count=counts),
        "tokens": _TOKENS_LAYOUT.pack(place=word_ids),
        "texts": _TEXTS_LAYOUT.pack(
            row_key=tokens.row_key[text_starts],
            training=tokens.training[text_starts],
            n_tokens=np.diff(text_starts, append=len(tokens.word)),
            ends=np.add.reduceat(tokens.word == END_TOKEN, text_starts, dtype=np.int64),
        ),
    }


def _read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield each token of ``text`` as a ``word`` with its ``context`` and its row's ``row_key`` and ``training``."""
    prev_token = END_TOKEN
    for batch in filter(len, batches):
        keys = batch["row_key"].to_numpy().view(np.uint64)
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        for tokens, rows in _with_end_tokens(batch["text"]):
            context = np.insert(tokens[:-1], 0, prev_token)
            prev_token = tokens[-1]
            yield Records(
                context=context,
                word=tokens,
                row_key=keys[rows],
                training=is_training[rows],
            )


def _with_end_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of tokens and their row indices, with ``END_TOKEN`` after each text.

    A text's end token is emitted once a later text produces a word or the input is exhausted.
    """
    open_row = 0
    for words in read_words(texts, folding=WHITESPACE_FOLDING):
        if len(words.row):
            finished_rows = np.arange(open_row, words.row[-1])
            open_row = words.row[-1]
            positions = np.searchsorted(words.row, finished_rows, "right")
            yield np.insert(words.keys(), positions, END_TOKEN), np.insert(
                words.row, positions, finished_rows
            )
    yield np.full(len(texts) - open_row, END_TOKEN, np.uint64), np.arange(
        open_row, len(texts)
    )
