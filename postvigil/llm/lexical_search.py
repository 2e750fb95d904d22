"""Ranked lexical search: retrieve the top-k documents by BM25 score for each query item.

A score is the inner product of an item's term weights and a document's saturated term frequencies. Both are integers,
so scores and ties are exact. Each task runs a dual-tree search over its own partition (see
:mod:`postvigil.llm.dual_tree`) and emits only its local top k, so neither text nor postings are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postvigil.llm.arrays import sizes_to_offsets
from postvigil.llm.byte_words import read_words, encode_vocabulary, split_words
from postvigil.llm.dual_tree import DualTreeSearch, SparseVectors
from postvigil.operators.groups import get_top_n_per_key
from postvigil.sources.scratch import Scratch

DEFAULT_TOP_K = 50

# Approximate number of terms plus top-k slots per block of items. Each block requires one scan of the text.
BLOCK_SIZE = 1 << 18

# Limits per document tree: the total number of leaf values, and the number of leaves.
_TREE_CELLS, _TREE_LEAVES = 1 << 23, 4096


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return IDF weights in thousandths, given document frequencies and the total number of ``documents``."""
        return np.floor(
            1000 * np.log((2 * documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def length_factors(
        self, lengths: np.ndarray, documents: int, all_terms: int
    ) -> np.ndarray:
        """Return length normalization factors, in hundredths, for documents of the given ``lengths``."""
        # The product would overflow int64 on a large corpus.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // all_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturate(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Apply term frequency saturation to ``counts``, returning fractions of the term weight in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_norms)


def search(
    docs: DataFrame, items: DataFrame, top_k: int = DEFAULT_TOP_K, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top_k`` documents for each item's ``text``.

    The result is exact. Each item's terms are deduplicated, only positive scores are returned, and ties are broken
    by ascending ``doc_id``. Corpus statistics cover all documents with at least one term. Other columns are ignored.

    Null text has no terms, and text of any length is read in bounded chunks. Items with the same id, including null,
    are merged. Duplicate documents are counted and ranked separately. A document with a null id contributes to the
    statistics, but is never returned. If either input is empty, so is the result.
    """
    if top_k < 1:
        raise ValueError(f"hits must be at least 1, not {top_k}")
    item_terms = items.select("item_id", F.explode(split_words("text")).alias("term"))
    with Scratch(docs.sparkSession) as scratch:
        queries, totals = scratch.store_and_measure(
            item_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")),
            size=F.sum(F.size("terms") + top_k),
        )
        n_blocks = (totals["size"] or 0) // BLOCK_SIZE + 1
        block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        block_results = [
            _search_block(docs, queries.filter(block_id == i), top_k, bm25)
            for i in range(n_blocks)
        ]
        return functools.reduce(DataFrame.union, map(scratch.keep, block_results))


def _search_block(
    docs: DataFrame, queries: DataFrame, top_k: int, bm25: Bm25
) -> DataFrame:
    schema = (
        StructType([queries.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        top_hits = get_top_n_per_key(
            candidates, ["item_id"], [F.desc("score"), "doc_id"], top_k
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    item_ids, term_lists = (
        column.combine_chunks() for column in queries.toArrow().columns
    )
    if not len(item_ids):
        return rank_candidates(docs.sparkSession.createDataFrame([], schema))
    encoded = term_lists.flatten().dictionary_encode()
    vocabulary = encode_vocabulary(encoded.dictionary.to_pylist())
    terms = encoded.indices.to_numpy().astype(np.int64)
    dimensions = len(vocabulary)
    with Scratch(docs.sparkSession) as scratch:
        term_counts, corpus_stats = scratch.store_and_measure(
            _count_terms(docs, vocabulary),
            documents=F.count("*"),
            all_terms=F.sum("length"),
        )
        idf = bm25.weights(
            _count_document_frequencies(term_counts, dimensions),
            corpus_stats["documents"],
        )
        items = SparseVectors(
            len(item_ids),
            term_lists.value_parent_indices().to_numpy(),
            terms,
            idf[terms],
        )
        max_leaves = min(_TREE_CELLS // dimensions + 1, _TREE_LEAVES)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = DualTreeSearch(items, dimensions, top_k)
            for batch in batches:
                for start in range(0, len(batch), max_leaves):
                    chunk = batch.slice(start, max_leaves)
                    searcher.search(
                        chunk["doc_id"].to_numpy(),
                        _saturated_tf_vectors(chunk, bm25, **corpus_stats),
                    )
            item_idx, doc_id, score = searcher.best()
            yield pa.record_batch(
                {"item_id": item_ids.take(item_idx), "doc_id": doc_id, "score": score}
            )

        candidates = term_counts.dropna(subset="doc_id").mapInArrow(
            search_partition, schema
        )
        return scratch.keep(scratch.store(rank_candidates(candidates)))


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths = np.zeros(len(batch), np.int64)
            partial_counts = []
            for words in read_words(batch["text"]):
                lengths += np.bincount(words.row, minlength=len(batch))
                term_ids = words.numbers_in(vocabulary)
                partial_counts.append(
                    np.unique(
                        (words.row << 32 | term_ids)[term_ids >= 0], return_counts=True
                    )
                )
            # Merge the partial counts, since a long text spans several chunks.
            keys, counts = map(np.concatenate, zip(*partial_counts))
            keys, inverse = np.unique(keys, return_inverse=True)
            offsets = sizes_to_offsets(
                np.bincount(keys >> 32, minlength=len(batch))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": lengths,
                    "terms": pa.ListArray.from_arrays(offsets, keys.astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(
                        offsets, np.bincount(inverse, counts).astype(np.int32)
                    ),
                }
            ).filter(lengths > 0)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        count_partition, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _count_document_frequencies(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the documents that contain each vocabulary term."""
    totals = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["count"].to_numpy()
    return doc_freqs


def _saturated_tf_vectors(
    batch: pa.RecordBatch, bm25: Bm25, documents: int, all_terms: int
) -> SparseVectors:
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
    )
    length_norms = bm25.length_factors(batch["length"].to_numpy(), documents, all_terms)
    values = bm25.saturate(
        batch["counts"].flatten().to_numpy().astype(np.int64), length_norms[doc_idx]
    )
    return SparseVectors(
        len(batch), doc_idx, batch["terms"].flatten().to_numpy(), values
    )
