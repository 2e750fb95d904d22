"""A BM25 inverted index that uses block-max WAND to find all documents that meet a score threshold."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from postvigil.llm.arrays import run_start_mask, sizes_to_offsets, segment_indices

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

POSTINGS_PER_BLOCK = 8

# Cursors skip using a lookup table for up to this many (term, document) pairs, and binary search beyond that.
SKIP_TABLE_CELLS = 1 << 23

# Upper bounds are floating-point sums, so allow for rounding error to avoid pruning valid matches.
_SCORE_TOLERANCE = 1e-6


class CollectionStats(NamedTuple):
    """A collection's document count (``entries``), mean document length and document frequencies (``holders``)."""

    entries: int
    mean_length: float
    holders: pd.Series


class Bm25Index:
    """An inverted index over tokenized documents, where ``terms[i]`` is a token of document ``doc_ids[i]``.

    A query is a set of terms. Its BM25 score for a document is normalised by the document's score against its own
    terms, so a single threshold from 0 to 1 works for any document length. The result is multiplied by the
    document's value in ``boosts``. Given global ``collection_stats``, a shard scores the same as the full index.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        collection_stats: CollectionStats | None = None,
        boosts: np.ndarray | None = None,
    ):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        doc_lengths = np.bincount(doc_ids)
        self._end = len(doc_lengths)
        # Short documents have the largest impacts. Sort them first so a list's upper bound drops as its cursor advances.
        self._entry_ids = np.argsort(doc_lengths, kind="stable")
        keys, term_freqs = np.unique(
            self._key(term_ids, np.argsort(self._entry_ids)[doc_ids]),
            return_counts=True,
        )
        term, doc = np.divmod(keys, self._end + 1)
        list_sizes = np.bincount(term)
        num_docs, mean_length, doc_freq_by_term = collection_stats or (
            len(doc_lengths),
            doc_lengths.mean(),
            pd.Series(list_sizes, self.terms),
        )
        doc_freqs = doc_freq_by_term.loc[self.terms].to_numpy()
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = doc_lengths[self._entry_ids[doc]] / mean_length
        weight = (
            idf[term]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_length))
        )
        impact = (
            weight
            / np.bincount(doc, weight)[doc]
            * (1 if boosts is None else boosts[self._entry_ids[doc]])
        )

        # Each posting list ends with a sentinel posting for document `_end`, in its own block.
        list_ends = sizes_to_offsets(list_sizes)[1:]
        block_starts = np.flatnonzero(
            np.insert(
                segment_indices(list_sizes)[1] % POSTINGS_PER_BLOCK == 0,
                list_ends,
                True,
            )
        )
        self._keys = np.insert(
            keys, list_ends, self._key(np.arange(len(list_sizes)), self._end)
        )
        self._impact = np.insert(impact, list_ends, 0)
        self._term, self._entry = np.divmod(self._keys, self._end + 1)
        self._list_starts = sizes_to_offsets(list_sizes + 1)
        self._list_max = (
            pd.Series(self._impact[::-1])
            .groupby(self._term[::-1])
            .cummax()
            .to_numpy()[::-1]
            .copy()
        )
        # Store block metadata per posting, so a single skip finds both.
        block_sizes = np.diff(block_starts, append=len(self._keys))
        self._block_max = np.repeat(
            np.maximum.reduceat(self._impact, block_starts), block_sizes
        )
        self._block_last = np.repeat(
            np.maximum.reduceat(self._entry, block_starts), block_sizes
        )
        # A cursor packs a query ID with a posting's rank in document order, so cursors sort by query, then document.
        self._by_rank = np.argsort(self._entry, kind="stable")
        self._rank = np.argsort(self._by_rank)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 if it is not in the index."""
        return pd.Index(self.terms).get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, document IDs and scores of all matches that score at least ``threshold``.

        ``term_ids[i]`` is a term of query ``query_ids[i]``. Each iteration is vectorised across all queries. A
        query's pivot is the first document at which the summed upper bounds of its posting lists meet the threshold.
        The pivot is scored only if its summed block maxima do too; otherwise the cursors skip to the end of the
        nearest block.
        """
        cursors = np.sort(query_ids << 32 | self._rank[self._list_starts[term_ids]])
        cursors = cursors[run_start_mask(cursors)]
        min_score = threshold - _SCORE_TOLERANCE
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        while len(cursors):
            query = cursors >> 32
            posting = self._by_rank[cursors & 0xFFFFFFFF]
            doc = self._entry[posting]
            pivot_doc = self._pivots(query, posting, min_score)
            active = np.flatnonzero(doc <= pivot_doc)
            starts = np.flatnonzero(run_start_mask(query[active]))
            counts = np.diff(starts, append=len(active))
            first_cursors = active[starts]

            base_keys = self._key(self._term[posting[active]], 0)
            target_keys = base_keys + pivot_doc[active]
            found_postings = self._skip_to(target_keys)
            is_candidate = (
                np.add.reduceat(self._block_max[found_postings], starts) >= min_score
            )
            score_mask = np.repeat(is_candidate, counts)
            scores = self._scores(
                target_keys[score_mask],
                found_postings[score_mask],
                counts[is_candidate],
            )
            hits = first_cursors[is_candidate][scores >= min_score]
            matches.append(
                (
                    query[hits],
                    self._entry_ids[pivot_doc[hits]],
                    scores[scores >= min_score],
                )
            )

            # Never skip past the next cursor: its list may contribute to any document from its current one onwards.
            has_next = (
                np.append(query, -1)[first_cursors + counts] == query[first_cursors]
            )
            next_cursor_doc = np.where(
                has_next, doc.take(first_cursors + counts, mode="clip"), self._end
            )
            block_skip_doc = np.minimum(
                np.minimum.reduceat(self._block_last[found_postings], starts) + 1,
                next_cursor_doc,
            )
            target_docs = np.where(
                is_candidate, pivot_doc[first_cursors] + 1, block_skip_doc
            )
            next_postings = self._skip_to(base_keys + np.repeat(target_docs, counts))
            cursors[active], doc[active] = (
                query[active] << 32 | self._rank[next_postings],
                self._entry[next_postings],
            )
            cursors = np.sort(cursors[(pivot_doc >= 0) & (doc < self._end)])
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _pivots(
        self, query: np.ndarray, posting: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the pivot document of each sorted cursor's query, or -1 if it can no longer reach ``min_score``."""
        starts = np.flatnonzero(run_start_mask(query))
        sizes = np.diff(starts, append=len(query))
        cumulative_bounds = np.r_[0, self._list_max[posting].cumsum()]
        pivots = np.maximum(
            np.searchsorted(cumulative_bounds, cumulative_bounds[starts] + min_score)
            - 1,
            starts,
        )
        return np.repeat(
            np.where(
                pivots < starts + sizes,
                self._entry[posting.take(pivots, mode="clip")],
                -1,
            ),
            sizes,
        )

    def _scores(
        self, target_keys: np.ndarray, postings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Sum the impacts of the ``postings`` that match ``target_keys``, in consecutive groups sized by ``counts``."""
        return np.add.reduceat(
            self._impact[postings] * (self._keys[postings] == target_keys),
            sizes_to_offsets(counts)[:-1],
        )

    def _skip_to(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the first posting at or after each key."""
        if self._keys[-1] < SKIP_TABLE_CELLS:
            return self._skip_table[keys].astype(np.int64)
        return np.searchsorted(self._keys, keys)

    @cached_property
    def _skip_table(self) -> np.ndarray:
        postings = np.arange(len(self._keys), dtype=np.min_scalar_type(len(self._keys)))
        return np.repeat(postings, np.diff(self._keys, prepend=-1))

    def _key(self, term: np.ndarray, doc: np.ndarray | int) -> np.ndarray:
        return term * (self._end + 1) + doc
