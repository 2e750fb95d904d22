"""Top-k maximum inner product search for many query items, using dual-tree search (Ram and Gray, 2012).

Items and documents are non-negative integer vectors. Each side is indexed in a tree whose nodes store the
coordinate-wise maximum of their subtree. The inner product of two nodes is then an upper bound on all scores between
their leaves. If it is below the lowest k-th best score of the node's items, none of those pairs can enter a top-k
list, and all are pruned at once. The inner product of two leaves is their exact score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from postvigil.llm.arrays import run_start_mask, sizes_to_offsets, batch_slices

# Number of children per node.
FANOUT = 4

_SPLITTING_COORDINATES = 52
_PRODUCTS_AT_ONCE = 1 << 17


class SparseVectors(NamedTuple):
    """``count`` vectors in COO format, without duplicates: ``owner[i]`` has ``value[i]`` at ``coordinate[i]``."""

    count: int
    owner: np.ndarray
    coordinate: np.ndarray
    value: np.ndarray

    def leaves(self) -> np.ndarray:
        """Return each vector's leaf index, sorting by presence of the coordinates that split them most evenly."""
        frequencies = np.bincount(self.coordinate)
        split_coords = np.argsort(np.abs(2 * frequencies - self.count), kind="stable")[
            :_SPLITTING_COORDINATES
        ]
        bits = np.zeros(len(frequencies))
        bits[split_coords] = 0.5 ** np.arange(len(split_coords))
        return np.argsort(
            np.argsort(
                np.bincount(self.owner, bits[self.coordinate], self.count),
                kind="stable",
            )
        )


class ItemLevel:
    """Coordinate-wise maxima for one level of the item tree, stored sparsely because items are short."""

    def __init__(self, items: SparseVectors, item_to_node: np.ndarray):
        node = item_to_node[items.owner]
        order = np.lexsort((-items.value, items.coordinate, node))
        max_idx = order[run_start_mask(node[order], items.coordinate[order])]
        self.coordinate = items.coordinate[max_idx]
        self.value = items.value[max_idx].astype(np.int64)
        self.sizes = np.bincount(node[max_idx])
        self.starts = sizes_to_offsets(self.sizes)[:-1]

    def products(
        self, nodes: np.ndarray, maxima: np.ndarray, doc_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of each of ``nodes`` with the ``maxima`` of its paired document node."""
        sizes = self.sizes[nodes]
        offsets = sizes_to_offsets(sizes)
        entries = np.repeat(self.starts[nodes] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        doc_values = maxima.take(
            self.coordinate[entries] * maxima.shape[1] + np.repeat(doc_nodes, sizes)
        )
        return np.add.reduceat(self.value[entries] * doc_values, offsets[:-1])


class DocumentTree:
    """Document maxima indexed as ``levels[level][coordinate, node]``, leaves first, with the leaves' ``ids``."""

    def __init__(self, ids: np.ndarray, docs: SparseVectors, dimensions: int):
        leaves = docs.leaves()
        self.ids = ids[np.argsort(leaves)]
        self.levels = [np.zeros((dimensions, docs.count), np.int32)]
        self.levels[0][docs.coordinate, leaves[docs.owner]] = docs.value
        while (child_level := self.levels[-1]).shape[1] > 1:
            maxima = child_level[:, ::FANOUT].copy()
            for child in range(1, FANOUT):
                children = child_level[:, child::FANOUT]
                parents = maxima[:, : children.shape[1]]
                np.maximum(parents, children, out=parents)
            self.levels.append(maxima)


class DualTreeSearch:
    """Tracks each item's top ``k`` documents across successive document batches. Items must be non-empty.

    Only positive scores count, and ties go to the lower id. ``scored`` counts the leaf pairs that could not be
    pruned.
    """

    def __init__(self, items: SparseVectors, dimensions: int, k: int):
        leaves = items.leaves()
        self._items = np.argsort(leaves)
        self._dimensions = dimensions
        self._levels = [ItemLevel(items, leaves)]
        while len(self._levels[-1].sizes) > 1:
            self._levels.append(ItemLevel(items, leaves // FANOUT ** len(self._levels)))
        self._scores, self._ids = np.zeros((2, items.count, k), np.int64)
        self._floors = self._weakest_scores()
        self.scored = 0

    def search(self, ids: np.ndarray, docs: SparseVectors) -> None:
        """Search a batch of documents and update the top-k lists. Document values must fit in 32 bits."""
        tree = DocumentTree(ids, docs, self._dimensions)
        root = np.zeros(1, np.int64)
        self._visit(tree, len(self._levels) - 1, len(tree.levels) - 1, root, root)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, document id and score of every top-k entry."""
        leaf, rank = np.nonzero(self._scores)
        return self._items[leaf], self._ids[leaf, rank], self._scores[leaf, rank]

    def _visit(
        self,
        tree: DocumentTree,
        level: int,
        doc_level: int,
        nodes: np.ndarray,
        doc_nodes: np.ndarray,
    ) -> None:
        """Traverse node pairs depth-first in batches, so each batch raises the pruning thresholds for the next."""
        for batch in batch_slices(self._levels[level].sizes[nodes], _PRODUCTS_AT_ONCE):
            bounds = self._levels[level].products(
                nodes[batch], tree.levels[doc_level], doc_nodes[batch]
            )
            is_candidate = bounds >= self._floors[level][nodes[batch]]
            item_idx = nodes[batch][is_candidate]
            doc_idx = doc_nodes[batch][is_candidate]
            if level == doc_level == 0:
                self.scored += len(bounds)
                self._offer(item_idx, tree.ids[doc_idx], bounds[is_candidate])
            # Splitting item nodes is cheap and tightens the bounds most, so descend the item tree first.
            elif level > 0 and level + 2 >= doc_level:
                item_idx, doc_idx = _expand_children(
                    item_idx, doc_idx, len(self._levels[level - 1].sizes)
                )
                item_order = np.argsort(item_idx, kind="stable")
                self._visit(
                    tree,
                    level - 1,
                    doc_level,
                    item_idx[item_order],
                    doc_idx[item_order],
                )
            else:
                doc_idx, item_idx = _expand_children(
                    doc_idx, item_idx, tree.levels[doc_level - 1].shape[1]
                )
                self._visit(tree, level, doc_level - 1, item_idx, doc_idx)

    def _offer(self, leaves: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(leaves)
        k = self._scores.shape[1]
        leaves = np.r_[np.repeat(affected, k), leaves]
        ids = np.r_[self._ids[affected].ravel(), ids]
        scores = np.r_[self._scores[affected].ravel(), scores]
        order = np.lexsort((ids, -scores, leaves))
        top_k_idx = order[
            np.searchsorted(leaves[order], affected)[:, None] + np.arange(k)
        ]
        self._ids[affected], self._scores[affected] = ids[top_k_idx], scores[top_k_idx]
        self._floors = self._weakest_scores()

    def _weakest_scores(self) -> list[np.ndarray]:
        """Return, per level and node, the minimum score that could enter the top k of an item in its subtree."""
        thresholds = [np.maximum(self._scores[:, -1], 1)]
        while len(thresholds[-1]) > 1:
            thresholds.append(
                np.minimum.reduceat(
                    thresholds[-1], np.arange(0, len(thresholds[-1]), FANOUT)
                )
            )
        return thresholds


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of ``nodes`` in a level of ``level_size`` nodes, each with its parent's paired node."""
    children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return (
        children[children < level_size],
        np.repeat(paired_nodes, FANOUT)[children < level_size],
    )
