"""BK-trees over 64-bit fingerprints, with each child keyed by its Hamming distance to its parent."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from postvigil.llm.arrays import RowGroups, segment_indices

# Exceeds any distance plus any radius, so that (parent, distance) packs into one sortable key.
_EDGE_STRIDE = 256
_VISITS_PER_BATCH = 1 << 16


@dataclass
class BkForest:
    """One BK-tree per ``bucket``, stored as parallel arrays over all nodes. Roots have ``parent`` -1."""

    bucket: np.ndarray
    fingerprint: np.ndarray
    parent: np.ndarray
    distance: np.ndarray

    @classmethod
    def build(cls, bucket: np.ndarray, fingerprint: np.ndarray) -> BkForest:
        """Insert all fingerprints level by level. The first one for each (parent, distance) edge becomes the child."""
        parent = np.full(len(bucket), -1)
        distance = np.zeros(len(bucket), np.int8)
        bucket_groups = RowGroups(bucket)
        current_node = bucket_groups.spread(bucket_groups.firsts)
        pending = np.flatnonzero(current_node != np.arange(len(bucket)))
        while len(pending):
            parent[pending] = current_node[pending]
            distance[pending] = np.bitwise_count(
                fingerprint[pending] ^ fingerprint[current_node[pending]]
            )
            edge_groups = RowGroups(parent[pending], distance[pending])
            current_node[pending] = edge_groups.spread(pending[edge_groups.firsts])
            pending = pending[current_node[pending] != pending]
        return cls(bucket, fingerprint, parent, distance)

    def search(
        self, bucket: np.ndarray, fingerprint: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (probe, node) indices for all nodes within ``radius`` of a probe in its bucket's tree.

        By the triangle inequality, only edges within ``radius`` of a probe's distance to a node can lead to a match.
        """
        edge_keys = self.parent.astype(np.int64) * _EDGE_STRIDE + self.distance
        children = np.argsort(edge_keys)
        edge_keys = edge_keys[children]
        roots = np.flatnonzero(self.parent < 0)
        tree_idx = pd.Index(self.bucket[roots]).get_indexer(bucket)
        stack = [(np.flatnonzero(tree_idx >= 0), roots[tree_idx[tree_idx >= 0]])]
        while stack:
            probes, nodes = stack.pop()
            if len(probes) > _VISITS_PER_BATCH:
                stack.append((probes[_VISITS_PER_BATCH:], nodes[_VISITS_PER_BATCH:]))
                probes = probes[:_VISITS_PER_BATCH]
                nodes = nodes[:_VISITS_PER_BATCH]
            distance = np.bitwise_count(fingerprint[probes] ^ self.fingerprint[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]
            probe_keys = nodes * _EDGE_STRIDE + distance
            starts = np.searchsorted(edge_keys, probe_keys - radius)
            visit_idx, offsets = segment_indices(
                np.searchsorted(edge_keys, probe_keys + radius, "right") - starts
            )
            if len(visit_idx):
                stack.append((probes[visit_idx], children[starts[visit_idx] + offsets]))
