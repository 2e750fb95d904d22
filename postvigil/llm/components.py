"""Connected components for skewed graphs of ids, where one component may contain a large fraction of all nodes.

Nodes are hash-partitioned into buckets. In each iteration, a bucket merges all edges incident to its nodes and
rewrites them as shallow trees: a node points to the smallest connected node in its own bucket, which points to the
smallest overall. This bounds a node's in-degree by the size of its bucket plus the number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.llm.arrays import RowGroups, hash_bucket
from postvigil.llm.parcels import required_buckets
from postvigil.sources.scratch import Scratch

_COLUMNS = "node long, target long, node_bucket long, target_bucket long, component long, changed boolean"


def update_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Update ``labels``, the smallest node in each node's component, with new edges between ``src`` and ``dst``."""
    while (is_unmerged := (src := labels[src]) != (dst := labels[dst])).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That smallest node itself gets no row.

    ``edges_df`` has two integer columns, ``node`` and a smaller ``target``. The result reads a ``scratch`` table.
    """
    stored_df, metrics = scratch.store_and_measure(
        edges_df.distinct(), links=F.count("*")
    )
    num_buckets = required_buckets(4 * metrics["links"])

    def assign_buckets(node: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        endpoints = {"node": node, "target": target}
        return endpoints | {
            f"{name}_bucket": hash_bucket(num_buckets, ids)
            for name, ids in endpoints.items()
        }

    def compress_paths(key: tuple, table: pa.Table) -> pa.Table:
        ids, inverse = np.unique(
            np.r_[table["node"].to_numpy(), table["target"].to_numpy()],
            return_inverse=True,
        )
        (nodes, targets), all_nodes = inverse.reshape(2, -1), np.arange(len(ids))
        roots = update_component_labels(all_nodes.copy(), nodes, targets)
        node_buckets = hash_bucket(num_buckets, ids)
        local_groups = RowGroups(roots, node_buckets)
        local_roots = local_groups.spread(local_groups.firsts)
        parents = np.where(local_roots == all_nodes, roots, local_roots)
        changed = (parents[nodes] != targets).any()
        non_roots = np.flatnonzero(parents != all_nodes)
        return pa.table(
            {
                **assign_buckets(ids[non_roots], ids[parents[non_roots]]),
                "component": pa.array(
                    ids[roots[non_roots]],
                    mask=node_buckets[non_roots] != key[0].as_py(),
                ),
                "changed": np.full(len(non_roots), changed),
            }
        )

    current_df = stored_df.mapInArrow(
        lambda batches: (
            pa.record_batch(assign_buckets(*(ids.to_numpy() for ids in batch.columns)))
            for batch in batches
        ),
        "node long, target long, node_bucket long, target_bucket long",
    )
    while True:
        bucket = F.explode(
            F.array_distinct(F.array("node_bucket", "target_bucket"))
        ).alias("bucket")
        next_df = (
            current_df.select("node", "target", bucket)
            .groupBy("bucket")
            .applyInArrow(compress_paths, _COLUMNS)
        )
        current_df, metrics = scratch.store_and_measure(
            next_df, changed=F.count_if("changed")
        )
        scratch.release(stored_df)
        stored_df = current_df
        if not metrics["changed"]:
            return current_df.select("node", "component").dropna()
