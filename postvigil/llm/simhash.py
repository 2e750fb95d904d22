"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Each fingerprint is split into blocks. Two fingerprints within Hamming distance ``radius`` differ in at most ``radius``
blocks, so they share a bucket for some combination of blocks. Each bucket gets its own tree. A skewed bucket, such as
one caused by a large near-duplicate cluster, is sharded into trees of bounded size, which are broadcast to the
bucket's other fingerprints. No match is lost, and each task emits only enough edges to connect the matches it found.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.llm.arrays import RowGroups
from postvigil.llm.bk_trees import BkForest
from postvigil.llm.components import connected_components, update_component_labels
from postvigil.llm.parcels import RecordLayout
from postvigil.operators.groups import lookup_join, salted_lookup_join
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.scratch import Scratch

SHINGLE_WORDS, RADIUS, HASH_SEED = 3, 3, 42

# Approximate maximum number of fingerprints per tree, and across all trees in one task.
TREE_NODES, SHARD_NODES = 1024, 50_000

# Maximum number of buckets per fingerprint.
MAX_BUCKETS = 64

_TREE_LAYOUT = RecordLayout(
    bucket="u8", fingerprint="u8", parent="i4", distance="i1", node="i8"
)
_TREE_COLUMNS = "shard long, part long, trees binary"
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half of the XXH64 hashes of the word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def hash_text(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(data.as_py()) for data in texts], pa.int64())

    return F.arrow_udf(hash_batch, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see :func:`link_fingerprints`."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return link_fingerprints(docs.select("doc_id", fingerprint), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep documents with their group's minimum ``doc_id`` or a null id. Repeated rows are deduplicated."""
    is_retained = F.bool_and(
        (F.col("doc_id") == F.col("component_id")) | F.isnull("doc_id")
    ).alias("stays")
    with Scratch(docs.sparkSession) as scratch:
        groups = near_duplicate_groups(docs, shingle_words, radius)
        ids = groups.groupBy("doc_id").agg(is_retained, F.count("*").alias("rows"))
        dup_ids, totals = scratch.store_and_measure(
            ids.filter("NOT stays OR rows > 1"), repeated=F.count_if("stays")
        )
        scratch.keep(dup_ids)

    def join_on_id(ids_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(ids_df.select("doc_id"))
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]), how)

    # Only retained ids with multiple rows need to be deduplicated by text.
    unique_df = join_on_id(dup_ids, "left_anti")
    repeated_df = join_on_id(dup_ids.filter("stays"), "left_semi")
    return (
        unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))
        if totals["repeated"]
        else unique_df
    )


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` reachable through edges of Hamming distance at most ``radius``.

    Duplicate rows are preserved. A row with a null ``doc_id`` adds no edges; it gets the component of rows with an
    identical fingerprint, or null. Each id should map to one text, or it may merge the components of its texts.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    with Scratch(fingerprints.sparkSession) as scratch:
        input_df = scratch.store(fingerprints.select("doc_id", "fingerprint"))
        distinct_df = (
            input_df.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").cast("long").alias("node"))
        )
        nodes, totals = scratch.store_and_measure(distinct_df, nodes=F.count("*"))
        components = connected_components(
            _find_links(nodes, totals["nodes"], radius, scratch), scratch
        )
        component_id = F.coalesce("component", "node").alias("component_id")
        labels = nodes.join(components.hint("merge"), "node", "left").select(
            "fingerprint", component_id
        )
        labelled_df = salted_lookup_join(input_df, labels, ["fingerprint"], ["doc_id"])
        return scratch.keep(
            scratch.store(labelled_df.select("doc_id", "fingerprint", "component_id"))
        )


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that fingerprints within ``radius`` match under at least one. Masks widen with input size."""
    masks = []
    for num_blocks in range(radius + 1, 65):
        blocks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        candidates = [
            sum(subset)
            for subset in itertools.combinations(blocks, num_blocks - radius)
        ]
        if masks and (
            len(candidates) > MAX_BUCKETS
            or num_fingerprints <= 8 << masks[-1].bit_count()
        ):
            break
        masks = candidates
    return masks


def _find_links(
    nodes: DataFrame, count: int, radius: int, scratch: Scratch
) -> DataFrame:
    masks = np.array(bucket_masks(count, radius), np.uint64).view(np.int64).tolist()
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    entries = nodes.select("*", F.explode(buckets).alias("bucket"))
    part_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / TREE_NODES).alias("parts")
    )
    skewed_buckets, totals = scratch.store_and_measure(
        part_counts.filter(F.col("parts") > 1), buckets=F.count("*")
    )
    entries = lookup_join(entries, skewed_buckets, ["bucket"], ["fingerprint"])

    shard = F.pmod("bucket", F.lit(count * len(masks) // SHARD_NODES + 1))
    searches = _build_trees(
        entries.filter(F.col("parts").isNull()), shard, F.lit(0), min_nodes=2
    )
    searches = searches.select(F.col("trees").alias("probes"), "trees")
    if totals["buckets"]:
        part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
        trees = scratch.store(
            _build_trees(
                entries.filter(F.col("parts") > 1), F.col("bucket"), part, min_nodes=1
            )
        )
        target_parts = F.explode(F.sequence(F.lit(0), "part")).alias("part")
        probes = trees.select("shard", target_parts, F.col("trees").alias("probes"))
        joined_df = probes.repartition("shard", "part").join(
            broadcast_if_small(trees), ["shard", "part"]
        )
        searches = searches.union(joined_df.select("probes", "trees"))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_probes, packed_trees in zip(*batch.columns):
                yield _spanning_links(
                    packed_probes.as_py(), packed_trees.as_py(), radius
                )

    return searches.mapInArrow(search_batches, "node long, target long")


def _build_trees(
    entries: DataFrame, shard: Column, part: Column, min_nodes: int
) -> DataFrame:
    """Return one row per shard and part, with serialized BK-trees for its buckets of at least ``min_nodes`` nodes."""

    def build_forest(key: tuple, table: pa.Table) -> pa.Table:
        bucket, fingerprint, node = (
            table[name].to_numpy() for name in ("bucket", "fingerprint", "node")
        )
        groups = RowGroups(bucket)
        indices = np.flatnonzero(groups.spread(groups.sizes >= min_nodes))
        forest = BkForest.build(
            bucket[indices].view(np.uint64), fingerprint[indices].view(np.uint64)
        )
        return pa.table(
            {
                "shard": [key[0]],
                "part": [key[1]],
                "trees": [_TREE_LAYOUT.pack(**vars(forest), node=node[indices])],
            }
        )

    keyed_df = entries.select(
        shard.alias("shard"),
        part.cast("long").alias("part"),
        "bucket",
        "fingerprint",
        "node",
    )
    return keyed_df.groupBy("shard", "part").applyInArrow(build_forest, _TREE_COLUMNS)


def _spanning_links(
    packed_probes: bytes, packed_trees: bytes, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest, with at most one edge per node, that connects each probe to all its matches."""
    probes = _TREE_LAYOUT.unpack(packed_probes)
    trees = _TREE_LAYOUT.unpack(packed_trees)
    forest = BkForest(trees.bucket, trees.fingerprint, trees.parent, trees.distance)
    ids, inverse = np.unique(np.r_[probes.node, trees.node], return_inverse=True)
    labels = np.arange(len(ids))
    for probe, match in forest.search(probes.bucket, probes.fingerprint, radius):
        labels = update_component_labels(
            labels, inverse[probe], inverse[len(probes.node) + match]
        )
    non_roots = np.flatnonzero(labels != np.arange(len(ids)))
    return pa.record_batch({"node": ids[non_roots], "target": ids[labels[non_roots]]})
