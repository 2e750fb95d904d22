"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from postvigil.llm import parcels, simhash
from postvigil.llm.bk_trees import BkForest
from postvigil.llm.components import connected_components
from postvigil.llm.queries import near_duplicates
from postvigil.operators import sizing
from postvigil.sources.scratch import Scratch
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, len(words) > 0))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict, radius: int = 3) -> dict:
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += [
                    k
                    for k, value in fingerprints.items()
                    if (value ^ fingerprints[doc_id]).bit_count() <= radius
                ]
    return component_ids


def generate_similar_fingerprints(rng, size, varying_bits):
    base = rng.getrandbits(64)
    bits = rng.sample(range(64), varying_bits)
    return [
        base ^ sum(1 << bit for bit in bits if rng.random() < 0.3) for _ in range(size)
    ]


def test_matches_reference_on_sample_and_edge_case_rows(spark, samples, tmp_path):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table(samples / "sf0.001", "documents")
    ] + make_edge_case_rows()
    component_ids = reference_components(
        {doc_id: fingerprint(text) for doc_id, text in docs if doc_id is not None}
    )
    expected = [
        (doc_id, f"{fingerprint(text):016x}", component_ids.get(doc_id))
        for doc_id, text in docs
    ]
    actual = collect_sorted_tuples(
        near_duplicates(spark, write_corpus(tmp_path, documents=docs))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_bytes", [sizing.MAX_BROADCAST_BYTES, 0])
def test_components_match_reference_with_skewed_buckets(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(simhash, "TREE_NODES", 16)
    monkeypatch.setattr(simhash, "SHARD_NODES", 100)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    values = (
        generate_similar_fingerprints(rng, 300, 20)
        + [
            value
            for _ in range(60)
            for value in generate_similar_fingerprints(rng, 4, 9)
        ]
        + [7] * 200
    )
    rng.shuffle(values)
    fingerprints_df = frame(
        spark,
        enumerate(np.array(values, np.uint64).view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    expected = reference_components(dict(enumerate(values)))
    assert (
        dict(
            collect_sorted_tuples(
                simhash.link_fingerprints(fingerprints_df), "doc_id", "component_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_tree_finds_exactly_the_nodes_within_radius(radius):
    values = np.array(
        generate_similar_fingerprints(random.Random(2), 400, 16), np.uint64
    )
    buckets = np.arange(400) % 3
    forest = BkForest.build(buckets, values)
    edges = [edge for edge in zip(forest.parent, forest.distance) if edge[0] >= 0]
    assert len(set(edges)) == len(edges) == 400 - 3
    actual = [
        pair for batch in forest.search(buckets, values, radius) for pair in zip(*batch)
    ]
    is_match = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        buckets[:, None] == buckets
    )
    assert sorted(actual) == list(zip(*is_match.nonzero()))


@pytest.mark.parametrize("count, masks", [(10**3, 4), (10**8, 10), (10**10, 20)])
def test_bucket_masks_scale_with_corpus_size_without_losing_recall(count, masks):
    selected_masks = simhash.bucket_masks(count, 3)
    rng = random.Random(3)
    assert len(selected_masks) == masks
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in selected_masks)


def test_connected_components_handles_chain_and_star_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 300)
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(300, 500))]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            frame(
                spark,
                [(max(edge), min(edge)) for edge in edges],
                "node long, target long",
            ),
            scratch,
        )
        assert collect_sorted_tuples(components_df) == [
            (node, 0) for node in range(1, 200)
        ] + [(node, 300) for node in range(301, 501)]


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text("long", 3000)
    extra_columns = ["fingerprint", "component_id", "node"]
    docs = [
        (3, text),
        (1, text.upper()),
        (1, text.upper()),
        (2, text + " extra"),
        (4, generate_text("own")),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, docs), *extra_columns)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (4,), (5,)]
    assert_columns_preserved(deduplicated_df, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
