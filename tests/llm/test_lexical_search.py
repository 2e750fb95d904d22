"""Test ranked search against brute-force scoring of every item-document pair."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from postvigil.llm import lexical_search, queries
from postvigil.llm.dual_tree import DualTreeSearch, SparseVectors
from postvigil.llm.lexical_search import Bm25, search
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql_query,
    documents,
    frame,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table, collect_sorted_tuples


def reference_search(docs, items, top_k=50):
    term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(reference_tokenize(text)))
    ]
    num_docs = len(term_counts)
    total_length = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    length_factors = [
        50 + 50 * counts.total() * num_docs // total_length for _, counts in term_counts
    ]
    terms_by_item, rows = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id].update(reference_tokenize(text))
    for item_id, item_terms in terms_by_item.items():
        scored = [
            (
                -sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * factor))
                    for t in item_terms
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), factor in zip(term_counts, length_factors)
            if doc_id is not None
        ]
        rows += [
            (item_id, rank, doc, -score)
            for rank, (score, doc) in enumerate(sorted(scored)[:top_k], 1)
            if score
        ]
    return Counter(rows)


def make_items_df(spark, rows):
    return frame(spark, rows, "item_id long, text string")


def to_sparse_vectors(matrix):
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


def search_matrices(items, docs, k, batch_size):
    searcher = DualTreeSearch(to_sparse_vectors(items), items.shape[1], k)
    ids = np.random.default_rng(0).permutation(len(docs)) - 5
    for start in range(0, len(docs), batch_size):
        searcher.search(
            ids[start : start + batch_size],
            to_sparse_vectors(docs[start : start + batch_size]),
        )
    expected = [
        (item, doc_id, -score)
        for item, scores in enumerate(items @ docs.T)
        for score, doc_id in sorted(zip(-scores, ids))[:k]
        if score
    ]
    assert sorted(zip(*searcher.best())) == sorted(expected)
    return searcher.scored / (len(items) * len(docs))


@pytest.mark.parametrize(
    "items, docs, k, lot",
    [(1, 1, 3, 1), (5, 70, 1, 9), (67, 3, 5, 3), (130, 600, 7, 257)],
)
def test_dual_tree_returns_exact_top_k_with_many_ties(items, docs, k, lot):
    rng = np.random.default_rng(items)
    weights = rng.integers(0, 3, (items, 12)) * (rng.random((items, 12)) < 0.3)
    weights[np.arange(items), rng.integers(0, 12, items)] = 1
    search_matrices(
        weights, rng.integers(0, 3, (docs, 12)) * (rng.random((docs, 12)) < 0.3), k, lot
    )


def test_dual_tree_prunes_most_pairs_when_texts_cluster_by_topic():
    rng = np.random.default_rng(3)

    def generate_topic_vectors(count, density):
        topic_mask = rng.integers(0, 8, count)[:, None] == np.arange(400) // 50
        return rng.integers(1, 1000, (count, 400)) * (
            topic_mask & (rng.random((count, 400)) < density)
        )

    assert (
        search_matrices(
            generate_topic_vectors(100, 0.25),
            generate_topic_vectors(8000, 0.2),
            5,
            2000,
        )
        < 0.15
    )


def test_sample_corpus_ranking_matches_reference(spark, samples):
    docs, items = (
        [(row[key], row["text"]) for row in read_table(samples / "sf0.01", name)]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert Counter(
        collect_sorted_tuples(queries.benchmark_search(spark, samples / "sf0.01"))
    ) == reference_search(docs, items)


@pytest.mark.parametrize("block_size", [1 << 18, 70])
def test_handles_edge_cases_and_ties_across_block_sizes(spark, monkeypatch, block_size):
    monkeypatch.setattr(lexical_search, "BLOCK_SIZE", block_size)
    rows = [
        *((i, generate_text(i % 30)) for i in range(200)),
        *make_edge_case_rows(),
        (-7, "ab two " * 200_000),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text("twice", 9))] * 2,
        (50, "ab"),
        (None, generate_text("no id")),
        (51, "unseen"),
    ]
    conflicting_columns = ("score", "rank", "terms", "length", "term")
    docs_df = with_conflicting_columns(
        documents(spark, rows), *conflicting_columns, "item_id"
    )
    result_df = search(
        docs_df,
        with_conflicting_columns(
            make_items_df(spark, items), *conflicting_columns, "doc_id"
        ),
        4,
    )
    assert Counter(collect_sorted_tuples(result_df)) == reference_search(rows, items, 4)


@pytest.mark.parametrize(
    "tables", [{}, {"documents": [(1, "a")]}, {"benchmark": [(1, "a")]}]
)
def test_empty_input_table_returns_no_rows(spark, tmp_path, tables):
    result_df = queries.benchmark_search(spark, write_corpus(tmp_path, **tables))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == []


def test_length_factors_do_not_overflow_on_large_corpus():
    assert Bm25().length_factors(np.array([10**8]), 10**11, 10**14).tolist() == [
        5_000_050
    ]


def test_query_matches_reference_sql(spark, samples):
    corpus_dir = samples / "sf0.01"
    assert_same_rows(
        queries.benchmark_search(spark, corpus_dir),
        run_sql_query(corpus_dir, "best_bm25_documents"),
    )
