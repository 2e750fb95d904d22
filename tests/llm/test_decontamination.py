"""Test block-max WAND against brute-force scoring, and detection of injected benchmark leaks."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from postvigil.llm import decontamination, wand
from postvigil.llm.decontamination import find_leaks, split_questions
from postvigil.llm.queries import benchmark_leaks
from postvigil.llm.wand import Bm25Index
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, rows, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_search_returns_exactly_the_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(300)]
    queries = [rng.zipf(1.3, rng.integers(1, 90)) % 500 for _ in range(100)] + entries[
        :20
    ]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([*map(len, entries)])
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(1 + (300.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * count
            * 2.2
            / (count + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            for term, count in Counter(entry).items()
        }
        for query, terms in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(terms)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query, entry_id] = score

    index = Bm25Index(
        np.repeat(range(300), [*map(len, entries)]), np.concatenate(entries)
    )
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = np.repeat(range(120), [*map(len, queries)])
    query, entry, score = index.search(
        query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    assert len(score) == len(expected) and dict(
        zip(zip(query, entry), score)
    ) == pytest.approx(expected)


def test_skip_table_gives_same_results_with_fewer_binary_searches(monkeypatch):
    rng = np.random.default_rng(2)
    binary_search = np.searchsorted
    lookup_counts = []
    index = Bm25Index(np.repeat(range(300), 15), rng.zipf(1.3, 4500) % 400)
    term_ids = index.term_numbers(rng.zipf(1.3, 8000) % 400)
    query_ids = np.repeat(range(100), 80)
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: lookup_counts.append(len(keys))
        or binary_search(array, keys),
    )

    def run_search():
        lookup_counts.clear()
        return np.array(
            index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], 0.3)
        ).T.tolist(), sum(lookup_counts)

    skip_table_hits, skip_table_lookups = run_search()
    monkeypatch.setattr(wand, "SKIP_TABLE_CELLS", 0)
    baseline_hits, baseline_lookups = run_search()
    assert (
        skip_table_hits == baseline_hits != []
        and skip_table_lookups < baseline_lookups / 5
    )


def test_finds_leaks_in_sample_corpus(spark, samples):
    items, docs = (
        read_table(samples / "sf0.01", name) for name in ("benchmark", "documents")
    )
    expected = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"].upper() in d["text"].upper()
    }
    actual = rows(benchmark_leaks(spark, samples / "sf0.01"))
    assert (
        {(row["doc_id"], leak["item_id"]) for row in actual for leak in row["leaks"]}
        == expected
        != set()
    )
    assert len(actual) == len(docs) and all(
        row["contaminated"] == bool(row["leaks"]) for row in actual
    )


@pytest.mark.parametrize("index_words", [decontamination.INDEX_WORDS, 300])
def test_finds_injected_leaks_and_handles_edge_cases(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    question = generate_text("question", 40)
    answer = generate_text("answer", 10)
    essay = generate_text("essay", 400)
    items = [(1, question, answer)] * 2 + [
        (2, essay, None),
        (3, None, None),
        (4, "ab", "ab"),
        (None, "", ""),
    ]
    items += [
        (item_id, generate_text(item_id, 20), generate_text(-item_id, 5))
        for item_id in range(10, 20)
    ]
    edited = [
        "changed" if position % 9 == 4 else word
        for position, word in enumerate(f"{question} {answer}".split())
    ]
    docs = [
        (
            offset,
            f"{generate_text('before', offset)} {question}? {answer}. {generate_text('after', 99)}",
        )
        for offset in range(0, 200, 7)
    ]
    docs += [
        (201, f"Q: {question.upper()}"),
        (202, ",\n".join(edited)),
        (203, f"{generate_text('long', 400_000)} {essay}"),
    ]
    clean_docs = [
        (301, " ".join(sorted(f"{question} {answer}".split()))),
        (302, essay[:200]),
        *make_edge_case_rows(),
    ]

    conflicting_columns = ["id", "text_key", "leak", "docs"]
    result_df = find_leaks(
        with_conflicting_columns(
            documents(spark, docs + clean_docs), *conflicting_columns, "leaks"
        ),
        frame(spark, items, ITEM_SCHEMA),
    )
    leaks_by_doc = {
        row["doc_id"]: row["leaks"] for row in rows(result_df) if row["leaks"]
    }
    assert {
        doc_id: [leak["item_id"] for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    } == {doc_id: [2 if doc_id == 203 else 1] for doc_id, _ in docs} | {
        doc_id: [4] for doc_id, text in make_edge_case_rows() if "ab ab" in (text or "")
    }
    assert (
        dict(docs)[63][leaks_by_doc[63][0]["start"] : leaks_by_doc[63][0]["end"]]
        == f"{question}? {answer}"
    )
    assert [
        (leaks_by_doc[i][0]["question_overlap"], leaks_by_doc[i][0]["answer_overlap"])
        for i in (0, 201, 203)
    ] == [(1, 1), (1, 0), (1, None)]
    assert result_df.count() == len(docs + clean_docs)
    assert_columns_preserved(result_df, *conflicting_columns)


def extract_trigrams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return len(words), list(zip(words, words[1:], words[2:]))


def reference_leaks(docs, items):
    """Return leaked ``(doc_id, item_id)`` pairs by checking every item against every document."""
    trigrams_by_doc = {doc_id: set(extract_trigrams(text)[1]) for doc_id, text in docs}
    leaks = set()
    for item_id, question, answer in items:
        question_len, (item_len, trigrams) = extract_trigrams(question)[
            0
        ], extract_trigrams(f"{question} {answer or ''}")
        for doc_id in (
            doc_id
            for doc_id, doc_trigrams in trigrams_by_doc.items()
            if not doc_trigrams.isdisjoint(trigrams)
        ):
            covered = {
                start + k
                for start, trigram in enumerate(trigrams)
                if trigram in trigrams_by_doc[doc_id]
                for k in range(3)
            }
            overlaps = [
                (len(covered & set(part)), len(part))
                for part in (range(question_len), range(question_len, item_len))
                if part
            ]
            is_combined_match = len(covered) >= min(8, item_len) and all(
                matched >= 0.5 * total for matched, total in overlaps
            )
            if is_combined_match or any(
                matched >= min(8, item_len) and matched / total >= 0.8
                for matched, total in overlaps
            ):
                leaks.add((doc_id, item_id))
    return leaks


def test_partial_and_edited_leaks_agree_with_brute_force(spark, samples, monkeypatch):
    benchmark = [
        (row["item_id"], row["text"])
        for row in read_table(samples / "sf0.1", "benchmark")
    ]
    items_df = split_questions(
        frame(spark, benchmark, "item_id long, text string")
    ).drop("text")
    items = collect_sorted_tuples(items_df)
    rng = random.Random(0)
    verbatim = [part for _, *parts in items for part in parts if part]
    edited = [
        " ".join("x" if rng.random() < 0.2 else word for word in text.split())
        for _, text in benchmark
    ]
    docs = [
        (i, f"{generate_text(i, i % 90)} {text} {generate_text(-i, 70)}")
        for i, text in enumerate(verbatim + edited)
    ]

    def collect_leaks():
        return collect_sorted_tuples(
            find_leaks(documents(spark, docs), items_df).selectExpr(
                "doc_id", "inline(leaks)"
            )
        )

    leaks = collect_leaks()
    expected = reference_leaks(docs, items)
    actual = {(doc_id, item_id) for doc_id, _, item_id, *_ in leaks}
    expected_edited = {
        (doc_id, item_id) for doc_id, item_id in expected if doc_id >= len(verbatim)
    }
    assert (
        expected - expected_edited <= actual <= expected
        and len(expected - expected_edited) > 250
    )
    assert len(actual & expected_edited) >= 0.95 * len(expected_edited) > 100

    monkeypatch.setattr(
        decontamination,
        "INDEX_WORDS",
        sum(extract_trigrams(text)[0] for _, text in benchmark) // 4,
    )
    assert collect_leaks() == leaks


def test_split_questions_uses_last_sentence_as_answer(spark):
    items_df = documents(spark, enumerate(["One. Two? Three.", "Only this.", None]))
    assert collect_sorted_tuples(
        split_questions(items_df), "doc_id", "question", "answer"
    ) == [
        (0, "One. Two?", "Three."),
        (1, "Only this.", None),
        (2, None, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), frame(spark, [(1, "a b c", "d")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert collect_sorted_tuples(
        find_leaks(documents(spark, [(1, "a b c d")]), frame(spark, [], ITEM_SCHEMA)),
        "leaks",
    ) == [([],)]
