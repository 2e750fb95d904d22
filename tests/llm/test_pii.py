"""The personal-data tagger. All names, numbers, addresses and secrets here are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postvigil.llm import pii, queries, skip_chain
from postvigil.llm.corpus import read_table as read_corpus_table
from postvigil.llm.pii_examples import inject_synthetic_pii
from postvigil.llm.pii_patterns import find_matches
from postvigil.llm.pii_tokens import Alphabet, Tokens
from postvigil.llm.skip_chain import Graph, SkipChainCrf
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, rows, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn = sum(
            digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        checks = {
            "email": True,
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }
        return checks[kind]

    spans = [
        (k, *m.span())
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, samples):
    return pii.fit_pii(read_corpus_table(spark, samples / "sf0.01", "documents"))


def tag_text(model, text):
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in pii.tag_texts([text], model, Alphabet())[0]
    ]


def make_small_crf(skips, strength):
    rng = np.random.default_rng(2)
    edges = [
        (np.arange(5), np.arange(1, 6)),
        tuple(np.array(endpoints, int) for endpoints in skips),
    ]
    weights = rng.normal(size=(9, 3))
    potentials = strength * rng.normal(size=(2, 3, 3))
    crf = SkipChainCrf(weights.astype(np.float32), potentials.astype(np.float32))
    return crf, Graph.of(rng.integers(0, 9, (2, 6)), edges), edges


def enumerate_labellings(crf, graph, edges):
    labellings = np.array(list(itertools.product(range(3), repeat=6)))
    scores = (
        crf.weights[graph.features]
        .sum(axis=0, dtype=float)[np.arange(6), labellings]
        .sum(axis=1)
    )
    for potential, (sources, targets) in zip(crf.potentials, edges):
        scores += potential[labellings[:, sources], labellings[:, targets]].sum(axis=1)
    return labellings, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize(
    "skips, strength, error", [(([], []), 1.5, 1e-5), (([0, 1], [4, 5]), 0.5, 0.01)]
)
def test_marginals_are_exact_on_chain_and_approximate_with_loops(
    monkeypatch, skips, strength, error
):
    monkeypatch.setattr(skip_chain, "_TOKENS_AT_ONCE", 4)
    crf, graph, edges = make_small_crf(skips, strength)
    labellings, probabilities = enumerate_labellings(crf, graph, edges)
    exact = np.einsum("n,ntl->tl", probabilities, np.eye(3)[labellings])
    assert np.abs(crf.marginals(graph, 1e-6) - exact).max() < error
    if skips[0]:
        assert (
            np.abs(
                crf.marginals(make_small_crf(([], []), strength)[1], 1e-6) - exact
            ).max()
            > 5 * error
        )


def test_gradient_equals_observed_minus_expected_counts():
    crf, graph, edges = make_small_crf(([], []), 1.0)
    labellings, probabilities = enumerate_labellings(crf, graph, edges)
    true_labels = np.array([0, 1, 1, 2, 0, 0])
    residuals = (labellings == true_labels).all(axis=1) - probabilities
    transition_diffs = np.zeros((3, 3))
    feature_diffs = np.zeros((9, 3))
    np.add.at(
        transition_diffs, (labellings[:, :-1], labellings[:, 1:]), residuals[:, None]
    )
    for features in graph.features:
        np.add.at(feature_diffs, (features, labellings), residuals[:, None])
    feature_ids, weight_grads, potential_grads = crf.gradient(graph, true_labels, 1e-6)
    assert np.allclose(
        weight_grads, feature_diffs[feature_ids], atol=1e-4
    ) and np.allclose(potential_grads[0], transition_diffs, atol=1e-4)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@@..+-_( 019é", "255", "256", "4111 1111", "11111111", "b.c", "1.2.3"]
        ),
        max_size=25,
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert sorted(
        (span for span, is_valid in find_matches(text) if is_valid),
        key=lambda s: s.start,
    ) == reference_spans(text)


def test_skip_edges_propagate_labels_to_distant_repeats_and_variants(model):
    suffix = f" {generate_text(1, 300)} then Quorvath left {generate_text(2, 300)} with Quorvaths dog"
    assert tag_text(model, f"we met Dr. Quorvath{suffix}") == [
        ("name", "Quorvath")
    ] * 2 + [("name", "Quorvaths")]
    assert tag_text(model, f"we met in Quorvath{suffix}") == []
    assert tag_text(
        model,
        f"paid by 4012 8888 8888 1881 and {generate_text(3)} the one with 1881 on it, not 2024 at all",
    ) == [
        ("card", "4012 8888 8888 1881"),
        ("card", "1881"),
    ]


def test_detects_pii_from_context_when_no_pattern_matches(model):
    text = 'so call 202-555-0143 or write to jo [at] host [dot] org with api_key = "9f8e7d6c5b4a39281706f5e4" today'
    assert tag_text(model, text) == [
        ("phone", "202-555-0143"),
        ("email", "jo [at] host [dot] org"),
        ("secret", "9f8e7d6c5b4a39281706f5e4"),
    ]


def test_batched_texts_are_tagged_independently(model):
    texts = [
        "ask Dr.",
        "Quorvath left",
        "we met Dr. Quorvath",
        "and then Quorvath left",
    ]
    assert pii.tag_texts(texts, model, Alphabet()) == [
        pii.tag_texts([text], model, Alphabet())[0] for text in texts
    ]


def test_held_out_f1_meets_threshold_and_drops_without_skip_edges(model, samples):
    rng = random.Random(99)
    examples = [
        inject_synthetic_pii(row["text"], [], rng)
        for row in read_table(samples / "sf0.1", "documents")[-150:]
    ]
    texts = [text for text, _ in examples]
    tokens = Tokens(texts, Alphabet())

    def to_token_mask(spans_per_text):
        mask = np.zeros(len(tokens.text), bool)
        for text_index, spans in enumerate(spans_per_text):
            for span in spans:
                mask[tokens.within(text_index, pii.Span(*span[:3]))] = True
        return mask

    def f1(crf):
        predicted = to_token_mask(pii.tag_texts(texts, crf, Alphabet()))
        expected = to_token_mask(spans for _, spans in examples)
        return 2 * (predicted & expected).sum() / (predicted.sum() + expected.sum())

    chain_only = SkipChainCrf(
        model.weights, model.potentials * np.float32([1, 0, 0])[:, None, None]
    )
    assert f1(model) > 0.93 and f1(model) > f1(chain_only) + 0.05


def test_learns_from_annotated_spans(spark):
    names = [generate_text(i, 1, "bb").title() + "ix" for i in range(300)]
    docs_df = documents(
        spark,
        [(i, f"patient {name} {generate_text(i, 20)}") for i, name in enumerate(names)],
    )
    annotations = [
        (i, [("name", 8, 8 + len(name)), None, ("shoe", 0, 3), ("name", 5, None)])
        for i, name in enumerate(names)
    ]
    labels_df = frame(
        spark,
        [*annotations, (0, None)],
        "doc_id long, spans array<struct<kind:string,start:int,end:int>>",
    )
    assert tag_text(pii.fit_pii(docs_df, labels_df), "patient Quorvath bale mimo") == [
        ("name", "Quorvath")
    ]


def test_query_returns_all_validated_spans_with_few_false_positives(spark, samples):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(samples / "sf0.01", "documents")
    }
    results = rows(queries.personal_data(spark, samples / "sf0.01"))
    false_positives = 0
    assert len(results) == len(texts)
    for row in results:
        spans = reference_spans(texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized
        ] == serialized
        false_positives += bool(row["spans"]) and not re.search(
            "[0-9]{2}", texts[row["doc_id"]]
        )
    assert false_positives <= len(texts) / 200


def test_redacts_pii_and_handles_edge_case_rows(spark, model):
    pii_text = (
        "😀 mail a.b@host.example or 10.0.0.1@host.example, says Dr. Quorvath today"
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, pii_text), (1, pii_text)]),
        "pii",
        "kind",
        "spans",
    )
    redacted_df = pii.redact(pii.find_pii(docs_df, model))
    expected = [
        *make_edge_case_rows(),
        *[(1, "😀 mail [EMAIL] or [EMAIL], says Dr. [NAME] today")] * 2,
    ]
    assert collect_sorted_tuples(
        redacted_df, "doc_id", "text"
    ) == collect_sorted_tuples(documents(spark, expected))
    assert_columns_preserved(redacted_df, "kind", "spans")


def test_multi_megabyte_text_is_tagged_as_single_graph(model):
    text = f"we met Dr. Quorvath {generate_text(1, 1000) * 1000} {'x' * 500_000} @ {'7' * 500_000} then Quorvath left"
    assert [span for span in tag_text(model, text) if span[0] == "name"] == [
        ("name", "Quorvath")
    ] * 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(queries.personal_data(spark, write_corpus(tmp_path))) == []
