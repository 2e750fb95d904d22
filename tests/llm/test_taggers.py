"""Tests for the CRF against brute-force enumeration, and for the toxicity and language taggers on held-out texts."""

import itertools
import tracemalloc
import zlib

import numpy as np
import pytest

from postvigil.llm.crf import Chains, Crf, Features
from postvigil.llm.language_id import fit_languages, identify_languages
from postvigil.llm.queries import document_languages, toxicity_scores
from postvigil.llm.sampling import labelled_sample
from postvigil.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from postvigil.llm.words import WordTokenizer, letters, letters_and_digits
from tests.llm.support import (
    SYLLABLES,
    abusive,
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, rows, collect_sorted_tuples


@pytest.mark.parametrize("segment_words", [1, 2, 3, 128])
def test_marginals_and_gradient_match_brute_force_enumeration(
    monkeypatch, segment_words
):
    monkeypatch.setattr("postvigil.llm.crf.SEGMENT_WORDS", segment_words)
    words = WordTokenizer(letters).read(["one two one three", "", "two", "three one"])
    chains = Chains(Features(words).add_affixes([1], [2]), words.counts, bits=5)
    rng = np.random.default_rng(0)
    true_labels = np.array([0, 2, 1, 1, 0, 2, 2])
    crf = Crf(rng.normal(size=(3, 32)), rng.normal(size=(3, 3)))
    labellings = np.array(list(itertools.product(range(3), repeat=7)))

    def compute_probabilities():
        emissions = [
            crf.weights[:, chains.features[chains.owners == n]].sum(axis=1)
            for n in chains.numbers[chains.places]
        ]
        scores = sum(
            emission[labellings[:, position]]
            for position, emission in enumerate(emissions)
        )
        scores += sum(
            crf.transitions[labellings[:, position], labellings[:, position + 1]]
            for position in (0, 1, 2, 5)
        )
        return np.exp(scores) / np.exp(scores).sum()

    assert crf.marginals(chains) == pytest.approx(
        np.array([compute_probabilities() @ (labellings == k) for k in range(3)])
    )
    true_mask = (labellings == true_labels).all(axis=1)
    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradient(chains, true_labels)
    ):
        step = rng.normal(size=params.shape) * 1e-6
        baseline = compute_probabilities()[true_mask]
        params += step
        assert np.log(compute_probabilities()[true_mask] / baseline)[
            0
        ] == pytest.approx((step * gradient).sum(), rel=1e-3)


@pytest.mark.parametrize("place", [0, 500, 999])
def test_evidence_propagates_across_long_text_but_not_into_next_text(place):
    words = WordTokenizer(letters).read(
        [" ".join("cue" if n == place else "filler" for n in range(1000)), "filler"]
    )
    chains = Chains(Features(words), words.counts, bits=12)
    switch_prob = 1e-3
    crf = Crf(
        np.zeros((2, 1 << 12)),
        np.log([[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]),
    )
    cue_mask = chains.owners == chains.numbers[chains.places[place]]
    crf.weights[
        1, np.setdiff1d(chains.features[cue_mask], chains.features[~cue_mask])
    ] = 50
    same_label_probs = (1 + (1 - 2 * switch_prob) ** abs(np.arange(1000) - place)) / 2
    assert crf.marginals(chains)[1] == pytest.approx([*same_label_probs, 0.5])


def test_training_sample_respects_limits_and_keeps_rare_labels(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 10)) for doc_id in range(600)]
        + [(600, "x" * 9000), (601, None)],
    )
    labels_df = frame(
        spark,
        [(doc_id, "rare" if doc_id > 580 else "usual") for doc_id in range(602)],
        "doc_id long, label string",
    )
    sample = labelled_sample(docs_df, labels_df, max_documents=50, max_chars=2000)
    assert 1800 < sum(len(row["text"]) for row in sample) <= 2000
    assert sum(row["label"] == "rare" for row in sample) >= len(sample) / 4
    assert (
        labelled_sample(docs_df.repartition(5), labels_df.repartition(2), 50, 2000)
        == sample
    )
    assert (
        len(labelled_sample(docs_df, labels_df, max_documents=20, max_chars=10**6))
        <= 20
    )


def test_toxicity_on_held_out_sample_documents(spark, samples):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(samples / "sf0.01", "labels")
    }
    scored = rows(toxicity_scores(spark, samples / "sf0.01"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert 2 * outcomes.count((1, 1)) / np.sum(outcomes) >= 0.9


def test_held_out_labels_have_no_effect(spark, tmp_path):
    docs = [
        (doc_id, abusive(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
        for doc_id in range(150)
    ]

    def compute_scores(flip_held_out):
        labels = [
            (
                i,
                int(
                    (i % 5 == 0)
                    ^ (flip_held_out and zlib.crc32(str(i).encode()) % 4 == 2)
                ),
            )
            for i, _ in docs
        ]
        return collect_sorted_tuples(
            toxicity_scores(
                spark, write_corpus(tmp_path, documents=docs, labels=labels)
            ),
            "doc_id",
            "score",
        )

    assert compute_scores(True) == compute_scores(False)


def test_toxic_span_offsets_and_edge_case_rows(spark):
    train_docs = [
        (doc_id, abusive(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
        for doc_id in range(200)
    ]
    # A rare benign word in a heavily duplicated abusive text must not be learned as toxic.
    train_docs += [
        (doc_id, f"{abusive(-1)} marigold {doc_id}") for doc_id in range(200, 400, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in train_docs] + [
        (1000, 1),
        (1001, 0),
        (1002, None),
        (None, 1),
    ]
    model = fit_toxicity(
        documents(spark, train_docs + make_edge_case_rows()),
        frame(spark, labels * 2, "doc_id long, toxic int"),
    )

    long_text = f"{generate_text('long', 5000)} " + "quaffnik lo dweezle " * 8
    texts = [
        (1, "😀 İ bala, Zugwump fnordy! lo dweezle"),
        (2, long_text),
        (3, "marigold mi marigold marigold"),
        *make_edge_case_rows(),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score", "spans", "toxicity"),
        model,
    )
    results = {row["doc_id"]: row["toxicity"] for row in rows(scored_df)}
    assert [
        texts[0][1][span["start"] : span["end"]] for span in results[1]["spans"]
    ] == ["Zugwump fnordy", "dweezle"]
    assert {
        doc_id for doc_id, result in results.items() if result["score"] >= THRESHOLD
    } == {1, 2}
    assert results[1000] == results[1001] == results[1004] == {"score": 0, "spans": []}
    assert scored_df.count() == len(texts)
    assert_columns_preserved(scored_df, "score", "spans")


def test_toxic_text_stays_flagged_when_padded_with_clean_words(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    held_out = collect_sorted_tuples(
        docs_df.join(labels_df, "doc_id").filter("doc_id % 4 = 0"),
        "doc_id",
        "text",
        "toxic",
    )
    clean_words = " ".join(text for _, text, toxic in held_out if not toxic).split()
    fillers = [
        " ".join(clean_words[start : start + 10_000])
        for start in range(0, 200_000, 10_000)
    ]

    def get_flagged_ids(texts):
        return set(
            collect_sorted_tuples(
                score_toxicity(documents(spark, texts), model).filter(
                    "toxicity.score >= 0.3"
                ),
                "doc_id",
            )
        )

    toxic_docs = [(doc_id, text) for doc_id, text, toxic in held_out if toxic]
    unpadded_ids = get_flagged_ids(toxic_docs)
    padded_ids = get_flagged_ids(
        [(doc_id, f"{text} {fillers[0]}") for doc_id, text in toxic_docs]
    )
    assert len(unpadded_ids & padded_ids) >= 0.95 * len(
        unpadded_ids
    ) > 80 and not get_flagged_ids(enumerate(fillers))


def test_toxicity_tags_entire_20mb_text_in_bounded_memory(spark, monkeypatch):
    train_docs = [
        (doc_id, abusive(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
        for doc_id in range(200)
    ]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(documents(spark, train_docs), labels_df)
    tokenizer = WordTokenizer(letters_and_digits)

    text = f"{generate_text('long', 20_000)} " * 175 + "zugwump lo fnordy la dweezle"
    tracemalloc.start()
    [result] = model.judge([text], tokenizer).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 20e6 and peak_bytes < 80e6 and result["score"] >= THRESHOLD
    assert [text[span["start"] : span["end"]] for span in result["spans"]] == [
        "zugwump",
        "fnordy",
        "dweezle",
    ]

    texts = ["", " ".join(map(abusive, range(30))), "zugwump " * 99, generate_text(1)]
    unchunked = model.judge(texts, tokenizer).to_pylist()
    monkeypatch.setattr("postvigil.llm.words.PIECE_CHARS", 101)
    for expected, chunked in zip(
        unchunked, model.judge(texts, tokenizer).to_pylist(), strict=True
    ):
        assert chunked == {
            "score": pytest.approx(expected["score"]),
            "spans": [pytest.approx(span) for span in expected["spans"]],
        }


def test_toxicity_query_learns_from_annotated_spans(spark, tmp_path):
    texts = [
        (
            f"zugwump fnordy {generate_text(doc_id)}"
            if doc_id % 2
            else generate_text(doc_id)
        )
        for doc_id in range(60)
    ]
    annotations = [
        (doc_id, doc_id % 2, [{"start": 0, "end": 7}] * (doc_id % 2))
        for doc_id in range(60)
    ]
    for row in rows(
        toxicity_scores(
            spark,
            write_corpus(tmp_path, documents=enumerate(texts), labels=annotations),
        )
    ):
        assert [(span["start"], span["end"]) for span in row["spans"]] == [(0, 7)] * (
            row["doc_id"] % 2
        )


@pytest.mark.parametrize(
    "broken", [[], [None, {"start": 8, "end": None}, {"start": 10, "end": 10}]]
)
def test_annotated_spans_override_inferred_cues(spark, broken):
    texts = [
        (
            f"zugwump fnordy {generate_text(doc_id)}"
            if doc_id % 2
            else generate_text(doc_id)
        )
        for doc_id in range(40)
    ]
    annotations = [
        (doc_id, doc_id % 2, [{"start": 0, "end": 7}, *broken] * (doc_id % 2))
        for doc_id in range(40)
    ]
    labels_df = frame(
        spark,
        annotations,
        "doc_id long, toxic int, spans array<struct<start:int,end:int>>",
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    spans = (
        score_toxicity(documents(spark, [(1, "fnordy la zugwump")]), model)
        .first()
        .toxicity.spans
    )
    assert [(span.start, span.end) for span in spans] == [(10, 17)]


def test_language_id_on_held_out_sample_documents(spark, samples):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(samples / "sf0.01", "documents")
    }
    results = rows(document_languages(spark, samples / "sf0.01"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in results
    )
    assert all(0 <= row["score"] <= 1 for row in results)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in results
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_code_switching_and_edge_case_rows(spark):
    train_docs = [
        (i, generate_text(i, language=code), code)
        for i, code in enumerate([*SYLLABLES] * 30)
    ] + [(99, "what", None)]
    model = fit_languages(
        frame(spark, train_docs, "doc_id long, text string, lang string")
    )
    assert (np.diag(model.crf.transitions) == model.crf.transitions.max(axis=1)).all()

    parts = [
        generate_text("x", 20, "bb"),
        generate_text("y", 200, "aa"),
        generate_text("z", 30, "cc"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(1, ", ".join(parts)), *make_edge_case_rows()]),
        "lang",
        "code",
        "language",
    )
    identified_df = identify_languages(docs_df, model)
    results = {row["doc_id"]: row["language"] for row in rows(identified_df)}
    assert (results[1]["code"], results[1]["score"]) == (
        "aa",
        pytest.approx(0.8, abs=0.02),
    )
    spans = [
        (span["code"], ", ".join(parts)[span["start"] : span["end"]])
        for span in results[1]["spans"]
    ]
    assert spans == list(zip(["bb", "aa", "cc"], parts))
    for doc_id, text in make_edge_case_rows():
        assert results[doc_id]["code"] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
    assert_columns_preserved(identified_df, "lang", "code")


def test_language_id_tags_entire_20mb_text_in_bounded_memory(spark, monkeypatch):
    train_docs = [
        (i, generate_text(i, language=code), code)
        for i, code in enumerate([*SYLLABLES] * 30)
    ]
    model = fit_languages(
        frame(spark, train_docs, "doc_id long, text string, lang string")
    )
    tokenizer = WordTokenizer(letters)

    body = " ".join([generate_text("long", 20_000, "aa")] * 175)
    suffix = generate_text("end", 30, "cc")
    text = f"{body} {suffix}"
    tracemalloc.start()
    [result] = model.identify([text], tokenizer).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 20e6 and peak_bytes < 100e6 and result["code"] == "aa"
    assert [tuple(span.values()) for span in result["spans"]] == [
        (0, len(body), "aa"),
        (len(body) + 1, len(text), "cc"),
    ]

    texts = [
        "",
        " ".join(
            generate_text(i, 40, code) for i, code in enumerate([*SYLLABLES] * 40)
        ),
        "12 " * 999,
        generate_text(1),
    ]
    unchunked = model.identify(texts, tokenizer).to_pylist()
    monkeypatch.setattr("postvigil.llm.words.PIECE_CHARS", 1001)
    for expected, chunked in zip(
        unchunked, model.identify(texts, tokenizer).to_pylist(), strict=True
    ):
        assert chunked == expected | {
            "score": pytest.approx(expected["score"], abs=1e-9)
        }


@pytest.mark.parametrize(
    "docs", [[], [(1, "bala", None)], [(2, "12", "aa"), (3, "?", "bb")]]
)
def test_returns_defaults_without_usable_training_data(spark, tmp_path, docs):
    corpus = write_corpus(tmp_path, documents=docs, labels=[(2, 1), (3, 0)])
    assert collect_sorted_tuples(
        toxicity_scores(spark, corpus), "score", "predicted"
    ) == [(0, 0)] * len(docs)
    assert collect_sorted_tuples(
        document_languages(spark, corpus), "lang_pred", "score"
    ) == [("und", 0)] * len(docs)
