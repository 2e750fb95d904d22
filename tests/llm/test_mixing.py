"""Test raking against iterative proportional fitting in NumPy, and the sampled mixture against its targets."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postvigil.llm.mixing import compute_mixture, rake
from postvigil.llm.queries import source_mixture
from postvigil.llm.topics import with_topics
from postvigil.operators import sizing
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows, collect_sorted_tuples

TARGETS = {
    "source": {"a": 2, "b": 1, None: 1},
    "lang": {"x": 0.5, "y": 0.5},
    "topic": {"p": 0.7, "q": 0.3},
}


def test_raking_matches_numpy_reference(spark):
    tokens = np.random.default_rng(0).integers(1, 1000, (3, 2, 2))
    fitted = tokens.astype(float)
    for _, (axis, target) in itertools.product(range(200), enumerate(TARGETS.values())):
        axis_view = np.moveaxis(fitted, axis, -1)
        target_shares = np.array([*target.values()]) / sum(target.values())
        axis_view *= 0.4 * tokens.sum() * target_shares / axis_view.sum(axis=(0, 1))
    labels = list(itertools.product(*TARGETS.values()))
    cells = [(*cell, count) for cell, count in zip(labels, tokens.ravel().tolist())]
    raked_df = rake(
        frame(spark, cells, "source string, lang string, topic string, tokens long"),
        TARGETS,
        0.4,
        1e-7,
    )
    assert {
        row[:3]: row[4] for row in collect_sorted_tuples(raked_df)
    } == pytest.approx(dict(zip(labels, (fitted / tokens).ravel())), rel=1e-5)


@pytest.mark.parametrize("broadcast_bytes", [sizing.MAX_BROADCAST_BYTES, 0])
def test_sampled_token_shares_match_all_targets(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 10 < 8 THEN 'b' WHEN id % 20 = 8 THEN 'c' END AS source",
        "IF(id % 7 < 2, 'x', 'y') AS lang",
        "IF(id % 3 = 0, 'p', 'q') AS topic",
        "id % 11 AS size",
    )
    mixture_pdf = pd.DataFrame(
        rows(compute_mixture(docs_df, TARGETS, 0.5, F.col("size")))
    ).fillna({"source": "null"})
    doc_shares = (
        mixture_pdf["size"] * mixture_pdf["copies"] / (0.5 * mixture_pdf["size"].sum())
    )
    shares = {
        label: share
        for name in TARGETS
        for label, share in doc_shares.groupby(mixture_pdf[name]).sum().items()
    }
    assert shares == pytest.approx(
        dict(a=0.5, b=0.25, c=0, null=0.25, x=0.5, y=0.5, p=0.7, q=0.3), abs=0.015
    )
    assert (
        (mixture_pdf["copies"] - mixture_pdf["weight"]).abs() < 1
    ).all() and mixture_pdf["weight"].max() > 1


def test_applies_temperature_sampling_without_python_udfs(spark, samples):
    mixture_df = source_mixture(spark, samples / "sf0.01")
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()
    mixture_pdf = pd.DataFrame(rows(mixture_df))
    target_weights = mixture_pdf.groupby("lang")["n_tokens"].sum() ** 0.7
    weighted_shares = (mixture_pdf["n_tokens"] * mixture_pdf["weight"]).groupby(
        mixture_pdf["lang"]
    ).sum() / mixture_pdf["n_tokens"].sum()
    assert len(mixture_pdf) == 1000 and weighted_shares.to_dict() == pytest.approx(
        (0.5 * target_weights / target_weights.sum()).to_dict(), rel=1e-3
    )
    assert (
        mixture_pdf["topic"].nunique() == 8
        and mixture_pdf["topic"].value_counts().max() < 400
    )
    assert mixture_pdf["target_error"].max() < 1e-3


def test_handles_edge_cases(spark):
    conflicting_columns = ["cell", "row", "tokens", "label0"]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), *conflicting_columns, "weight"
    )
    mixture_df = compute_mixture(
        docs_df.withColumn("source", F.expr("IF(doc_id < 1004, 'blank', NULL)")),
        {"source": 1.0, "odd.name": 0.0},
        1.0,
    )
    assert sorted(
        collect_sorted_tuples(mixture_df, "doc_id", "weight", "copies"), key=repr
    ) == sorted(
        (
            (doc_id, 0.0, 0) if doc_id in range(1004) else (doc_id, 1.0, 1)
            for doc_id, _ in make_edge_case_rows()
        ),
        key=repr,
    )
    assert_columns_preserved(mixture_df, *conflicting_columns)


def test_last_target_takes_precedence_when_targets_conflict(spark):
    cells_df = frame(
        spark,
        [("a", "x", 10), ("b", "y", 10)],
        "source string, lang string, tokens long",
    )
    raked_df = rake(
        cells_df, {"source": {"a": 1, "b": 1}, "lang": {"x": 3, "y": 1, "absent": 5}}
    )
    assert dict(collect_sorted_tuples(raked_df, "lang", "weight")) == pytest.approx(
        {"x": 1.5, "y": 0.5}
    )
    assert dict(
        collect_sorted_tuples(raked_df, "lang", "target_error")
    ) == pytest.approx({"x": 0.5, "y": 0.5})


def test_learned_topics_match_synthetic_vocabularies(spark):
    rng = random.Random(0)
    common_words = generate_text("common", 3000).split()
    vocabularies = [
        generate_text(f"theme {vocab_id}", 60).split() for vocab_id in range(4)
    ]
    docs = [
        (
            i,
            " ".join(
                rng.choices(vocabularies[i % 4], k=100)
                + rng.choices(common_words, k=50)
            ),
        )
        for i in range(400)
    ]
    conflicting_columns = ["language", "profile", "row", "signature", "uses"]
    labelled_df = with_topics(
        with_conflicting_columns(
            documents(spark, docs + make_edge_case_rows()), *conflicting_columns
        )
    )
    contingency = Counter(
        (topic, doc_id % 4)
        for doc_id, topic in collect_sorted_tuples(
            labelled_df.where("doc_id < 400"), "doc_id", "topic"
        )
    )
    assert (
        sum(
            max(contingency[topic, vocab_id] for vocab_id in range(4))
            for topic in {topic for topic, _ in contingency}
        )
        >= 380
    )
    assert labelled_df.dropna(subset="topic").count() == len(
        docs + make_edge_case_rows()
    )
    assert_columns_preserved(labelled_df, *conflicting_columns)


def test_existing_topics_are_preserved_and_raked(spark, tmp_path):
    docs = [
        (doc_id, "a b c", "en", "web", 5, "law" if doc_id < 10 else "sport")
        for doc_id in range(100)
    ]
    schema_ddl = "doc_id long, text string, lang string, source string, n_chars long, topic string"
    frame(spark, docs, schema_ddl).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        topic: 50 * size**0.9 / (10**0.9 + 90**0.9) / size
        for topic, size in (("law", 10), ("sport", 90))
    }
    assert dict(
        collect_sorted_tuples(source_mixture(spark, tmp_path), "topic", "weight")
    ) == pytest.approx(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert source_mixture(spark, write_corpus(tmp_path)).count() == 0
