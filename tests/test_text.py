"""Tests for text cleaning, term matching and TF-IDF weights against hand-computed results."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postvigil.functions import text
from postvigil.functions.engagement import heat_units, heat_weight
from postvigil.functions.labels import sentiment_label
from postvigil.functions.terms import contains_any, matched_terms
from postvigil.operators.sizing import create_literal_df
from postvigil.operators.tfidf import Vocabulary
from postvigil.wordlists import DEFAULT_WATCH_TERMS as TERMS


def evaluate_expression(spark, values, expression, schema="text string"):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_literal_df(spark, input_rows, schema)
        .select(expression)
        .collect()
    ]


def check(spark, examples, expression, schema="text string"):
    assert (
        dict(zip(examples, evaluate_expression(spark, examples, expression, schema)))
        == examples
    )


def test_clean_text(spark):
    check(
        spark,
        {
            "Check https://a.example/c?d=1 NOW!!! 100% café": "Check NOW caf",
            "I don't like self-harm_talk": "I dont like selfharm_talk",
            "see www.x.example/z, ok": "see ok",
            "HTTP://A.B stays": "HTTPAB stays",
            "a12b 3": "ab",
            "http x awww! one word\ttab": "httpx a oneword tab",
            " 😔 ": "",
        },
        text.clean_text("text"),
    )


def test_removes_stop_words_after_splitting_contractions(spark):
    check(
        spark,
        {
            "I cannot": "",
            "GONNA gonna Rest": "GON NA gon na Rest",
            "wannabe": "wannabe",
            "": "",
        },
        text.cleaned_content("text", ["i", "can", "not"]),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["http", "www", *"htwa_é1. \n\t "])).map("".join),
        min_size=50,
    )
)
def test_clean_text_matches_reference_implementation(spark, texts):
    def reference_clean_text(value):
        chars = [
            c
            for c in re.sub(r"(http|www)\S+", "", value)
            if c.isascii() and (c.isalpha() or c in "_ \n\t")
        ]
        return " ".join("".join(chars).split())

    assert evaluate_expression(spark, texts, text.clean_text("text")) == [
        reference_clean_text(value) for value in texts
    ]


def test_terms_match_as_substrings_without_duplicates(spark):
    full_text = text.full_text()
    matches = F.struct(
        contains_any(full_text, TERMS.keyword),
        *(
            F.size(matched_terms(full_text, terms))
            for terms in (TERMS.high, TERMS.moderate)
        )
    )
    # Synthetic posts: (title, content) -> (is relevant, high term count, moderate term count).
    check(
        spark,
        {
            ("Suicidal thoughts", "suicide suicide"): (True, 2, 0),
            ("note", "I don’t want to live"): (False, 0, 0),
            ("note", "I don't want to live"): (False, 1, 0),
            ("self-harm", ""): (True, 0, 0),
            ("self harm", None): (False, 1, 0),
            (None, "I was distressed"): (False, 0, 1),
            ("panic", "attack"): (True, 0, 1),
            (None, None): (False, 0, 0),
        },
        matches,
        "title string, content string",
    )


def test_empty_term_list_matches_nothing(spark):
    check(
        spark,
        {"anything": (False, [])},
        F.struct(contains_any("text", []), matched_terms("text", [])),
    )


def test_word_ngrams_overlap(spark):
    check(
        spark,
        {"a b c d": ["a b c", "b c d"], "a b": [], "": []},
        text.word_ngrams(text.words("text"), 3),
    )


def test_sentiment_thresholds_are_inclusive(spark):
    examples = {
        0.05: "Positive",
        0.0499: "Neutral",
        0.0: "Neutral",
        -0.0499: "Neutral",
        -0.05: "Negative",
    }
    check(spark, examples, sentiment_label(F.col("compound")), "compound double")


def test_engagement_has_upper_bound_only(spark):
    examples = {
        (250, 80): 11.0,
        (7, 0): 1.35,
        (-25, 0): -0.25,
        (None, 30): 4.0,
        (99, None): 5.95,
    }
    check(spark, examples, heat_weight(heat_units()), "likes int, comments int")


def test_tfidf_weights(spark):
    texts_df = create_literal_df(
        spark, zip(["Bb bb aa the zz", "aa cc", "dd cc x", ""]), "text string"
    )
    vocabulary = Vocabulary.fit(texts_df, ["the"], size=4)
    assert vocabulary.terms == ("aa", "bb", "cc", "dd")
    idf_two_docs = math.log(5 / 3) + 1
    idf_one_doc = math.log(5 / 2) + 1
    assert vocabulary.idf == pytest.approx(
        (idf_two_docs, idf_one_doc, idf_two_docs, idf_one_doc)
    )

    weighted_rows = (
        vocabulary.with_weights(texts_df)
        .withColumn("top", vocabulary.top_terms(F.col("weights")))
        .collect()
    )
    l2_norm = math.hypot(idf_two_docs, 2 * idf_one_doc)
    assert [entry.weight for entry in weighted_rows[0].weights] == pytest.approx(
        [idf_two_docs / l2_norm, 2 * idf_one_doc / l2_norm]
    )
    assert [row.top for row in weighted_rows] == [
        ["bb", "aa"],
        ["cc", "aa"],
        ["dd", "cc"],
        [],
    ]
