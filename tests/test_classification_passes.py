"""Tests for how many times classification scans the posts. All posts here are synthetic."""

import math

import pytest
from postvigil.operators.sizing import create_literal_df
from postvigil.operators.tfidf import Vocabulary, build_vocabulary_table
from tests.support import with_read_counter


def test_terms_and_documents_are_counted_in_one_pass(spark):
    texts_df = create_literal_df(spark, zip(["aa bb", "bb", "cc"]), "text string")
    read_counter = spark.sparkContext.accumulator(0)
    assert Vocabulary.fit(with_read_counter(texts_df, read_counter), []).terms == (
        "aa",
        "bb",
        "cc",
    )
    assert read_counter.value == 3


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_document_count_includes_rows_without_terms(spark, size):
    texts_df = create_literal_df(
        spark, zip([None, "", "x", "the", "bb bb", "bb bb", "aa"]), "text string"
    )
    expected = [
        ("bb", 4, 2, pytest.approx(math.log(8 / 3) + 1)),
        ("aa", 1, 1, pytest.approx(math.log(8 / 2) + 1)),
    ]
    assert [
        tuple(row)
        for row in build_vocabulary_table(texts_df, ["the", ""], size).collect()
    ] == expected[:size]


@pytest.mark.parametrize("texts", [[], [None, "the"]])
def test_vocabulary_is_empty_when_input_has_no_terms(spark, texts):
    assert Vocabulary.fit(
        create_literal_df(spark, zip(texts), "text string"), ["the"]
    ) == Vocabulary((), ())
