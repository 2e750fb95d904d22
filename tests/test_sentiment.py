"""Check each sentiment rule against hand-calculated values."""

import itertools
import math
import re
import string

import pytest
from pyspark.sql import functions as F

from postvigil.operators.sentiment import (
    _SentimentRules,
    score_sentiment,
    word_valences,
)
from postvigil.operators.sizing import create_literal_df
from tests.support import read_table, rows

LEXICON = [
    ("good", "valence", 2.0),
    ("bad", "valence", -2.0),
    ("kind", "valence", 1.0),
    ("death", "valence", -3.0),
    (":)", "valence", 1.5),
    (":d", "valence", 2.5),
    ("very", "booster", 0.293),
    ("so", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
]
PHRASES = [
    ("kiss of death", "idiom", -1.5),
    ("death is near", "idiom", -0.5),
    ("death is", "idiom", 9.0),
    ("the bomb", "idiom", 3.0),
    ("kind of", "damper", -0.293),
    ("of course", "idiom", 0.5),
    ("aa bb", "idiom", 1.0),
    ("bb cc", "idiom", 2.0),
    ("cc dd", "idiom", 3.0),
]

BASIC_RULES = {
    "(good)": [2],
    "GOOD day": [2.733],
    "BAD day": [-2.733],
    "GOOD DAY": [2],
    "very bad": [-2.293],
    "VERY good": [3.026],
    "barely at all good": [2 - 0.293 * 0.9],
    "not a good day": [-1.48],
    "isn't very good": [2.293 * -0.74],
    "isn’t good": [2],
    "very not good": [-1.48 - 0.293 * 0.95],
    "not one two three good": [2],
    "good BUT bad but good": [1, -3, 3],
}
FULL_RULES = {
    "good :) :D x:) :).": [2, 1.5, 2.5 + 0.733],
    "aa bb cc dd": [1, 3],
    "bb cc dd aa bb cc": [2, 1],
    "kind of course": [1, 0.5],
    "barely least good": [(2 - 0.293 * 0.95) * -0.74],
    "kind of good": [2 - 0.293],
    "kind offer": [1],
    "a kiss of death!": [-1.5],
    "not the bomb": [3 * -0.74],
    "least good": [-1.48],
    "the least good": [-1.48],
    "at least good": [2],
    "never so good": [2.293 * 1.5],
    "never this much good": [2.5],
    "never felt so bad": [-2.293 * 1.25],
    "never felt very bad": [-2.293 * -0.74],
    "kind \u00a0 of\r\ngood": [2 - 0.293],
    "Kiss\n\nof  DEATH": [-1.5],
    "kiss of death is near, very good": [-1.5, 2.293],
    "death is near": [-0.5],
    "kiss of": [],
}


def run(spark, operator, texts, full_rules=False):
    lexicon = create_literal_df(
        spark, LEXICON, "token string, kind string, weight double"
    )
    phrases = (
        create_literal_df(spark, PHRASES, "phrase string, kind string, weight double")
        if full_rules
        else None
    )
    return operator(
        create_literal_df(spark, zip(texts, texts), "id string, text string"),
        lexicon,
        phrases,
    )


@pytest.mark.parametrize(
    "examples, full_rules", [(BASIC_RULES, False), (BASIC_RULES | FULL_RULES, True)]
)
def test_word_valences(spark, examples, full_rules):
    valence_rows = (
        run(spark, word_valences, examples, full_rules=full_rules)
        .orderBy("pos")
        .collect()
    )
    for text, expected in examples.items():
        assert [row.valence for row in valence_rows if row.id == text] == pytest.approx(
            expected
        ), text


def test_scores(spark):
    scores = {
        row.id: row[1:]
        for row in run(
            spark, score_sentiment, ["", "bad day!!", "good bad??"]
        ).collect()
    }
    assert scores[""] == (0, 0, 0, 0, "Neutral")
    assert scores["good bad??"] == (0.5, 0, 0.5, 0, "Neutral")
    compound = round(-2.584 / math.sqrt(2.584**2 + 15), 4)
    assert scores["bad day!!"] == pytest.approx(
        (3.584 / 4.584, 1 / 4.584, 0, compound, "Negative")
    )


def test_remaining_idiom_words_count_as_neutral(spark):
    scores = run(spark, score_sentiment, ["my kiss of death"], full_rules=True).first()
    assert (scores.neg, scores.neu, scores.pos) == pytest.approx(
        (2.5 / 5.5, 3 / 5.5, 0)
    )


def valences(spark, texts, lexicon=LEXICON, phrases=PHRASES):
    """Return the word valences for each text using the full rule set."""
    valence_rows = word_valences(
        create_literal_df(spark, enumerate(texts), "id int, text string"),
        create_literal_df(spark, lexicon, "token string, kind string, weight double"),
        create_literal_df(spark, phrases, "phrase string, kind string, weight double"),
    ).collect()
    return [
        [row.valence for row in valence_rows if row.id == text_id]
        for text_id in range(len(texts))
    ]


def forbid_lookup(monkeypatch, forbidden_key):
    """Make a query fail if it hashes ``forbidden_key`` for a lexicon or phrase lookup."""
    original_hash = F.hash

    def guarded_hash(key):
        key = F.col(key) if isinstance(key, str) else key
        return original_hash(
            F.when(
                key == forbidden_key, F.raise_error(F.concat(F.lit("Looked up "), key))
            ).otherwise(key)
        )

    monkeypatch.setattr(F, "hash", guarded_hash)


def test_phrase_lookup_runs_only_at_candidate_start_positions(spark, monkeypatch):
    forbid_lookup(monkeypatch, "the day")
    assert valences(spark, ["the day was the bomb"]) == [[3]]


def split_words(spark, texts, lexicon=LEXICON):
    """Tokenize each text using the full rule set."""
    rules = _SentimentRules(
        create_literal_df(spark, lexicon, "token string, kind string, weight double"),
        create_literal_df(spark, PHRASES, "phrase string, kind string, weight double"),
    )
    return [
        row[0]
        for row in create_literal_df(spark, zip(texts), "text string")
        .select(rules.words("text"))
        .collect()
    ]


def test_emoticon_lookup_runs_only_for_words_with_outer_punctuation(spark, monkeypatch):
    forbid_lookup(monkeypatch, "day")
    assert split_words(spark, ["good Day :D"]) == [["good", "Day", ":D"]]


def test_outer_punctuation_is_stripped_unless_token_is_in_lexicon(spark):
    # Synthetic inputs: every sequence of up to four letters, punctuation marks, emoji and whitespace characters.
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("DÉ:)’😀 \x85\u2028", repeat=length)
    ]
    tokens = [":d", "é:", ":)", ")", "d", "😀"]

    def get_expected_words(text):
        words = (
            (
                raw_token
                if raw_token.lower() in tokens
                else raw_token.strip(string.punctuation)
            )
            for raw_token in text.split()
        )
        return [word for word in words if len(word) > 1]

    lexicon = [(token, "valence", 1.0) for token in [None, *tokens, *tokens]]
    assert split_words(spark, [None, *texts], lexicon) == [
        None,
        *map(get_expected_words, texts),
    ]


@pytest.mark.parametrize(
    "phrases, expected",
    [
        ([], [2]),
        (
            [
                (None, "idiom", 1.0),
                ("", "idiom", 1.0),
                ("good", "idiom", 1.0),
                ("good  day", "idiom", 1.0),
            ],
            [2],
        ),
        (
            [
                ("good day", None, 1.0),
                ("good night", "idiom", 1.0),
                ("long day", "idiom", 1.0),
            ],
            [2],
        ),
        ([("good day", "idiom", 1.0), ("good day", "idiom", 1.0)], [1]),
    ],
)
def test_text_and_phrase_list_edge_cases(spark, phrases, expected):
    assert valences(spark, [None, "", "good", "good day"], phrases=phrases) == [
        [],
        [],
        [2],
        expected,
    ]
