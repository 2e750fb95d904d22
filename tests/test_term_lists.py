"""Tests for classifying posts with watch lists of any size and adopting new terms."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postvigil.jobs.adopt import adopt_watch_terms
from postvigil.operators import sizing
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    post,
    read_table,
    rows,
    list_scratch_tables,
    collect_sorted_tuples,
    write_tables,
)

HIGH = "High-Risk"
MODERATE = "Moderate Concern"
LOW = "Low Concern"
TERM_LIST_NAMES = ("keyword", "high", "moderate")


def make_review(row_id, label, fold):
    return {
        "review_id": row_id,
        "row_id": row_id,
        "reviewer": "r",
        "reviewed_at": at(),
        "label": label,
        "fold": fold,
    }


def write_terms(directory, entries):
    list_names, terms = zip(*entries)
    pq.write_table(
        pa.table({"list_name": list_names, "term": terms}), directory / "terms.parquet"
    )
    return str(directory / "terms.parquet")


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 0])
def test_classification_matches_brute_force_for_lists_above_collect_limit(
    spark, make_tables, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def random_text(min_length, max_length):
        return "".join(rng.choices("bcdfghjé", k=rng.randint(min_length, max_length)))

    def count_matches(text, entries):
        substrings = {
            text[start : start + size]
            for start in range(len(text))
            for size in range(7, 10)
        }
        return [
            sum((name, substring) in entries for substring in substrings)
            for name in TERM_LIST_NAMES
        ]

    def classify_risk(counts):
        return HIGH if counts[1] else MODERATE if counts[2] else LOW

    existing_terms, proposed_terms = (
        {(rng.choice(TERM_LIST_NAMES), random_text(7, 9)) for _ in range(count)}
        for count in (105_000, 50_000)
    )
    texts = [random_text(0, 150) for _ in range(300)]
    all_terms = existing_terms | proposed_terms
    match_counts = [
        (count_matches(text, existing_terms), count_matches(text, all_terms))
        for text in texts
    ]
    expected = [
        (
            i,
            *after,
            after[0] > 0,
            "Neutral",
            classify_risk(before),
            classify_risk(after),
        )
        for i, (before, after) in enumerate(match_counts)
    ]
    assert (
        len(existing_terms) > sizing.MAX_COLLECTED_ROWS
        and len({row[-2:] for row in expected}) == 6
    )

    tables = make_tables(
        posts=[post(i, text.upper()) for i, text in enumerate(texts)],
        watch_terms=[
            {"ord": i, "list_name": name, "term": term}
            for i, (name, term) in enumerate(existing_terms)
        ],
    )
    assert (
        collect_sorted_tuples(
            adopt_watch_terms(
                spark, tables, terms_path=write_terms(tmp_path, proposed_terms)
            )
        )
        == expected
    )


def test_adopts_only_phrases_confirmed_by_training_labels(spark, make_tables, tmp_path):
    # These posts are synthetic.
    labeled_posts = [
        ("final letter", HIGH, "train"),
        ("Final letter.", HIGH, "train"),
        ("this week", HIGH, "train"),
        ("this week", LOW, "train"),
        ("said once", HIGH, "train"),
        ("overdose, last night", HIGH, "train"),
        ("overdose, last night", HIGH, "train"),
        ("packed boxes", HIGH, "test"),
        ("packed boxes", HIGH, "test"),
        ("a final letter", HIGH, "test"),
    ]
    posts = [post(i, text) for i, (text, _, _) in enumerate(labeled_posts)]
    posts += [post(10, "letter", title="final"), post(11, None)]
    reviews = [
        make_review(i, label, fold) for i, (_, label, fold) in enumerate(labeled_posts)
    ]
    tables = make_tables(posts=posts, post_reviews=reviews * 2, sentiment_lexicon=[])
    initial_scratch_tables = list_scratch_tables(spark)
    classified_rows = rows(
        adopt_watch_terms(spark, tables, min_posts=2, output_dir=f"{tmp_path}/out")
    )

    assert {
        row["row_id"]
        for row in classified_rows
        if row["former_level"] != row["risk_level"]
    } == {0, 1, 9, 10}
    assert [
        row["term"]
        for row in read_table(tmp_path / "out", "watch_lists")
        if row["adopted"]
    ] == ["final letter"]
    transitions = sorted(
        tuple(row.values()) for row in read_table(tmp_path / "out", "level_moves")
    )
    assert transitions == [
        (HIGH, HIGH, 2, 0, 0),
        (LOW, HIGH, 4, 1, 1),
        (LOW, LOW, 6, 2, 2),
    ]
    assert list_scratch_tables(spark) <= initial_scratch_tables


def test_adoption_at_both_thresholds_matches_sql_definition(spark, make_tables):
    # These posts are synthetic.
    labeled_posts = [
        *(("final letter", label) for label in [HIGH] * 4 + [LOW]),
        *(("too seldom", label) for label in [HIGH] * 4),
        *(("too unsure", label) for label in [HIGH] * 7 + [LOW] * 2),
    ]
    tables = make_tables(
        posts=[post(i, text) for i, (text, _) in enumerate(labeled_posts)],
        post_reviews=[
            make_review(i, label, "train") for i, (_, label) in enumerate(labeled_posts)
        ],
    )
    classified_rows = rows(adopt_watch_terms(spark, tables))
    assert {
        row["row_id"] for row in classified_rows if row["risk_level"] == HIGH
    } == set(range(5))
    assert_same_rows(classified_rows, run_sql_definition(tables, "adopt_watch_terms"))


def test_held_out_labels_confirm_most_newly_flagged_posts(spark, samples, tmp_path):
    adopt_watch_terms(spark, samples / "sf0.1", output_dir=f"{tmp_path}/out")
    transitions = [
        row
        for row in read_table(tmp_path / "out", "level_moves")
        if row["former_level"] != row["risk_level"]
    ]
    test_count, confirmed_count = (
        sum(row[column] for row in transitions)
        for column in ("test_posts", "test_high_risk")
    )
    assert test_count >= 10 and confirmed_count > test_count / 2


def test_ignores_duplicate_and_invalid_terms_when_extending_default_lists(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path / "tables",
        posts=[post(1, "overdose"), post(2, "so numb")],
        sentiment_lexicon=[],
    )
    proposed_terms = [
        ("high", "Overdose"),
        ("high", ""),
        ("high", None),
        (None, "so"),
        ("generic", "so"),
        ("moderate", "numb"),
        ("moderate", "NUMB"),
        ("keyword", "numb"),
    ]
    classified_df = adopt_watch_terms(
        spark, tables, terms_path=write_terms(tmp_path, proposed_terms)
    )
    assert collect_sorted_tuples(classified_df) == [
        (1, 0, 1, 0, False, "Neutral", HIGH, HIGH),
        (2, 1, 0, 1, True, "Neutral", LOW, MODERATE),
    ]
