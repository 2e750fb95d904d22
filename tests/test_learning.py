"""Tests for the ML models, evaluated on held-out data."""

import random
import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from postvigil.functions.labels import RISK_LEVELS
from postvigil.learning import place_names, topics
from postvigil.plans import learned
from postvigil.plans.archive import Archive
from tests.support import (
    BASE_TIMESTAMP,
    at,
    run_sql_definition,
    post,
    read_table,
    rows,
    collect_sorted_tuples,
)


def test_risk_model_on_held_out_labels(spark, data_dir, tmp_path):
    predictions = rows(
        learned.learned_risk_classifier(spark, data_dir, output_dir=str(tmp_path))
    )
    assert len(predictions) == len(read_table(data_dir, "posts"))
    for row in predictions:
        probabilities = [row["p_high"], row["p_moderate"], row["p_low"]]
        assert (
            sum(probabilities) == pytest.approx(1)
            and row["predicted_level"] == RISK_LEVELS[np.argmax(probabilities)]
        )

    held_out = [
        (row["label"], row["predicted_level"])
        for row in predictions
        if row["fold"] == "test"
    ]
    level_counts = Counter(level for pair in held_out for level in pair)
    f1 = {
        level: 2 * held_out.count((level, level)) / level_counts[level]
        for level in RISK_LEVELS
    }
    assert np.mean(list(f1.values())) >= 0.6
    report_df = spark.read.csv(f"{tmp_path}/evaluation.csv", header=True)
    assert {
        row.risk_level: float(row.f1) for row in report_df.collect()
    } == pytest.approx(f1)


def test_risk_model_does_not_train_on_test_labels(spark, make_tables):
    reviews = [
        {
            "review_id": i,
            "row_id": i,
            "reviewer": "r",
            "reviewed_at": BASE_TIMESTAMP,
            "label": "High-Risk",
            "fold": "test",
        }
        for i in range(9)
    ]
    tables_dir = make_tables(
        posts=[post(i, "grey skies") for i in range(9)] + [post(9, None)],
        post_reviews=reviews,
    )
    predictions = rows(learned.learned_risk_classifier(spark, tables_dir))
    assert [row["p_high"] for row in predictions] == pytest.approx([1 / 3] * 10)


def test_topic_fit_includes_every_term_occurrence(spark):
    posts_df = spark.range(5000).selectExpr(
        "named_struct('indices', array(int(id % 7), 7), 'values', array(1d, 2d)) AS counts"
    )
    term_counts = topics.fit_topics(posts_df, count=3, terms=8, seed=1).sum(axis=0) - 1
    assert term_counts == pytest.approx(
        [715, 715, 714, 714, 714, 714, 714, 10_000], abs=0.01
    )


def test_ner_finds_places_held_out_of_gazetteer(spark, data_dir, make_tables):
    ground_truth = {
        (row["row_id"], row["pos"], row["location"])
        for row in run_sql_definition(data_dir, "location_mentions")
    }
    counts = Counter(name for _, _, name in ground_truth if name.istitle())
    held_out_names = set(
        random.Random(1).sample(
            sorted(name for name, n in counts.items() if n <= 3), 60
        )
    )
    gazetteer = [
        row
        for row in read_table(data_dir, "gazetteer")
        if row["alias"] not in held_out_names
    ]
    tables_dir = make_tables(posts=read_table(data_dir, "posts"), gazetteer=gazetteer)

    predicted = set(
        collect_sorted_tuples(
            learned.statistical_place_recognition(spark, tables_dir),
            "row_id",
            "pos",
            "location",
        )
    )
    held_out_mentions = {
        mention for mention in ground_truth if mention[2] in held_out_names
    }
    assert len(predicted & held_out_mentions) >= 0.75 * len(held_out_mentions)
    assert len(predicted & ground_truth) >= 0.8 * len(predicted)


def test_ner_outperforms_gazetteer_on_held_out_annotations(
    spark, data_dir, make_tables, tmp_path
):
    annotated_posts = read_table(data_dir, "marked_posts")
    held_out = {
        row["marked_id"]: row
        for row in annotated_posts
        if row["fold"] == "test" and row["places"] is not None
    }
    ground_truth = {
        (row_id, span["pos"], span["words"])
        for row_id, row in held_out.items()
        for span in row["places"]
    }
    tables_dir = make_tables(
        posts=[post(row_id, row["text"]) for row_id, row in held_out.items()],
        marked_posts=annotated_posts,
    )

    def compute_f1(mentions):
        predicted = {
            (row["row_id"], row["pos"], len(row["location"].split()))
            for row in mentions
        }
        return 2 * len(predicted & ground_truth) / (len(predicted) + len(ground_truth))

    predictions = rows(
        learned.statistical_place_recognition(
            spark, tables_dir, output_dir=f"{tmp_path}/out"
        )
    )
    f1_scores = {
        source: compute_f1(
            [
                row
                for row in predictions
                if row["source"] == source and row["row_id"] in held_out
            ]
        )
        for source in ("posts", "marked_posts")
    }
    assert min(f1_scores.values()) >= max(
        0.8, compute_f1(run_sql_definition(tables_dir, "location_mentions")) + 0.1
    )
    reported_metrics = spark.read.csv(
        f"{tmp_path}/out/evaluation.csv", header=True
    ).first()
    assert float(reported_metrics.f1) == pytest.approx(f1_scores["marked_posts"])

    places = {
        row["alias"]
        for row in read_table(tables_dir, "gazetteer")
        if row["kind"] in ("GPE", "LOC")
    }
    for row in predictions:
        assert row["words"] == len(row["location"].split()) and row["listed"] == (
            row["location"] in places
        )
        assert 0 <= row["confidence"] <= 1
    spans_per_token = Counter(
        (row["source"], row["row_id"], row["pos"] + k)
        for row in predictions
        for k in range(row["words"])
    )
    assert max(spans_per_token.values()) == 1


def test_ner_ignores_test_annotations_and_finds_most_gazetteer_mentions(
    spark, data_dir, make_tables
):
    masked_posts = [
        row | {"places": []} if row["fold"] == "test" else row
        for row in read_table(data_dir, "marked_posts")
    ]
    masked_dir = make_tables(
        posts=read_table(data_dir, "posts"), marked_posts=masked_posts
    )
    predictions, masked_predictions = (
        collect_sorted_tuples(
            learned.statistical_place_recognition(spark, tables_dir),
            "source",
            "row_id",
            "pos",
            "location",
        )
        for tables_dir in (data_dir, masked_dir)
    )
    gazetteer_mentions = run_sql_definition(data_dir, "location_mentions")
    assert predictions == masked_predictions
    assert len(
        {
            ("posts", row["row_id"], row["pos"], row["location"])
            for row in gazetteer_mentions
        }
        & {*predictions}
    ) > 0.6 * len(gazetteer_mentions)


def test_place_name_discovery_scores_geocoded_names_higher(spark, data_dir):
    matched_positions = {
        (match["row_id"], pos)
        for match in run_sql_definition(data_dir, "name_matches")
        for pos in range(match["pos"], match["last_pos"] + 1)
    }
    unmatched_counts = Counter(
        row["word"]
        for row in run_sql_definition(data_dir, "post_words")
        if row["word"][0].isupper()
        and (row["row_id"], row["pos"]) not in matched_positions
    )
    candidates = rows(learned.place_name_discovery(spark, data_dir))
    assert {row["word"]: row["occurrences"] for row in candidates} == {
        word: n for word, n in unmatched_counts.items() if n >= 2
    }
    positive_scores, negative_scores = (
        [row["score"] for row in candidates if row["geocoded"] is geocoded]
        for geocoded in (True, False)
    )
    assert all(0 <= score <= 1 for score in positive_scores + negative_scores)
    assert (
        np.mean(np.array(positive_scores)[:, None] > np.array(negative_scores)) >= 0.9
    )


def test_slang_in_same_context_as_term_is_its_nearest_neighbor(spark, make_tables):
    # "zorping" and "blorp" are made-up slang.
    templates = {
        "another {} kept me awake": ["panic attack", "zorping"],
        "booked more {} sessions today": ["therapy", "blorp"],
        "we ate {} for lunch": ["soup", "rice"],
    }
    texts = [
        template.format(word) for template, words in templates.items() for word in words
    ] * 5 + [None, ""]
    neighbors_df = learned.risk_term_neighbors(
        spark, make_tables(posts=[post(i, text) for i, text in enumerate(texts)])
    )
    assert collect_sorted_tuples(
        neighbors_df.filter("rank = 1"), "term", "neighbor", "occurrences"
    ) == [
        ("panic attack", "zorping", 5),
        ("therapy", "blorp", 5),
    ]


def test_term_neighbors_include_reported_slang(spark, samples):
    reported_pairs = {
        (row["term"], row["word"])
        for row in read_table(samples / "sf0.01", "slang_reports")
    }
    neighbors_df = learned.risk_term_neighbors(
        spark, str(samples / "sf0.01"), min_occurrences=3
    )
    assert len(
        set(collect_sorted_tuples(neighbors_df, "term", "neighbor")) & reported_pairs
    ) >= 0.65 * len(reported_pairs)


def test_neighbors_and_slang_recall_match_reference_counts(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    reported_pairs = {
        (row["term"], row["word"]) for row in read_table(sample_dir, "slang_reports")
    }
    ranked_neighbors = collect_sorted_tuples(
        learned.risk_term_neighbors(spark, str(sample_dir), output_dir=str(tmp_path))
    )
    predicted_pairs = {(term, neighbor) for term, _, neighbor, _, _ in ranked_neighbors}

    texts = [
        f"{row['title'] or ''} {row['content'] or ''}"
        for row in read_table(sample_dir, "posts")
    ]
    texts += [row["text"] or "" for row in read_table(sample_dir, "informal_posts")]
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    ngram_counts = Counter(
        ngram
        for tokens in tokenized_texts
        for size in range(1, 7)
        for ngram in zip(*(tokens[k:] for k in range(size)))
    )

    def count_occurrences(term):
        return ngram_counts[tuple(re.findall(r"\w+", term))]

    terms = read_table(sample_dir, "watch_terms")
    frequent_terms = {
        t["term"]
        for t in terms
        if t["list_name"] != "generic" and count_occurrences(t["term"]) >= 5
    }
    excluded_words = {
        row["word"]
        for row in read_table(sample_dir, "stop_words")
        if row["list_name"] == "weighting"
    }
    excluded_words |= {row["term"] for row in terms}
    candidates = {
        ngram[0]
        for ngram, n in ngram_counts.items()
        if len(ngram) == 1 and len(ngram[0]) > 1 and n >= 5
    } - excluded_words
    assert [row[:2] for row in ranked_neighbors] == [
        (term, rank) for term in sorted(frequent_terms) for rank in range(1, 11)
    ]
    assert all(
        word in candidates and occurrences == count_occurrences(word)
        for _, _, word, _, occurrences in ranked_neighbors
    )

    eligible_pairs = {
        (term, word)
        for term, word in reported_pairs
        if term in frequent_terms and word in candidates
    }
    recall = spark.read.csv(f"{tmp_path}/reported_slang.csv", header=True).first().share
    assert (
        0.65
        <= float(recall)
        == pytest.approx(len(predicted_pairs & eligible_pairs) / len(eligible_pairs))
    )


def test_multiword_term_matches_any_separator_and_gets_all_neighbors(
    spark, make_tables
):
    texts = ["Self-harm", "self, harm", "self\nharm", "self harm", "SELF harm"] + [
        "red green blue 42"
    ] * 5
    neighbors_df = learned.risk_term_neighbors(
        spark, make_tables(posts=[post(i, text) for i, text in enumerate(texts)])
    )
    assert collect_sorted_tuples(neighbors_df, "term", "neighbor", "occurrences") == [
        (term, word, 5)
        for term in ("self harm", "self-harm")
        for word in "42 blue green harm red self".split()
    ]


def test_injected_variants_rank_in_top_ten_neighbors(spark, data_dir, make_tables):
    # Replace these terms with made-up slang in every third post.
    variants = {
        term: f"zorp{term[::-1]}"
        for term in ("therapy", "anxiety", "depressed", "hopeless", "suicide", "ptsd")
    }
    posts = read_table(data_dir, "posts")
    for row in posts[::3]:
        row["content"] = re.sub(
            "|".join(variants), lambda match: variants[match[0]], row["content"] or ""
        )
    predicted_pairs = set(
        collect_sorted_tuples(
            learned.risk_term_neighbors(spark, make_tables(posts=posts)),
            "term",
            "neighbor",
        )
    )
    assert len(predicted_pairs & set(variants.items())) >= 4


def test_forecast_outperforms_seasonal_naive_baseline(spark, samples):
    daily_rows = rows(learned.daily_volume_forecast(spark, str(samples / "sf0.01")))
    actual, baseline, forecast = (
        np.array([row[name] for row in daily_rows])
        for name in ("actual", "baseline", "forecast")
    )
    assert (forecast >= 0).all()
    assert ((actual - forecast) ** 2).sum() < min(
        0.9 * ((actual - baseline) ** 2).sum(), (actual**2).sum()
    )


def test_forecast_does_not_train_on_held_out_days(spark, make_tables):
    train_posts = [post(i, timestamp=at(days=day)) for i, day in enumerate([0, 0, 2])]
    held_out_posts = [
        post(10 + i, timestamp=at(days=16), subreddit=name)
        for i, name in enumerate(["Calm"] * 4 + ["New"])
    ]
    low_volume_rows = collect_sorted_tuples(
        learned.daily_volume_forecast(
            spark, make_tables(posts=train_posts + held_out_posts[:1])
        )
    )
    high_volume_rows = collect_sorted_tuples(
        learned.daily_volume_forecast(
            spark, make_tables(posts=train_posts + held_out_posts)
        )
    )
    assert [row[:4] for row in high_volume_rows] == [
        (
            "Calm",
            BASE_TIMESTAMP.date() + timedelta(day),
            4 * (day == 16),
            {0: 2, 2: 1}.get(day % 7, 0),
        )
        for day in range(3, 17)
    ]
    assert [row[4] for row in high_volume_rows] == pytest.approx(
        [row[4] for row in low_volume_rows]
    )


def test_forecast_is_robust_to_volume_spike(spark, make_tables):
    days = [*range(70), *[50] * 2000]
    tables_dir = make_tables(
        posts=[post(i, timestamp=at(days=day)) for i, day in enumerate(days)]
    )
    assert all(
        0.8 < row["forecast"] < 1.5
        for row in rows(learned.daily_volume_forecast(spark, tables_dir))
    )


def test_word_scoring_runs_once_and_matches_model_transform(spark, samples):
    archive = Archive(spark, samples / "sf0.001")
    gazetteer_df = archive.read("gazetteer")
    annotated_df = archive.read("marked_posts").withColumnRenamed("marked_id", "row_id")
    model = place_names.train_on_annotations(annotated_df.dropna(), gazetteer_df)
    plan = (
        place_names.recognise_places(model, archive.texts(), gazetteer_df)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan

    words_df = place_names._candidate_words(archive.texts(), gazetteer_df)
    expected = collect_sorted_tuples(
        model.transform(words_df).select(
            "row_id", "pos", vector_to_array("probability")
        )
    )
    actual = collect_sorted_tuples(
        place_names._with_probabilities(model, words_df), "row_id", "pos", "chances"
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] != []
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-9
    )
