"""Check matching with large term tables against a brute-force reference."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postvigil.jobs.backtest import backtest, backtest_candidate_terms
from postvigil.operators import sizing
from postvigil.operators.term_join import TermIndex
from postvigil.session import temporarily
from postvigil.sources.scratch import Scratch
from tests.support import at, post, list_scratch_tables, collect_sorted_tuples


def generate_random_texts(seed, count, min_length, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aB é", k=rng.randint(min_length, max_length)))
        for _ in range(count)
    ]


def substrings(text, max_length):
    return {
        text[start : start + length]
        for start in range(len(text))
        for length in range(1, max_length + 1)
    }


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 0])
def test_term_index_matches_brute_force_with_over_100k_terms(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [*generate_random_texts(1, 250, 0, 120), "a" * 5000, "😔", None]
    substring_terms = [text[5:45] for text in texts[:50]]
    terms = [
        *generate_random_texts(2, 180_000, 1, 20),
        *substring_terms,
        *(term + "x" for term in substring_terms),
        "a" * 40,
        "😔",
        "",
        None,
    ]
    normalized_terms = {term.lower() for term in terms if term}
    expected = sorted(
        (i, term)
        for i, text in enumerate(texts)
        for term in substrings((text or "").lower(), 41) & normalized_terms
    )
    assert len(normalized_terms) > 100_000 and len(expected) > 50_000

    texts_df = spark.createDataFrame(
        pa.table({"row_id": range(len(texts)), "text": texts})
    )
    with Scratch(spark) as scratch, temporarily(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        matches = TermIndex(
            spark.createDataFrame(pa.table({"term": terms})), scratch
        ).matches(texts_df)
        plan = matches._jdf.queryExecution().executedPlan().toString()
        assert (
            ("Broadcast" in plan) == bool(broadcast_bytes)
            and "NestedLoop" not in plan
            and "Cartesian" not in plan
        )
        assert collect_sorted_tuples(matches) == expected


def test_backtest_reports_all_supplied_terms_and_counts_each_post_once(
    spark, make_tables, tmp_path
):
    posts = [
        post(1, "so tired, so TIRED"),
        post(2, "also tired: overdose"),
        post(3, "tired", title="so"),
        post(4),
    ]
    reviews = [
        {
            "review_id": row_id,
            "row_id": row_id,
            "reviewer": "r",
            "reviewed_at": at(),
            "label": label,
            "fold": "test",
        }
        for row_id, label in ((1, "Low Concern"), (2, "High-Risk"))
    ]
    pq.write_table(
        pa.table({"term": ["So tired", "so tired", "never said"]}),
        tmp_path / "terms.parquet",
    )
    tables = make_tables(posts=posts, post_reviews=reviews)
    scratch_before = list_scratch_tables(spark)
    report = backtest_candidate_terms(
        spark, tables, terms_path=f"{tmp_path}/terms.parquet"
    )
    assert collect_sorted_tuples(report) == [
        ("never said", 0, 0, 0, 0, None),
        ("so tired", 3, 2, 2, 1, 0.5),
    ]
    assert list_scratch_tables(spark) <= scratch_before


def test_backtest_bounds_text_size_per_partition(spark, monkeypatch):
    original_matches = TermIndex.matches
    captured_inputs = []
    monkeypatch.setattr(
        TermIndex,
        "matches",
        lambda index, texts: captured_inputs.append(texts)
        or original_matches(index, texts),
    )
    posts = spark.range(100_000).selectExpr(
        "id AS row_id",
        "repeat('so tired ', 100) AS text",
        "false AS high_risk",
        "'test' AS fold",
        "'' AS label",
    )
    with Scratch(spark) as scratch:
        backtest(posts, TermIndex(spark.sql("SELECT 'tired' AS term"), scratch))
    partition_counts = (
        captured_inputs[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert (
        max(900 * count for _, count in collect_sorted_tuples(partition_counts))
        < 5 << 20
    )
