"""Tests for batch job outputs, input validation and failure recovery. All posts and people are synthetic."""

import csv
import itertools
import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from postvigil import cli
from postvigil.functions.labels import RISK_LEVELS
from postvigil.jobs import chain
from postvigil.jobs.classify import (
    classification_statistics,
    classify_post_files,
    classify_posts,
)
from postvigil.jobs.collect import (
    collect_posts,
    collect_weekly_top_posts,
    subreddit_statistics,
)
from postvigil.jobs.geolocate import geolocate_posts
from postvigil.jobs.maintain import validate_submissions
from postvigil.jobs.publish import anonymize_posts
from postvigil.jobs.purge import purge_withdrawn_posts
from postvigil.jobs.transfer import load_post_files
from postvigil.wordlists import DEFAULT_COMMUNITIES
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    at,
    run_sql_definition,
    make_submission,
    post,
    read_table,
    rows,
    collect_sorted_tuples,
    write_tables,
)


def read_csv(directory: Path) -> list[dict]:
    records = []
    for path in sorted(directory.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def list_file_names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.glob("*"))


def test_collection_writes_posts_and_statistics_in_request_order(
    spark, make_tables, tmp_path
):
    submissions = [
        make_submission(i, f"p{i}", "ptsd, anxiety" if i < 56 else "fine", score=2)
        for i in range(100)
    ]
    output_dir = tmp_path / "out"
    collected_df = collect_posts(
        spark,
        make_tables(submissions=submissions),
        output_dir=str(output_dir),
        communities=["Quiet", "CALM", "calm"],
        file_format="JSON",
    )
    posts_name, statistics_name = list_file_names(output_dir)
    assert re.fullmatch(r"posts_\d{8}_\d{6}\.json", posts_name)
    assert collected_df.count() == 56
    assert [list(row.values()) for row in read_csv(output_dir / statistics_name)] == [
        ["Quiet", "0", "0", "0", "0", "0.0", "0.0", ""],
        [
            "CALM",
            "100",
            "56",
            "112",
            "0",
            "1.12",
            "56.00000000000001",
            "anxiety(56), ptsd(56)",
        ],
    ]


def test_collection_writes_no_posts_if_none_is_relevant(spark, make_tables, tmp_path):
    tables_dir = make_tables(submissions=[make_submission(1, "a", "fine")])
    assert collect_posts(
        spark, tables_dir, output_dir=f"{tmp_path}/out", name="run.csv"
    ).isEmpty()
    assert list_file_names(tmp_path / "out") == ["run_statistics.csv"]


def test_listing_limit_applies_before_keyword_filter(spark, make_tables, tmp_path):
    submissions = [
        make_submission(i, f"p{i}", text, score=-i)
        for i, text in enumerate(["fine", "ptsd", "ptsd"])
    ]
    submissions.append(make_submission(9, "old", "ptsd", score=99, created_utc=0.0))
    collected_df = collect_weekly_top_posts(
        spark,
        make_tables(submissions=submissions),
        output_dir=f"{tmp_path}/out",
        limit=2,
    )
    assert collect_sorted_tuples(collected_df, "post_id", "rank") == [("p1", 2)]
    statistics = read_csv(next((tmp_path / "out").glob("*_statistics.csv")))
    assert max(int(row["total_posts_found"]) for row in statistics) == 2


def test_default_lists_apply_without_lookup_tables(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        submissions=[make_submission(1, "a", "It is the therapy", subreddit="bpd")],
    )
    assert collect_sorted_tuples(
        collect_posts(spark, tables_dir), "cleaned_content"
    ) == [("therapy",)]
    assert (
        tuple(
            row.subreddit for row in subreddit_statistics(spark, tables_dir).collect()
        )
        == DEFAULT_COMMUNITIES
    )


@pytest.mark.parametrize(
    "job, options",
    [
        (collect_posts, {"file_format": "xml"}),
        (classify_posts, {"file_format": "parquet"}),
        (collect_weekly_top_posts, {"horizon": "decade"}),
        (anonymize_posts, {"secret": ""}),
    ],
)
def test_invalid_options_are_rejected_before_writing(
    spark, data_dir, tmp_path, job, options
):
    with pytest.raises(ValueError):
        job(spark, data_dir, output_dir=str(tmp_path), **options)
    assert list_file_names(tmp_path) == []


def test_classification_preserves_arbitrary_input_columns(spark, make_tables, tmp_path):
    extra_columns = {
        "text": "a",
        "weights": "b",
        "counts": "c",
        "pos": "d",
        "with.dot": "e",
    }
    record = {"content": "overdose", "risk_level": "stale"} | extra_columns
    pq.write_table(pa.Table.from_pylist([record]), tmp_path / "in.parquet")
    classify_posts(
        spark,
        make_tables(),
        input_path=f"{tmp_path}/in.parquet",
        output_dir=f"{tmp_path}/out",
    )
    (output_row,) = read_csv(next(tmp_path.glob("out/classified_posts_*")))
    assert output_row.items() >= (extra_columns | {"risk_level": "High-Risk"}).items()


def test_geolocation_writes_consistent_outputs(spark, make_tables, tmp_path):
    (tmp_path / "in.json").write_text(
        '[{"content": "Nowhere, Nowhere or Zor"}, {"content": "Nullisland", "likes": 7}]'
    )
    output_dir = tmp_path / "out"
    geolocate_posts(
        spark,
        make_tables(),
        input_path=f"{tmp_path}/in.json",
        output_dir=str(output_dir),
        report_path=f"{tmp_path}/r.csv",
        top=2,
    )
    assert [row["location"] for row in read_csv(tmp_path / "r.csv")] == [
        "Nullisland",
        "Zor",
    ]
    assert [row["location"] for row in read_csv(output_dir / "top_locations.csv")] == [
        "Nowhere",
        "Zor",
    ]
    assert sorted(
        row["weight"] for row in read_csv(output_dir / "heat_points.csv")
    ) == ["1.0", "1.35"]
    assert read_csv(output_dir / "map_center.csv") == [
        {"points": "2", "latitude": "5.0", "longitude": "10.0"}
    ]
    assert {
        row["rank"]: row["popup"] for row in read_csv(output_dir / "map_markers.csv")
    } == {
        "2": "<strong>Zor</strong><br>Mentions: 1",
        "3": "<strong>Nullisland</strong><br>Mentions: 1",
    }


@pytest.mark.parametrize(
    "text, outputs", [("no place", []), ("Nowhere", ["top_locations.csv"])]
)
def test_geolocation_skips_empty_outputs(spark, make_tables, tmp_path, text, outputs):
    assert geolocate_posts(
        spark, make_tables(posts=[post(1, text)]), output_dir=f"{tmp_path}/out"
    ).isEmpty()
    assert list_file_names(tmp_path / "out") == outputs


@pytest.mark.parametrize("job", [classify_posts, geolocate_posts])
@pytest.mark.parametrize(
    "name, body",
    [
        ("in.json", '[{"content": "Zor"}, {"cut off'),
        ("in.csv", 'post_id,content\na,Zor\nb,"cut off\nc,Zor\n'),
        ("in.csv", "post_id,content\na,Zor\nb,Zor,too wide\n"),
    ],
)
def test_malformed_input_fails_job_without_output(
    spark, data_dir, tmp_path, job, name, body
):
    (tmp_path / name).write_text(body)
    with pytest.raises(
        (Py4JJavaError, PySparkException, ValueError), match="(?i)malformed"
    ):
        job(
            spark,
            data_dir,
            input_path=f"{tmp_path}/{name}",
            output_dir=f"{tmp_path}/out",
        )
    assert list_file_names(tmp_path) == [name]


@pytest.mark.parametrize("row_ids", [("1", "", "x7"), ("5", "5", "6")])
def test_invalid_row_ids_do_not_drop_or_duplicate_posts(
    spark, make_tables, tmp_path, row_ids
):
    lines = map(
        ",".join, zip(row_ids, "abc", ["fine", "overdose in Zor", "suicide in Zor"])
    )
    (tmp_path / "in.csv").write_text("\n".join(["row_id,post_id,content", *lines]))
    classified_df = classify_posts(
        spark, make_tables(), input_path=f"{tmp_path}/in.csv"
    )
    assert collect_sorted_tuples(
        classified_df, "row_id", "post_id", "high_risk_matches"
    ) == [(0, "a", 0), (1, "b", 1), (2, "c", 1)]


def test_purge_uses_latest_post_body_and_preserves_other_rows(
    spark, make_tables, tmp_path
):
    posts = [
        post(1, "text"),
        post(2, "[removed]"),
        post(3, "text"),
        post(4, "[deleted]", post_id="p3"),
        post(5, " [deleted]"),
    ]
    submissions = [
        make_submission(1, "p1", "[removed]", fetched_at=at(hours=1))
    ] * 2 + [make_submission(2, "p1", "text"), make_submission(3, "p2", None)] * 2
    reviews = [
        {
            "review_id": row_id,
            "row_id": row_id,
            "reviewer": "r",
            "reviewed_at": at(),
            "label": None,
            "fold": "test",
        }
        for row_id in (1, 1, 2, 3, 99, 99)
    ]
    output_dir = f"{tmp_path}/out"
    purge_log_df = purge_withdrawn_posts(
        spark,
        make_tables(posts=posts, submissions=submissions, post_reviews=reviews),
        output_dir=output_dir,
    )
    assert collect_sorted_tuples(purge_log_df) == [
        ("p1", "removed", 1, 4, 2),
        ("p3", "deleted", 2, 0, 1),
    ]
    assert_same_rows(read_table(output_dir, "posts"), [posts[1], posts[4]])
    assert_same_rows(read_table(output_dir, "submissions"), submissions[3::2])
    assert sorted(row["row_id"] for row in read_table(output_dir, "post_reviews")) == [
        2,
        99,
        99,
    ]
    assert purge_withdrawn_posts(spark, output_dir).isEmpty()


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, data_dir, input_dir, output_dir):
        Path(output_dir, "mapped_posts.parquet").write_text("half written")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "_geolocate", fail_after_partial_write)
        chain.collect_classify_geolocate(spark, data_dir, output_dir=str(tmp_path))
    result_df = chain.collect_classify_geolocate(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert [
        len(list(tmp_path.glob(f"{stage}/0*")))
        for stage in ("collect", "classify", "geolocate")
    ] == [1, 1, 2]

    posts = [
        {"row_id": i} | row
        for i, row in enumerate(run_sql_definition(data_dir, "collect_posts"))
    ]
    expected = [
        {name: row[name] for name in ("post_id", "subreddit", "cleaned_content")}
        for row in posts
    ]
    for row in run_sql_definition(data_dir, "classify_posts", posts=posts):
        expected[row["row_id"]] |= {
            name: row[name] for name in ("sentiment", "risk_level", "top_terms")
        }
    for row in run_sql_definition(data_dir, "post_locations", posts=posts):
        expected[row["row_id"]] |= {
            "locations": row["locations"],
            "points": 0,
            "heat_weight": 0.0,
        }
    for row in run_sql_definition(data_dir, "heat_points", posts=posts):
        expected[row["row_id"]]["points"] += 1
        expected[row["row_id"]]["heat_weight"] += row["weight"]
    assert_same_rows(result_df, expected)


def test_every_fetch_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    validate_submissions(spark, data_dir, output_dir=str(tmp_path))
    written_ids = [
        row["fetch_id"]
        for table in ("accepted", "quarantine")
        for row in read_table(tmp_path, table)
    ]
    assert sorted(written_ids) == sorted(
        {row["fetch_id"] for row in read_table(data_dir, "submissions")}
    )


def test_validation_rejects_input_with_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table("submissions", [make_submission(1, "a")]).drop_columns("score"),
        tmp_path / "submissions.parquet",
    )
    with pytest.raises(ValueError, match="score"):
        validate_submissions(spark, str(tmp_path))


def test_anonymization_redacts_text_and_pseudonymizes_authors(
    spark, data_dir, tmp_path
):
    def redact(text):
        masked = text and re.sub(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "[email]", text
        )
        return masked and re.sub(r"(?<![A-Za-z0-9])u/[A-Za-z0-9_-]+", "[user]", masked)

    # These are dummy secrets used only in this test.
    anonymized_df = anonymize_posts(
        spark, data_dir, secret="first-made-up-secret", output_dir=str(tmp_path)
    )
    posts = read_table(data_dir, "posts")
    assert_same_rows(
        anonymized_df.drop("author_key"),
        [
            {name: row[name] for name in ("row_id", "timestamp", "subreddit")}
            | {name: redact(row[name]) for name in ("title", "content")}
            | {name: row[name] for name in ("likes", "comments")}
            for row in posts
        ],
    )
    author_keys = dict(collect_sorted_tuples(anonymized_df, "row_id", "author_key"))
    pairs = {(row["author"], author_keys[row["row_id"]]) for row in posts} - {
        ("[deleted]", None),
        ("unknown", None),
    }
    authors, pseudonyms = map(set, zip(*pairs))
    assert len(pairs) == len(authors) == len(pseudonyms)
    assert not pseudonyms & (authors | {None}) and not authors & {
        "[deleted]",
        "unknown",
    }
    assert (
        dict(
            collect_sorted_tuples(
                anonymize_posts(spark, data_dir, secret="first-made-up-secret"),
                "row_id",
                "author_key",
            )
        )
        == author_keys
    )
    other_secret_df = anonymize_posts(spark, data_dir, secret="second-made-up-secret")
    assert not pseudonyms & {
        key for key, in collect_sorted_tuples(other_secret_df, "author_key")
    }


def test_command_line(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--horizons",
        "day",
        "all",
        "--limit",
        "1",
        "--save",
        f"{tmp_path}/top.parquet",
    ]
    cli.main(["listing_top_posts", data_dir, *options])
    assert {(row["horizon"], row["rank"]) for row in read_table(tmp_path, "top")} == {
        ("day", 1),
        ("all", 1),
    }
    with pytest.raises(SystemExit, match="top.parquet exists already"):
        cli.main(["listing_top_posts", data_dir, *options])
    with pytest.raises(SystemExit, match="submissions.parquet does not exist"):
        cli.main(["listing_top_posts", str(tmp_path)])
    monkeypatch.delenv("POSTVIGIL_SECRET", raising=False)
    with pytest.raises(SystemExit, match="set POSTVIGIL_SECRET"):
        cli.main(["anonymize_posts", data_dir])
