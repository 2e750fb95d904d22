"""Streaming results match batch results despite out-of-order rows, multiple micro-batches and crash recovery."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postvigil.catalog import get_entry_points
from postvigil.jobs.transfer import load_post_files
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.streaming.monitors import stream_keyword_windows, stream_posting_bursts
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

SOURCES = {
    "stream_collect_posts": ["submissions"],
    "stream_high_risk_alerts": ["submissions"],
    "stream_subreddit_totals": ["submissions"],
    "stream_daily_risk_counts": ["posts"],
    "stream_keyword_windows": ["posts"],
    "stream_location_heat": ["posts"],
    "stream_posting_bursts": ["posts"],
    "stream_review_deadlines": ["posts", "post_reviews"],
}


def run_with_batch_replay(
    spark, data_dir: str, tmp_path: Path, name: str, sources: list[str]
):
    """Process two thirds of the rows, delete the last checkpoint commit, then add the remaining rows and resume."""
    tables = write_tables(
        tmp_path / "in",
        **{t: read_table(data_dir, t) for t in TABLE_SCHEMAS if t not in sources},
    )

    def write_chunk(chunk_index: int) -> None:
        for source in sources:
            shuffled_rows = read_table(data_dir, source)
            random.Random(7).shuffle(shuffled_rows)
            source_dir = Path(tables, f"{source}.parquet")
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(source, shuffled_rows[chunk_index::3]),
                source_dir / f"{chunk_index}.parquet",
            )

    def run_stream():
        return get_entry_points()[name](
            spark, tables, output_dir=f"{tmp_path}/out", files_per_batch=1
        )

    write_chunk(0)
    write_chunk(1)
    run_stream()
    for commit in (tmp_path / "out/checkpoint/commits").glob("*1*"):
        commit.unlink()
    write_chunk(2)
    return run_stream()


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_sql_definition(spark, data_dir, tmp_path, name):
    assert_same_rows(
        run_with_batch_replay(spark, data_dir, tmp_path, name, SOURCES[name]),
        run_sql_definition(data_dir, name),
    )


def test_posts_are_deduplicated_by_latest_file(spark, data_dir, tmp_path):
    landed_at = {
        file["file_id"]: file["landed_at"]
        for file in read_table(data_dir, "post_files")
    }
    records = rows(load_post_files(spark, data_dir))
    records.sort(
        key=lambda record: (
            landed_at[record["file_id"]],
            record["file_id"],
            record["record_no"],
        )
    )
    columns = (
        "post_id",
        "file_id",
        "timestamp",
        "title",
        "content",
        "likes",
        "comments",
        "subreddit",
    )
    latest = {
        record["post_id"]: {name: record[name] for name in columns}
        for record in records
        if record["post_id"]
    }
    result = run_with_batch_replay(
        spark, data_dir, tmp_path, "stream_post_files", ["post_files"]
    )
    assert_same_rows(result, list(latest.values()))


def test_stream_supports_single_file_table(spark, data_dir):
    assert_same_rows(
        stream_keyword_windows(spark, data_dir),
        run_sql_definition(data_dir, "stream_keyword_windows"),
    )


def make_stream_feeder(spark, tmp_path: Path, job, source: str):
    """Return a function that appends rows to ``source`` and runs the streaming job to process them."""
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir(parents=True)

    def ingest(new_rows):
        pq.write_table(
            to_arrow_table(source, new_rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return job(spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    return ingest


def test_late_post_merges_two_long_bursts(spark, tmp_path):
    def make_posts(*hours):
        return [post(hour, author="owl", timestamp=at(hours=hour)) for hour in hours]

    ingest = make_stream_feeder(spark, tmp_path, stream_posting_bursts, "posts")
    assert collect_sorted_tuples(
        ingest(make_posts(*range(0, 41, 5), *range(50, 91, 5), 96, 97)),
        "first_row_id",
        "posts",
    ) == [(0, 9), (50, 9), (96, 2)]
    assert collect_sorted_tuples(
        ingest(make_posts(45)), "first_row_id", "ended_at", "posts"
    ) == [(0, at(hours=90), 19), (96, at(hours=97), 2)]


def count_records_read(spark, log_dir: Path, action) -> int:
    """Count the rows that the tasks of ``action`` read from files and caches, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


@pytest.mark.parametrize(
    "name, source",
    [("stream_posting_bursts", "posts"), ("stream_subreddit_totals", "submissions")],
)
def test_small_batch_does_not_rescan_history(spark, tmp_path, name, source):
    def make_row(row_id):
        timestamp = at(minutes=row_id)
        return (
            post(row_id, author=f"a{row_id % 500}", timestamp=timestamp)
            if source == "posts"
            else make_submission(row_id, f"p{row_id}")
        )

    ingest = make_stream_feeder(spark, tmp_path, get_entry_points()[name], source)
    history_size = 20_000
    ingest(map(make_row, range(history_size)))
    small_batch = map(make_row, range(2 * history_size, 2 * history_size + 10))
    assert (
        0
        < count_records_read(spark, tmp_path, lambda: ingest(small_batch))
        < history_size / 20
    )
