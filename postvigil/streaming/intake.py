"""Streaming ingestion of listing records and exported files. See :class:`StreamRun` for the ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array
from postvigil.functions.terms import contains_any, matched_terms
from postvigil.functions.text import cleaned_content, full_text
from postvigil.operators import listings, screening
from postvigil.operators.groups import get_latest_per_key
from postvigil.operators.listings import FETCH_ORDER, submission_text
from postvigil.operators.sizing import cached
from postvigil.sources import landing
from postvigil.streaming.latest import sum_latest
from postvigil.streaming.runner import StreamRun


def stream_collect_posts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Filter and clean incoming listing records, and append each relevant fetch exactly once."""
    run = StreamRun(spark, data_dir, "collected", **options)
    relevant = run.source("submissions").filter(
        contains_any(submission_text(), run.tables.watch_terms.keyword)
    )
    posts = screening.filter_requested_communities(
        relevant, run.tables.requested()
    ).select("fetch_id", *listings.post_columns())
    cleaned = listings.deduplicate_fetches(
        posts.drop("author", "permalink", "url")
    ).select(
        "fetch_id",
        "post_id",
        "timestamp",
        "subreddit",
        "likes",
        "comments",
        cleaned_content(full_text(), run.tables.stop_words.cleaning).alias(
            "cleaned_content"
        ),
    )
    return run.append(cleaned, "posts")


def stream_post_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert records from incoming export files into a table of the latest record per post.

    Unreadable files are quarantined in the ``unreadable_files`` table and don't fail the stream.
    """
    run = StreamRun(spark, data_dir, "landed_files", **options)
    parsed = landing.parse_files(run.source("post_files"))
    order_cols = ["landed_at", "file_id", "record_no"]
    value_cols = ["timestamp", "title", "content", "likes", "comments", "subreddit"]

    def extract_posts(files: DataFrame) -> DataFrame:
        return (
            landing.records(files, "landed_at")
            .select("post_id", *order_cols, *value_cols)
            .dropna(subset="post_id")
        )

    posts = run.table(
        "posts",
        extract_posts(parsed).schema,
        lambda df: get_latest_per_key(df, ["post_id"], order_cols),
    )
    quarantine = run.table("unreadable_files", landing.unreadable(parsed).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files:
            posts.merge(batch_id, extract_posts(files))
            quarantine.merge(batch_id, landing.unreadable(files))

    run.for_each_batch(parsed, write_batch)
    return posts.read().select("post_id", "file_id", *value_cols)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Raise one alert per post once a fetch contains crisis terms, and update it on later edits.

    Posts without crisis terms also keep state, to distinguish a late high-risk fetch from the post's latest fetch.
    """
    run = StreamRun(spark, data_dir, "alerts", **options)
    crisis_terms = run.tables.watch_terms.high
    matches = run.source("submissions").select(
        "id",
        *FETCH_ORDER,
        F.explode_outer(matched_terms(submission_text(), crisis_terms)).alias("term"),
    )
    is_match = F.col("term").isNotNull()
    seen_at = F.when(is_match, F.col("fetched_at"))
    posts = matches.groupBy("id").agg(
        F.min(seen_at).alias("first_seen_at"),
        F.max(seen_at).alias("last_seen_at"),
        F.array_join(
            F.array_intersect(literal_array(crisis_terms), F.collect_set("term")), ", "
        ).alias("terms"),
        F.max_by(is_match, F.struct(*FETCH_ORDER)).alias("still_high_risk"),
    )
    return run.upsert(posts.dropna(subset="first_seen_at"), "alerts", ["id"])


def stream_subreddit_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain running statistics per community. A newer fetch of a post retracts the older fetch's contribution."""
    run = StreamRun(spark, data_dir, "community_totals", **options)
    metrics = screening.post_metric_columns()
    fetches = (
        run.source("submissions")
        .withColumnsRenamed({"score": "likes", "num_comments": "comments"})
        .withColumn(
            "relevant", contains_any(submission_text(), run.tables.watch_terms.keyword)
        )
        .withColumns({"subreddit": F.lower("subreddit"), **metrics})
        .select("id", *FETCH_ORDER, "subreddit", *metrics)
    )
    totals = sum_latest(run, fetches, "id", FETCH_ORDER, "subreddit")
    return screening.with_rates(totals.filter(F.col("total_posts_found") > 0))
