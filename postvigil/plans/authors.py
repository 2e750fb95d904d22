"""Aggregate author queries. Deleted and unknown accounts are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postvigil.operators import authors, sketches
from postvigil.plans.archive import Archive, deduplicate_posts
from postvigil.sources.tables import TableReader


def author_risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk level transitions between an author's consecutive posts, aggregated over all authors."""
    return authors.compute_risk_transitions(
        deduplicate_posts(
            Archive(spark, data_dir).levels("post_id", "author", "timestamp")
        )
    )


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention by weekly cohort and by whether the first post was high-risk."""
    return authors.compute_cohort_retention(
        Archive(spark, data_dir).flagged("author", "timestamp")
    )


def subreddit_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author overlap between subreddits."""
    return authors.compute_community_overlap(TableReader(spark, data_dir).read("posts"))


def subreddit_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subreddits as destinations in the flow of authors between subreddits."""
    posts = (
        TableReader(spark, data_dir)
        .read("posts")
        .select("row_id", "post_id", "author", "timestamp", "subreddit")
    )
    return authors.compute_community_flow(deduplicate_posts(posts))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors of all posts and of high-risk posts, per subreddit and month and overall."""
    return sketches.estimate_distinct_authors(
        Archive(spark, data_dir).flagged("author", "subreddit", "timestamp")
    )
