"""Time series queries for risk levels and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postvigil.operators import trends
from postvigil.plans.archive import Archive, deduplicate_posts


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk levels and sentiment by subreddit and day, including days without posts."""
    return trends.daily_risk(Archive(spark, data_dir).rated("subreddit", "timestamp"))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-risk posts by hour of week to help plan support staffing."""
    return trends.aggregate_by_hour_of_week(
        Archive(spark, data_dir).flagged("timestamp")
    )


def keyword_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist keyword's weekly share of posts."""
    archive = Archive(spark, data_dir)
    return trends.compute_weekly_keyword_trends(
        archive.texts("timestamp"), archive.watch_terms.keyword
    )


def high_risk_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each subreddit's high-risk post count against a trailing four-week baseline."""
    return trends.detect_spikes(
        deduplicate_posts(
            Archive(spark, data_dir).flagged("post_id", "subreddit", "timestamp")
        )
    )


def risk_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the largest sustained shift in each subreddit's high-risk post rate."""
    return trends.detect_change_points(
        Archive(spark, data_dir).flagged("subreddit", "timestamp")
    )
