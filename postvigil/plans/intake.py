"""Ingestion queries over raw listing records and exported files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators import listings, screening
from postvigil.operators.sizing import spread
from postvigil.sources import landing
from postvigil.sources.tables import TableReader


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated fetches in the post schema, with defaults for missing values."""
    submissions = TableReader(spark, data_dir).read("submissions")
    return listings.deduplicate_fetches(
        submissions.select("fetch_id", *listings.post_columns())
    )


def listing_top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[str] = tuple(listings.HORIZONS),
    limit: int = listings.LISTING_LIMIT,
) -> DataFrame:
    """Return each subreddit's top-scoring posts for the last hour, day, week, month, year and all time."""
    return listings.get_top_listings(
        TableReader(spark, data_dir).read("submissions"), horizons, limit
    ).drop("fetch_id")


def relevant_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts from any subreddit that contain a watchlist keyword, with the matched keywords."""
    reader = TableReader(spark, data_dir)
    screened = screening.screen_posts(
        spread(reader.read("submissions")), reader.watch_terms.keyword, "subreddit"
    )
    return screened.filter(screening.is_relevant()).select(
        "id",
        "subreddit",
        F.array_join("keywords", ", ").alias("keywords"),
        F.size("keywords").alias("keyword_count"),
    )


def keyword_counts_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per subreddit and keyword to identify subreddits worth collecting."""
    reader = TableReader(spark, data_dir)
    screened = screening.screen_posts(
        spread(reader.read("submissions")), reader.watch_terms.keyword, "subreddit"
    )
    return screening.count_posts_by_keyword(screened, reader.requested())


def collection_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records before and after dropping duplicates, older fetches, unrequested subreddits and off-topic posts."""
    reader = TableReader(spark, data_dir)
    submissions = reader.read("submissions")
    screened = screening.screen_posts(
        spread(submissions), reader.watch_terms.keyword, "subreddit"
    )
    return screening.compute_run_counters(submissions, screened, reader.requested())


def keyword_filter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crisis term, count the posts that the keyword filter drops before classification."""
    reader = TableReader(spark, data_dir)
    return screening.count_filter_misses(
        spread(reader.read("submissions")), reader.watch_terms
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth rate of likes and comments for each post fetched more than once."""
    return listings.engagement_growth(TableReader(spark, data_dir).read("submissions"))


def post_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exported file's parse status, record count and missing text columns."""
    return landing.audit_files(
        landing.parse_files(
            spread(TableReader(spark, data_dir).read("post_files"), "file_id")
        )
    )
