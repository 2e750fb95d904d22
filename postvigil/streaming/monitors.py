"""Incrementally updated views of the post archive. See :class:`StreamRun` for the ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions import labels, utc
from postvigil.functions.engagement import heat_weight
from postvigil.functions.terms import matched_terms
from postvigil.operators.groups import sum_per_key, deduplicate_by_key
from postvigil.operators.risk import score_posts
from postvigil.plans.archive import Archive
from postvigil.sources.scratch import Scratch
from postvigil.streaming.bursts import BurstTables
from postvigil.streaming.runner import StreamRun


def stream_daily_risk_counts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Classify incoming posts and maintain counts per day, community and risk level.

    The counts are additive, so each batch writes only its partial counts and the stream is stateless.
    """
    run = StreamRun(spark, data_dir, "daily_risk", **options)
    archive = Archive(spark, data_dir, run.source("posts"))
    keys = ["day", "subreddit", "risk_level"]
    counts = run.table(
        "counts",
        "day date, subreddit string, risk_level string, posts long, negative_posts long",
        lambda df: sum_per_key(df, keys),
    )

    def write_batch(texts: DataFrame, batch_id: int) -> None:
        scored = score_posts(texts, archive.watch_terms, archive.lexicon)
        negative_count = F.count_if(F.col("sentiment") == labels.NEGATIVE).alias(
            "negative_posts"
        )
        counts.merge(
            batch_id,
            scored.groupBy(*keys).agg(F.count("*").alias("posts"), negative_count),
        )

    run.for_each_batch(archive.texts(utc.day().alias("day"), "subreddit"), write_batch)
    return counts.read()


def stream_keyword_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: str = "24 hours",
    step: str = "6 hours",
    **options,
) -> DataFrame:
    """Count the distinct posts that contain each keyword, over sliding event-time windows."""
    run = StreamRun(spark, data_dir, "keyword_windows", **options)
    archive = Archive(spark, data_dir, run.source("posts"))
    matches = archive.texts("post_id", "timestamp").select(
        "post_id",
        "timestamp",
        F.explode(matched_terms("text", archive.watch_terms.keyword)).alias("term"),
    )
    keys = ["window_start", "window_end", "term"]
    windowed = matches.withColumn("window", F.window("timestamp", length, step))
    window_posts = windowed.select(
        "window.start", "window.end", "term", "post_id"
    ).toDF(*keys, "post_id")
    counts = (
        deduplicate_by_key(window_posts, window_posts.columns)
        .groupBy(*keys)
        .agg(F.count("*").alias("posts"))
    )
    return run.upsert(counts, "counts", keys)


def stream_location_heat(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain a live heat map of mention counts and engagement weight per day and location."""
    run = StreamRun(spark, data_dir, "location_heat", **options)
    keys = ["day", "location", "latitude", "longitude"]
    heat = run.table(
        "heat",
        "day date, location string, latitude double, longitude double, mentions long, heat_units long",
        lambda df: sum_per_key(df, keys),
    )

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        with Scratch(spark):
            points = Archive(spark, data_dir, posts).points(utc.day().alias("day"))
            heat.merge(
                batch_id, points.select(*keys, F.lit(1).alias("mentions"), "heat_units")
            )

    run.for_each_batch(run.source("posts"), write_batch)
    return heat.read().select(
        *keys, "mentions", heat_weight(F.col("heat_units")).alias("heat_weight")
    )


def stream_posting_bursts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain each author's posting bursts and their high-risk post counts. The result omits author names.

    A late post can extend a burst or merge two, which session windows only allow within a watermark. Instead, each
    batch recomputes the bursts around its own posts and writes tombstones for stored bursts that no longer exist.
    """
    run = StreamRun(spark, data_dir, "bursts", **options)
    archive = Archive(spark, data_dir, run.source("posts"))
    posts = archive.flagged("post_id", "author", "timestamp").filter(
        labels.has_known_author()
    )
    tables = BurstTables(run, posts)
    run.for_each_batch(posts, tables.merge)
    return tables.read()


def stream_review_deadlines(
    spark: SparkSession, data_dir: str, *, hours: int = 24, lanes: int = 4, **options
) -> DataFrame:
    """Join high-risk posts to their reviews and flag those not reviewed within ``hours``.

    Either side may arrive first. The join key is salted to mitigate skew from heavily reviewed posts: each post is
    replicated across ``lanes`` salt buckets and each review is hashed to one. Don't change ``lanes`` across restarts.
    """
    run = StreamRun(spark, data_dir, "review_deadlines", **options)
    posts = (
        Archive(spark, data_dir, run.source("posts"))
        .flagged("subreddit", "timestamp")
        .filter("high_risk")
    )
    reviews = deduplicate_by_key(
        run.source("post_reviews").select("review_id", "row_id", "reviewed_at"),
        ["review_id"],
    )
    timely_reviews = (
        posts.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        .join(
            reviews.withColumn("lane", F.pmod(F.hash("review_id"), F.lit(lanes))),
            ["row_id", "lane"],
        )
        .filter(utc.hours_between("timestamp", "reviewed_at").between(0, hours))
        .select("row_id", "subreddit", F.col("reviewed_at").alias("first_reviewed_at"))
    )
    events = timely_reviews.unionByName(
        posts.select("row_id", "subreddit"), allowMissingColumns=True
    ).withColumn("timely_reviews", F.col("first_reviewed_at").isNotNull().cast("long"))
    agg_exprs = F.sum("timely_reviews").alias("timely_reviews"), F.min(
        "first_reviewed_at"
    ).alias("first_reviewed_at")
    deadlines = run.merge(
        events,
        "deadlines",
        lambda df: df.groupBy("row_id", "subreddit").agg(*agg_exprs),
    )
    return deadlines.withColumn("overdue", F.col("timely_reviews") == 0)
