"""Keyword screening of listing records and the resulting per-community statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array, zero_if_null
from postvigil.functions.terms import contains_any, matched_terms
from postvigil.operators.listings import submission_text, latest_fetches
from postvigil.operators.sizing import broadcast_if_small, create_literal_df
from postvigil.wordlists import WatchTerms

TOP_KEYWORDS = 5


def screen_posts(
    submissions: DataFrame, keywords: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return each post's latest fetch with ``columns`` and the matched ``keywords`` that determine relevance."""
    return latest_fetches(
        submissions.withColumn("keywords", matched_terms(submission_text(), keywords)),
        "keywords",
        *columns,
    )


def is_relevant() -> Column:
    """Return whether a :func:`screen_posts` row matched at least one keyword."""
    return F.size("keywords") > 0


def filter_requested_communities(posts: DataFrame, requested: DataFrame) -> DataFrame:
    """Filter to rows whose ``subreddit`` was requested, ignoring case."""
    communities = broadcast_if_small(requested).select(
        F.lower("subreddit").alias("community")
    )
    return posts.join(
        communities, F.lower("subreddit") == F.col("community"), "left_semi"
    )


def with_requested_flag(posts: DataFrame, requested: DataFrame) -> DataFrame:
    """Add a ``requested`` flag indicating whether the row's ``subreddit`` was requested, ignoring case."""
    communities = (
        broadcast_if_small(requested)
        .select(F.lower("subreddit").alias("community"))
        .distinct()
    )
    joined = posts.join(communities, F.lower("subreddit") == F.col("community"), "left")
    return joined.withColumn("requested", F.col("community").isNotNull()).drop(
        "community"
    )


def post_metric_columns() -> dict[str, Column]:
    """Return per-post metrics to sum by community. Requires ``relevant``, ``likes`` and ``comments`` columns."""
    relevant = F.col("relevant").cast("long")
    return {
        "total_posts_found": F.lit(1).cast("long"),
        "relevant_posts": relevant,
        "total_likes": relevant * zero_if_null("likes"),
        "total_comments": relevant * zero_if_null("comments"),
    }


def with_rates(totals: DataFrame) -> DataFrame:
    """Add engagement per post found and the percentage of relevant posts; both are 0 if there are no posts."""

    def average_per_post(total: Column) -> Column:
        return zero_if_null(F.try_divide(total, F.col("total_posts_found")))

    return totals.withColumns(
        {
            "engagement_rate": average_per_post(
                F.col("total_likes") + F.col("total_comments")
            ),
            "relevance_rate": average_per_post(F.col("relevant_posts")) * 100,
        }
    )


def _aggregate_by_community(
    screened: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Sum ``metrics`` per lowercased ``community`` and collect one ``hits`` entry per matched keyword."""
    # Emit one row per keyword plus a null-term row for the post itself, so one pass aggregates both.
    terms = F.array_append("keywords", F.lit(None).cast("string"))
    exploded = screened.select(
        F.lower("subreddit").alias("community"),
        "fetch_id",
        F.explode(terms).alias("term"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    per_term = exploded.groupBy("community", "term").agg(
        F.count("*").alias("posts"),
        F.min("fetch_id").alias("first_fetch"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    is_total_row = F.isnull("term")
    return per_term.groupBy("community").agg(
        *(F.max(F.when(is_total_row, F.col(name))).alias(name) for name in metrics),
        F.collect_list(
            F.when(~is_total_row, F.struct("term", "posts", "first_fetch"))
        ).alias("hits"),
    )


def _deduplicate_requests(requested: DataFrame) -> DataFrame:
    return requested.groupBy(F.lower("subreddit").alias("community")).agg(
        F.min("ord").alias("ord"), F.min_by("subreddit", "ord").alias("subreddit")
    )


def compute_community_statistics(
    screened: DataFrame, requested: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Build the collection report in request order from :func:`screen_posts` rows with ``likes`` and ``comments``.

    Keyword ties are broken by earliest fetch, then by position in ``keywords``.
    """
    metrics = post_metric_columns()
    keyword_array = literal_array(keywords)

    def build_sort_key(hit: Column) -> Column:
        label = F.format_string("%s(%s)", hit.term, hit.posts).alias("label")
        return F.struct(
            -hit.posts,
            hit.first_fetch,
            F.array_position(keyword_array, hit.term),
            label,
        )

    top_keywords = F.slice(
        F.sort_array(F.transform("hits", build_sort_key)), 1, TOP_KEYWORDS
    )
    totals = _aggregate_by_community(
        screened.withColumn("relevant", is_relevant()), metrics
    )
    report = (
        _deduplicate_requests(requested)
        .join(totals, "community", "left")
        .fillna(0, list(metrics))
    )
    return (
        with_rates(report)
        .orderBy("ord")
        .select(
            "subreddit",
            *metrics,
            "engagement_rate",
            "relevance_rate",
            F.concat_ws(", ", top_keywords["label"]).alias("top_keywords"),
        )
    )


def count_posts_by_keyword(screened: DataFrame, requested: DataFrame) -> DataFrame:
    """Count posts per community and keyword, with their share of the community's posts and a ``requested`` flag."""
    return (
        _aggregate_by_community(screened, {"total": F.lit(1)})
        .join(_deduplicate_requests(requested), "community", "left")
        .select("community", "total", "ord", F.inline("hits"))
        .select(
            F.col("community").alias("subreddit"),
            "term",
            "posts",
            (F.col("posts") / F.col("total")).alias("share"),
            F.col("ord").isNotNull().alias("requested"),
        )
    )


def compute_run_counters(
    submissions: DataFrame, screened: DataFrame, requested: DataFrame
) -> DataFrame:
    """Return one row of funnel counts for a collection run, from records ingested to posts collected."""
    posts = screened.select(F.lower("subreddit").alias("community"), "keywords")
    is_requested = F.col("ord").isNotNull()
    counters = posts.join(
        _deduplicate_requests(broadcast_if_small(requested)), "community", "left"
    ).agg(
        F.count("*").alias("posts"),
        F.count_if(is_requested).alias("requested_posts"),
        F.count_if(is_requested & is_relevant()).alias("collected_posts"),
    )
    raw_counts = submissions.agg(
        F.struct(
            F.count("*").alias("records"), F.count_distinct("fetch_id").alias("fetches")
        )
    )
    return counters.withColumn("arrivals", raw_counts.scalar()).select(
        "arrivals.*", *counters.columns
    )


def count_filter_misses(submissions: DataFrame, terms: WatchTerms) -> DataFrame:
    """Count the posts matching each crisis term and how many of them the keyword filter would drop."""
    crisis_matches = matched_terms(submission_text(), terms.high).alias("held")
    is_missed = (F.size("held") > 0) & ~contains_any(submission_text(), terms.keyword)
    posts = latest_fetches(
        submissions.select("*", crisis_matches), "held", is_missed.alias("missed")
    )
    matches = posts.select(F.explode("held").alias("term"), "missed")
    crisis_terms = create_literal_df(
        submissions.sparkSession, zip(terms.high), "term string"
    )
    return (
        matches.unionByName(crisis_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.count("missed").alias("posts"), F.count_if("missed").alias("missed_posts")
        )
        .withColumn("missed_share", F.try_divide("missed_posts", "posts"))
    )
