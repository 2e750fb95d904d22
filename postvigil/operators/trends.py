"""Risk and keyword trends over time. Posts are aggregated per period before any window function is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import labels, utc
from postvigil.functions.columns import literal_array, zero_if_null
from postvigil.functions.terms import matched_terms
from postvigil.operators.groups import get_top_n_per_key
from postvigil.operators.series import days_window, fill_missing_periods, rolling_ratio
from postvigil.operators.sizing import materialize


def _risk_count_aggs() -> list[Column]:
    return [
        F.count("high_risk").alias("posts"),
        F.count_if("high_risk").alias("high_risk_posts"),
    ]


def daily_risk(scored_posts: DataFrame) -> DataFrame:
    """Aggregate posts, risk levels and sentiment per subreddit and day, with a rolling 7-day high-risk share."""
    daily_stats = scored_posts.groupBy("subreddit", utc.day().alias("day")).agg(
        F.count("*").alias("posts"),
        *labels.level_counts(labels.HIGH_RISK, labels.MODERATE_CONCERN),
        F.avg("compound").alias("mean_compound"),
    )
    window_7d = days_window(["subreddit"], "day", -6, 0)
    return (
        fill_missing_periods(daily_stats, ["subreddit"], "day", 1)
        .fillna(0, ["posts", "high_risk", "moderate_concern"])
        .withColumn(
            "high_risk_share_7d", rolling_ratio("high_risk", "posts", window_7d)
        )
    )


def aggregate_by_hour_of_week(flagged_posts: DataFrame) -> DataFrame:
    """Count posts and ``high_risk`` posts for each of the week's 168 hours, with the lift over the overall share."""
    hours = flagged_posts.sparkSession.range(7 * 24, numPartitions=1).toDF("slot")
    posts = flagged_posts.select(
        (F.weekday(utc.day()) * 24 + utc.hour()).alias("slot"), "high_risk"
    )
    hourly_counts = (
        posts.unionByName(hours, allowMissingColumns=True)
        .groupBy("slot")
        .agg(*_risk_count_aggs())
    )
    share = F.try_divide("high_risk_posts", "posts")
    global_window = Window.partitionBy()
    return hourly_counts.select(
        (F.col("slot") / 24 + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        "posts",
        "high_risk_posts",
        share.alias("high_risk_share"),
        F.try_divide(
            share, rolling_ratio("high_risk_posts", "posts", global_window)
        ).alias("lift"),
    )


def compute_weekly_keyword_trends(
    texts: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Count matching posts per keyword and week, with their share of the week's posts and week-over-week growth."""
    combinations = texts.groupBy(
        utc.week().alias("week"), matched_terms("text", keywords).alias("held")
    ).count()
    match_count = F.when(F.array_contains("held", F.col("term")), F.col("count"))
    weekly_counts = (
        combinations.withColumn("term", F.explode(literal_array(keywords)))
        .groupBy("term", "week")
        .agg(F.sum(match_count).alias("posts"), F.sum("count").alias("all_posts"))
    )
    prev_posts = F.lag("posts").over(Window.partitionBy("term").orderBy("week"))
    return (
        fill_missing_periods(weekly_counts, ["term"], "week", 7)
        .fillna(0, "posts")
        .select(
            "term",
            "week",
            "posts",
            F.try_divide("posts", "all_posts").alias("share"),
            F.try_divide(F.col("posts") - prev_posts, prev_posts).alias("growth"),
        )
    )


def detect_spikes(
    flagged_posts: DataFrame, baseline_days: int = 28, min_z: float = 3.0
) -> DataFrame:
    """Find days when a subreddit's ``high_risk`` count has a z-score of at least ``min_z`` against preceding days."""
    daily_counts = materialize(
        flagged_posts.groupBy("subreddit", utc.day().alias("day")).agg(
            *_risk_count_aggs()
        )
    )
    count = F.col("high_risk_posts")
    baseline = days_window(["subreddit"], "day", -baseline_days, -1)
    # Missing days count as 0, so mean and variance are computed from sums. Decimals keep the subtraction exact.
    decimal_count = count.cast("decimal(13, 0)")
    total = zero_if_null(F.sum(decimal_count).over(baseline)).cast("decimal(18, 0)")
    scaled_variance = (
        baseline_days
        * zero_if_null(F.sum(decimal_count * decimal_count).over(baseline))
        - total * total
    )
    z_score = (count - F.col("baseline_mean")) / F.greatest("baseline_sd", F.lit(1.0))
    first_day = daily_counts.agg(F.min("day")).scalar()
    return (
        daily_counts.select(
            "subreddit",
            "day",
            count,
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
        .withColumn("z_score", F.round(z_score, 6))
        .filter(
            (F.col("z_score") >= min_z)
            & (F.datediff("day", first_day) >= baseline_days)
        )
    )


def detect_change_points(flagged_posts: DataFrame, min_posts: int = 10) -> DataFrame:
    """Find the day per subreddit with the largest size-weighted difference in high-risk share before and after."""
    daily_counts = flagged_posts.groupBy(
        "subreddit", utc.day().alias("change_day")
    ).agg(*_risk_count_aggs())
    subreddit_window = Window.partitionBy("subreddit")
    preceding_window = subreddit_window.orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_counts = {}
    for name in ("posts", "high_risk_posts"):
        split_counts[f"{name}_before"] = F.sum(name).over(preceding_window)
        split_counts[f"{name}_after"] = F.sum(name).over(subreddit_window) - F.sum(
            name
        ).over(preceding_window)
    posts_before = F.col("posts_before")
    posts_after = F.col("posts_after")
    size_weight = F.sqrt(
        posts_before.cast("double") * posts_after / (posts_before + posts_after)
    )
    splits = (
        daily_counts.withColumns(split_counts)
        .filter((posts_before >= min_posts) & (posts_after >= min_posts))
        .select(
            "subreddit",
            "change_day",
            posts_before,
            posts_after,
            (F.col("high_risk_posts_before") / posts_before).alias("share_before"),
            (F.col("high_risk_posts_after") / posts_after).alias("share_after"),
        )
        .withColumn(
            "strength",
            F.abs(F.col("share_after") - F.col("share_before")) * size_weight,
        )
    )
    return get_top_n_per_key(
        splits, ["subreddit"], [F.round("strength", 9).desc(), "change_day"], 1
    ).drop("rank")
