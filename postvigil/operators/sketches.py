"""Approximate aggregations using mergeable sketches. Each task emits a fixed-size sketch instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.labels import has_known_author
from postvigil.operators.groups import ALL, sum_per_key, with_subtotal_rows
from postvigil.operators.sizing import create_literal_df, materialize
from postvigil.operators.wording import tokenize_for_phrases

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (50, 90, 99)

# A frequent-items sketch has a load factor of 0.75, and its error is at most 3.5 / slots of its input count.
SKETCH_SLOTS = 1 << 17
TRACKED_PHRASES = SKETCH_SLOTS * 3 // 4
PHRASE_ERROR = 3.5 / SKETCH_SLOTS
SKETCH_GROUPS = 1024


def estimate_distinct_authors(flagged_posts: DataFrame) -> DataFrame:
    """Estimate distinct authors, and those with a ``high_risk`` post, per subreddit and month with all subtotals.

    Subtotals are unions of the finest-grained sketches, so every post is hashed once.
    """
    # Hash the name first, because the sketch would skip an empty string.
    author_hash = F.xxhash64("author")
    metrics = {
        "authors": author_hash,
        "high_risk_authors": F.when(F.col("high_risk"), author_hash),
    }
    sketches = (
        flagged_posts.filter(has_known_author())
        .groupBy("subreddit", utc.month_label().alias("month"))
        .agg(
            *(
                F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
                for name, value in metrics.items()
            )
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metrics
    ]
    grand_total = create_literal_df(
        flagged_posts.sparkSession, [(ALL, ALL)], "subreddit string, month string"
    )
    cube = with_subtotal_rows(sketches, grand_total.columns).unionByName(
        grand_total, allowMissingColumns=True
    )
    return cube.groupBy(*grand_total.columns).agg(*estimates)


def estimate_engagement_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of likes and comments per subreddit, with a rank error of at most 1 / ``accuracy``."""
    values = posts.unpivot(
        "subreddit", ["likes", "comments"], "metric", "value"
    ).dropna(subset="value")
    summaries = values.groupBy("subreddit", "metric").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", [p / 100 for p in percentiles], accuracy).alias(
            "estimates"
        ),
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return summaries.select("*", exploded).select(
        "subreddit", "metric", "percentile", "value_count", "estimate"
    )


def estimate_frequent_phrases(
    texts: DataFrame, stop_words: Sequence[str], min_share: float = 0.0005
) -> DataFrame:
    """Find bigrams that account for roughly ``min_share`` or more of all bigrams, using frequent-items sketches.

    The long tail of rare phrases is never shuffled. Each group of partitions has its own sketch. These are read in
    parallel and their estimates summed, so the combined error is at most ``PHRASE_ERROR`` of the total.
    The threshold is lowered by that margin, so no phrase above ``min_share`` is missed.
    """
    words = texts.select(tokenize_for_phrases("text", stop_words).alias("words"))
    bigrams = (
        words.select("*", F.posexplode_outer("words").alias("pos", "word"))
        .filter("pos > 0")
        .select(
            F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("group"),
            F.concat_ws(" ", F.get("words", F.col("pos") - 1), "word").alias("phrase"),
        )
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", "phrase", F.lit(TRACKED_PHRASES)
    )
    estimates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(TRACKED_PHRASES)
    )
    sketches = materialize(
        bigrams.groupBy("group").agg(sketch.alias("sketch"), F.count("*").alias("seen"))
    )
    return (
        sum_per_key(
            sketches.select(F.inline(estimates).alias("phrase", "occurrences")),
            ["phrase"],
        )
        .withColumn("total", sketches.agg(F.sum("seen")).scalar())
        .filter(F.col("occurrences") >= (min_share - PHRASE_ERROR) * F.col("total"))
    )
