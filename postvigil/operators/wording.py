"""Text analytics on posts: term co-occurrence, distinctive terms per risk level, and trending terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.columns import let, zero_if_null
from postvigil.functions.labels import HIGH_RISK
from postvigil.functions.terms import contains_any, matched_terms
from postvigil.functions.text import clean_text, content_words, index_terms, word_ngrams
from postvigil.operators.groups import count_cooccurrences, get_top_n_per_key, get_top_n
from postvigil.operators.series import days_window
from postvigil.operators.sizing import materialize
from postvigil.operators.tfidf import Vocabulary

# Sentinel term index added once to every post, so its count equals the number of posts.
_ALL_POSTS_SENTINEL = -1


def tokenize_for_phrases(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Clean, lowercase and tokenize text for phrase extraction."""
    return content_words(F.lower(clean_text(text)), stop_words)


def compute_term_cooccurrence(texts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Compute post counts and lift for each pair of ``terms`` that co-occur in a post."""
    total_posts = texts.agg(F.count("*").cast("double")).scalar()
    pairs = count_cooccurrences(
        texts.select(matched_terms("text", terms).alias("held")), "held"
    )
    lift = (
        F.col("both") * total_posts / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    return pairs.select("a", "b", "with_a", "with_b", "both", lift).toDF(
        "term_a", "term_b", "posts_a", "posts_b", "posts_both", "lift"
    )


def find_distinctive_terms(
    texts: DataFrame, vocabulary: Vocabulary, group_col: str, top_n: int = 25
) -> DataFrame:
    """Return the terms whose mean TF-IDF weight in each group most exceeds their mean in all other posts."""
    sentinel = F.struct(
        F.lit(0.0).alias("weight"),
        F.lit(_ALL_POSTS_SENTINEL).alias("index"),
        F.lit(1).alias("tf"),
    )
    totals = materialize(
        vocabulary.with_weights(texts)
        .select(group_col, F.inline(F.array_append("weights", sentinel)))
        .groupBy(group_col, "index")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("posts"))
    )
    term_window = Window.partitionBy("index")
    totals = totals.withColumns(
        {
            f"other_{c}": F.sum(c).over(term_window) - F.col(c)
            for c in ("weight", "posts")
        }
    )
    group_sizes = totals.filter(F.col("index") == _ALL_POSTS_SENTINEL).select(
        group_col, "posts", "other_posts"
    )
    mean_weight = F.col("weight") / F.col("posts")
    terms = (
        totals.filter(F.col("index") != _ALL_POSTS_SENTINEL)
        .drop("posts", "other_posts")
        .join(group_sizes, group_col)
        .select(
            group_col,
            vocabulary.term(F.col("index")).alias("term"),
            mean_weight.alias("mean_weight"),
            (
                mean_weight - zero_if_null(F.try_divide("other_weight", "other_posts"))
            ).alias("margin"),
        )
    )
    ranked = get_top_n_per_key(
        terms, [group_col], [F.round("margin", 12).desc(), "term"], top_n
    )
    return ranked.select(group_col, "rank", "term", "mean_weight", "margin")


def find_phrase_candidates(
    labelled_posts: DataFrame,
    crisis_terms: Sequence[str],
    stop_words: Sequence[str],
    top_n: int = 200,
) -> DataFrame:
    """Rank bigrams and trigrams by their odds of a high-risk ``label`` in posts with no known crisis term."""
    ngrams = let(
        tokenize_for_phrases("text", stop_words),
        lambda words: F.array_union(word_ngrams(words, 2), word_ngrams(words, 3)),
    )
    is_high_risk = F.col("label") == HIGH_RISK
    counts = (
        labelled_posts.filter(~contains_any("text", crisis_terms))
        .select("label", F.explode(ngrams).alias("phrase"))
        .groupBy("phrase")
        .agg(
            F.count_if(is_high_risk).alias("flagged_posts"),
            F.count_if(~is_high_risk).alias("other_posts"),
        )
        .filter(F.col("flagged_posts") >= 2)
        .withColumn("odds", (F.col("flagged_posts") + 1) / (F.col("other_posts") + 1))
    )
    return get_top_n(
        counts, [F.desc("odds"), F.desc("flagged_posts"), "phrase"], top_n
    ).select("rank", *counts.columns)


def find_trending_terms(
    texts: DataFrame,
    stop_words: Sequence[str],
    baseline_weeks: int = 4,
    top_n: int = 20,
) -> DataFrame:
    """Return each week's top terms by growth in post count relative to the preceding ``baseline_weeks``."""
    baseline_days = 7 * baseline_weeks
    week = utc.week().alias("week")

    def count_with_baseline(df: DataFrame, *keys: str) -> DataFrame:
        baseline_posts = zero_if_null(
            F.sum("posts").over(days_window(keys, "week", -baseline_days, -1))
        )
        return (
            df.groupBy(*keys, "week")
            .agg(F.count("*").alias("posts"))
            .withColumn("earlier_posts", baseline_posts)
        )

    growth = (F.col("posts") + 1) / (F.col("earlier_posts") + 1)
    # The unpartitioned window is safe because there is only one row per week.
    weekly_volumes = (
        count_with_baseline(texts.select(week))
        .withColumn("age", F.datediff("week", F.min("week").over(Window.partitionBy())))
        .filter(F.col("age") >= baseline_days)
        .select("week", growth.alias("volume_rise"))
    )
    post_terms = texts.select(
        week, F.explode(F.array_distinct(index_terms("text"))).alias("term")
    )
    counts = count_with_baseline(
        post_terms.filter(~F.col("term").isin(*stop_words)), "term"
    ).filter(F.col("posts") >= 3)
    ranked = get_top_n_per_key(
        counts, ["week"], [growth.desc(), F.desc("posts"), "term"], top_n
    ).join(weekly_volumes, "week")
    return ranked.select(
        "week",
        "rank",
        "term",
        "posts",
        "earlier_posts",
        (growth / F.col("volume_rise")).alias("lift"),
    )
