"""Add new terms to the watch lists and rescore the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.labels import HIGH_RISK
from postvigil.jobs.backtest import candidate_phrases
from postvigil.operators.risk import get_latest_labels
from postvigil.operators.term_join import TermIndex, repartition_by_text_size
from postvigil.operators.term_lists import (
    merge_term_lists,
    score_by_term_lists,
    drop_texts_with_terms,
)
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.scratch import Scratch

# Minimum support (matching labelled posts) and precision (percent labelled high-risk) to adopt a phrase.
MIN_POSTS, MIN_PERCENT = 5, 80


def adopt_watch_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    terms_path: str | None = None,
    min_posts: int = MIN_POSTS,
    min_percent: int = MIN_PERCENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Add terms to the watch lists and return each post's previous and updated risk level.

    New terms come from the ``list_name`` and ``term`` columns of the Parquet table at ``terms_path``. If omitted,
    crisis phrases are mined from training posts that match no existing crisis term (see :func:`confirmed_phrases`).
    Neither the existing lists nor the new terms are collected to the driver, so both can be arbitrarily large.

    Writes the updated ``watch_lists.parquet`` and the returned ``rated_posts.parquet``. ``level_moves.parquet``
    counts the posts for each risk level transition, including how many are test posts labelled high-risk.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "adopt")
    with Scratch(spark) as scratch:
        labels_df = scratch.store(
            get_latest_labels(archive.read_optional("post_reviews"))
        )
        if terms_path:
            new_terms_df = spark.read.parquet(terms_path)
        else:
            train_df = archive.texts().join(
                labels_df.filter(F.col("fold") == "train"), "row_id"
            )
            unmatched_df = drop_texts_with_terms(
                train_df,
                archive.watch_lists.filter(F.col("list_name") == "high"),
                scratch,
            )
            new_terms_df = confirmed_phrases(
                scratch.store(unmatched_df), min_posts, min_percent, scratch
            )
        watch_lists_df = write_table(
            merge_term_lists(archive.watch_lists, new_terms_df),
            f"{run_dir}/watch_lists.parquet",
        )
        scored_df = score_by_term_lists(
            archive.texts(), watch_lists_df, archive.lexicon, scratch
        )
        scored_df = write_table(scored_df, f"{run_dir}/rated_posts.parquet")
        write_table(level_moves(scored_df, labels_df), f"{run_dir}/level_moves.parquet")
    return scored_df


def confirmed_phrases(
    labelled_df: DataFrame, min_posts: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return phrases from high-risk posts that meet the support and precision thresholds, as ``high`` list entries.

    A phrase must match at least ``min_posts`` labelled posts, of which at least ``min_percent`` percent are high-risk.
    """
    is_high_risk = F.col("label") == HIGH_RISK
    index = TermIndex(candidate_phrases(labelled_df.filter(is_high_risk)), scratch)
    matches_df = index.matches(
        repartition_by_text_size(labelled_df.select("row_id", "text", "label"))
    )
    counts_df = matches_df.groupBy("term").agg(
        F.count("*").alias("posts"), F.count_if(is_high_risk).alias("confirmed")
    )
    meets_thresholds = (F.col("posts") >= min_posts) & (
        100 * F.col("confirmed") >= min_percent * F.col("posts")
    )
    return counts_df.filter(meets_thresholds).select(
        F.lit("high").alias("list_name"), "term"
    )


def level_moves(scored_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Count posts, test posts and test posts labelled high-risk per ``former_level`` to ``risk_level`` transition."""
    joined_df = scored_df.join(
        labels_df.filter(F.col("fold") == "test"), "row_id", "left"
    )
    return joined_df.groupBy("former_level", "risk_level").agg(
        F.count("*").alias("posts"),
        F.count("fold").alias("test_posts"),
        F.count_if(F.col("label") == HIGH_RISK).alias("test_high_risk"),
    )
