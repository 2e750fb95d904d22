"""Backtest candidate crisis terms against the archive before adding them to the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.labels import HIGH_RISK
from postvigil.functions.text import word_ngrams
from postvigil.operators.risk import get_latest_labels
from postvigil.operators.term_join import TermIndex, repartition_by_text_size
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.scratch import Scratch

CANDIDATE_NGRAM_SIZES = (2, 3)

_WORD_PATTERN = r"[\p{L}[\p{N}[_']]]++"


def backtest_candidate_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    terms_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match any number of candidate terms against the archive and report match counts and precision per term.

    Candidates come from the ``term`` column of the Parquet table at ``terms_path``. If omitted, all bigrams and
    trigrams in training posts labelled high-risk are used and written to ``candidate_terms.parquet``.

    For each term, ``term_backtest.parquet`` reports the matching ``posts``, the ``new_posts`` among them that match no
    existing crisis term, and the precision on the test set.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "backtest")
    with Scratch(spark) as scratch:
        labels_df = scratch.store(get_latest_labels(archive.read("post_reviews")))
        posts_df = archive.texts(archive.high_risk).join(labels_df, "row_id", "left")
        if terms_path:
            terms_df = spark.read.parquet(terms_path)
        else:
            high_risk_train_df = posts_df.filter(
                (F.col("fold") == "train") & (F.col("label") == HIGH_RISK)
            )
            terms_df = write_table(
                candidate_phrases(high_risk_train_df),
                f"{run_dir}/candidate_terms.parquet",
            )
        return write_table(
            backtest(posts_df, TermIndex(terms_df, scratch)),
            f"{run_dir}/term_backtest.parquet",
        )


def candidate_phrases(texts_df: DataFrame) -> DataFrame:
    """Extract distinct lowercased n-grams from ``text`` as ``term``. Their words must be separated by single spaces."""
    segments = F.regexp_extract_all(
        F.lower("text"), F.lit(f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"), 0
    )
    ngrams = F.concat(
        *(word_ngrams(F.split("stretch", " "), n) for n in CANDIDATE_NGRAM_SIZES)
    )
    return (
        texts_df.select(F.explode(segments).alias("stretch"))
        .select(F.explode(ngrams).alias("term"))
        .distinct()
    )


def backtest(posts_df: DataFrame, index: TermIndex) -> DataFrame:
    """Compute metrics for each term in ``index``. ``posts_df`` must include ``high_risk``, ``label`` and ``fold``."""
    is_test = F.col("fold").eqNullSafe("test")
    conditions = {
        "posts": F.lit(True),
        "new_posts": ~F.col("high_risk"),
        "test_posts": is_test,
        "test_high_risk": is_test & (F.col("label") == HIGH_RISK),
    }
    # Unvetted candidates include very common phrases, so a post's matches take more space than its text.
    matches_df = index.matches(
        repartition_by_text_size(
            posts_df.withColumns(conditions).select("row_id", "text", *conditions)
        )
    )
    counts_df = matches_df.groupBy("term").agg(
        *(F.count_if(metric).alias(metric) for metric in conditions)
    )
    report_df = index.terms.join(counts_df, "term", "left").fillna(0)
    return report_df.withColumn(
        "test_precision", F.try_divide("test_high_risk", "test_posts")
    )
