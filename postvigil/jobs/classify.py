"""Classification job: compute sentiment, term matches, top terms and a risk level for every post."""

from __future__ import annotations

import functools
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.labels import LEVEL_COLUMNS
from postvigil.jobs.transfer import load_landing_files
from postvigil.operators import risk
from postvigil.operators.groups import ALL
from postvigil.operators.sizing import cached, spread
from postvigil.sources.files import validate_format, write_files, write_reports
from postvigil.sources.folders import make_run_path, make_run_timestamp
from postvigil.sources.posts import (
    load_posts,
    create_empty_unreadable_df,
    raise_if_unreadable,
)
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader

_SENTIMENT_PROPORTIONS = ("pos", "neg", "neu")


class ClassificationResult(NamedTuple):
    """Run outputs: the classified ``posts``, the four ``statistics`` tables by name, and the ``unreadable`` files."""

    posts: DataFrame
    statistics: dict[str, DataFrame]
    unreadable: DataFrame


def classify_with_statistics(
    reader: TableReader,
    input_path: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
    strict: bool = False,
) -> ClassificationResult:
    """Classify the archive, or the file or directory of posts at ``input_path``, and return all written outputs.

    Unreadable files are skipped and recorded in ``unreadable_files``. If ``strict`` is set, they fail the run
    before any output is written.
    """
    file_format = validate_format(file_format)
    spark = reader.spark
    run_dir = output_dir or make_run_path(spark, "classify")
    suffix = f"_{make_run_timestamp()}"
    if not input_path:
        return write_classification(
            reader, spread(reader.read("posts"), "row_id"), run_dir, file_format, suffix
        )
    with Scratch(spark):
        posts_df, unreadable_df = load_posts(spark, input_path)
        if strict:
            raise_if_unreadable(unreadable_df)
        result = write_classification(reader, posts_df, run_dir, file_format, suffix)
        if unreadable_df.isEmpty():
            return result
        return result._replace(
            unreadable=write_files(
                unreadable_df, f"{run_dir}/unreadable_files{suffix}.csv"
            )
        )


def classify_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the archive, or the posts at ``input_path``, and write them with their statistics.

    Returns the classification columns; the output files also include all input columns. Any unreadable input file
    fails the whole run.
    """
    result = classify_with_statistics(
        TableReader(spark, data_dir), input_path, file_format, output_dir, strict=True
    )
    return result.posts.select(
        "row_id",
        "post_id",
        "subreddit",
        "full_text",
        "compound_score",
        "sentiment",
        "high_risk_matches",
        "moderate_concern_matches",
        "top_terms",
        "risk_level",
    )


def classify_post_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the records from all exported files in one batch and write them as JSON.

    Unreadable files are skipped and recorded in ``unreadable_files``.
    """
    return _classify_landing_files(
        spark, data_dir, landing_dir, output_dir
    ).posts.select(
        "file_id",
        "record_no",
        F.nullif("post_id", F.lit("")).alias("post_id"),
        *(f"{polarity}_score" for polarity in _SENTIMENT_PROPORTIONS),
        "compound_score",
        "sentiment",
        "top_terms",
        "risk_level",
    )


def classification_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the exported files, or the posts at ``input_path``, and return the union of the four statistics tables.

    The result is in long format: each row has the ``posts`` count for one cell of a ``statistic``. ``label`` is a
    sentiment or a community. If a table has no label or ``risk_level`` dimension, that column is set to ``(all)``.
    Unreadable files are skipped and recorded in ``unreadable_files``.
    """
    if input_path:
        result = classify_with_statistics(
            TableReader(spark, data_dir), input_path, output_dir=output_dir
        )
    else:
        result = _classify_landing_files(spark, data_dir, landing_dir, output_dir)
    counts_by_level = F.create_map(
        *(
            expr
            for level, name in LEVEL_COLUMNS.items()
            for expr in (F.lit(level), F.col(name))
        )
    )
    projections = {
        "sentiment_counts": ["sentiment", F.lit(ALL), "count"],
        "risk_counts": [F.lit(ALL), "risk_level", "count"],
        "sentiment_risk_crosstab": ["sentiment", F.explode(counts_by_level)],
        "subreddit_risk_crosstab": ["subreddit", F.explode(counts_by_level)],
    }
    statistics_dfs = (
        result.statistics[name].select(F.lit(name), *columns)
        for name, columns in projections.items()
    )
    return functools.reduce(DataFrame.union, statistics_dfs).toDF(
        "statistic", "label", "risk_level", "posts"
    )


def write_classification(
    reader: TableReader,
    posts_df: DataFrame,
    output_dir: str,
    file_format: str,
    suffix: str = "",
) -> ClassificationResult:
    """Write ``classified_posts`` and the four statistics tables, appending ``suffix`` to each name."""
    with ExitStack() as cache_stack:
        classified_df = risk.classify(
            posts_df,
            reader.watch_terms,
            reader.lexicon,
            reader.stop_words.weighting,
            keep=lambda scored_df: cache_stack.enter_context(cached(scored_df)),
        )
        flat_df = _flatten(classified_df, file_format)
        output_df = write_files(
            flat_df, f"{output_dir}/classified_posts{suffix}.{file_format}", file_format
        )
        # repartition(1) moves only the final counts. With coalesce, one task would aggregate every shuffle partition.
        with cached(
            risk.count_posts_by(
                flat_df, "subreddit", "sentiment", "risk_level"
            ).repartition(1)
        ) as counts_df:
            statistics = risk.run_statistics(counts_df)
            (first_path, first_df), *remaining = (
                (f"{output_dir}/{name}{suffix}.csv", df)
                for name, df in statistics.items()
            )
            # Write one table first to materialize the cache. Concurrent writes would each run a stage to populate it.
            reports = [
                write_files(first_df, first_path),
                *write_reports(dict(remaining)),
            ]
    return ClassificationResult(
        output_df,
        dict(zip(statistics, reports)),
        create_empty_unreadable_df(reader.spark),
    )


def _classify_landing_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None, output_dir: str | None
) -> ClassificationResult:
    reader = TableReader(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "classify_files")
    records_df, unreadable_df = load_landing_files(reader, landing_dir, run_dir)
    return write_classification(
        reader, records_df, run_dir, "json", f"_{make_run_timestamp()}"
    )._replace(unreadable=unreadable_df)


def _flatten(classified_df: DataFrame, file_format: str) -> DataFrame:
    """Flatten nested columns for output. Sentiment scores become a JSON string in CSV and separate columns in JSON."""
    flat_df = classified_df.withColumn("top_terms", F.array_join("top_terms", ", "))
    if file_format == "csv":
        return flat_df.withColumn("sentiment_scores", F.to_json("sentiment_scores"))
    score_columns = {
        f"{polarity}_score": F.col("sentiment_scores")[polarity]
        for polarity in _SENTIMENT_PROPORTIONS
    }
    return flat_df.withColumns(score_columns).drop("sentiment_scores")
