"""Collection job: filter raw listings to relevant posts, clean them and compute per-community statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.text import cleaned_content, full_text
from postvigil.operators import listings, screening
from postvigil.operators.sizing import broadcast_if_small, cached, spread
from postvigil.sources.files import validate_format, write_files
from postvigil.sources.folders import make_run_path, make_run_timestamp
from postvigil.sources.schemas import COLLECTED_POSTS_SCHEMA
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader


def collect_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    communities: Sequence[str] | None = None,
    file_format: str = "csv",
    name: str | None = None,
    horizon: str | None = None,
    limit: int = listings.LISTING_LIMIT,
) -> DataFrame:
    """Select and clean posts from the requested communities that contain a watch list keyword.

    Posts are deduplicated to their latest fetch. If ``horizon`` is set, only each community's top ``limit`` posts
    by score in that time window are screened, and the output includes their ``rank``.

    Writes ``<name>_statistics.csv`` and, if any posts are relevant, ``<name>.<file_format>``. The default
    name includes the run timestamp.
    """
    file_format = validate_format(file_format)
    reader = TableReader(spark, data_dir)
    requested = reader.requested(communities)
    keywords = reader.watch_terms.keyword
    fetches_df = reader.read("submissions")
    columns = listings.post_columns()
    if horizon is None:
        fetches_df = spread(fetches_df)
    else:
        ranks_df = listings.get_top_listings(fetches_df, [horizon], limit).select(
            "fetch_id", "rank"
        )
        with Scratch(spark) as scratch:
            fetches_df = fetches_df.join(
                broadcast_if_small(scratch.keep(scratch.store(ranks_df))), "fetch_id"
            )
        columns.append(F.col("rank"))
    # Irrelevant or unrequested fetches can still supersede older ones, so keep them but avoid shuffling their text.
    post_struct = F.when(
        F.col("requested") & screening.is_relevant(), F.struct(*columns)
    ).alias("post")
    screened_df = _screen(
        screening.with_requested_flag(fetches_df, requested),
        keywords,
        F.col("requested"),
        post_struct,
    )

    name = (name or f"posts_{make_run_timestamp()}").removesuffix(f".{file_format}")
    path_prefix = f"{output_dir or make_run_path(spark, 'collect')}/{name}"
    with cached(
        screened_df.filter("requested").drop("requested")
    ) as community_posts_df:
        statistics_df = write_files(
            screening.compute_community_statistics(
                community_posts_df, requested, keywords
            ),
            f"{path_prefix}_statistics.csv",
        )
        relevant_df = community_posts_df.filter(screening.is_relevant()).select(
            "post.*"
        )
        cleaned_df = relevant_df.withColumn(
            "cleaned_content", cleaned_content(full_text(), reader.stop_words.cleaning)
        )
        output_df = cleaned_df.select(
            *COLLECTED_POSTS_SCHEMA.names, *(["rank"] if horizon else [])
        )
        if statistics_df.filter(F.col("relevant_posts") > 0).isEmpty():
            return output_df.limit(0)
        return write_files(output_df, f"{path_prefix}.{file_format}", file_format)


def collect_weekly_top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    communities: Sequence[str] | None = None,
    horizon: str = "week",
    limit: int = listings.LISTING_LIMIT,
) -> DataFrame:
    """Collect from the default listing: each requested community's top 100 posts by score over the last week.

    The limit is applied before the keyword filter, so irrelevant posts count towards it and leave gaps in ``rank``.
    """
    return collect_posts(
        spark,
        data_dir,
        output_dir=output_dir,
        communities=communities,
        horizon=horizon,
        limit=limit,
    )


def subreddit_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Compute only the collection report: posts found, relevant posts, engagement and top keywords per community.

    Writes ``subreddit_statistics.csv`` with communities in the order requested.
    """
    reader = TableReader(spark, data_dir)
    keywords = reader.watch_terms.keyword
    screened_df = _screen(spread(reader.read("submissions")), keywords)
    report_df = screening.compute_community_statistics(
        screened_df, reader.requested(communities), keywords
    )
    return write_files(
        report_df,
        f"{output_dir or make_run_path(spark, 'statistics')}/subreddit_statistics.csv",
    )


def _screen(
    fetches_df: DataFrame, keywords: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return the latest fetch of each post with the columns needed for statistics, plus ``extra_columns``."""
    engagement_columns = F.col("score").alias("likes"), F.col("num_comments").alias(
        "comments"
    )
    return screening.screen_posts(
        fetches_df, keywords, "subreddit", *engagement_columns, *extra_columns
    )
