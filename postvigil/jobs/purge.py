"""Purge job that propagates post deletions from the source to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators.groups import lookup_join
from postvigil.operators.listings import DELETED_BODY_MARKERS
from postvigil.sources.files import write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader


def purge_withdrawn_posts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``posts``, ``submissions`` and ``post_reviews`` without the withdrawn posts, and log the deletions.

    A post is withdrawn if its latest body is a deleted or removed marker, so restored posts are retained.
    All other rows are written unchanged, including duplicates. Returns ``purge_log``, which contains no post text
    or names. The input tables are not modified; the output tables are drop-in replacements for them.
    """
    tables = TableReader(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "purge")
    posts, fetches, reviews = (
        tables.read(name) for name in ("posts", "submissions", "post_reviews")
    )
    with Scratch(spark) as scratch:
        withdrawn = scratch.store(_find_withdrawn_posts(posts, fetches))
        purged_post_ids = withdrawn.select("post_id", F.col("post_id").alias("purged"))
        flagged_posts = lookup_join(posts, purged_post_ids, ["post_id"], ["row_id"])
        purged_row_ids = scratch.store(
            flagged_posts.select("row_id", "purged").dropna()
        )
        flagged_tables = {
            "posts": flagged_posts,
            "submissions": lookup_join(
                fetches, purged_post_ids.toDF("id", "purged"), ["id"], ["fetch_id"]
            ),
            "post_reviews": lookup_join(
                reviews, purged_row_ids, ["row_id"], ["review_id"]
            ),
        }
        for name, df in flagged_tables.items():
            write_table(
                df.filter(F.isnull("purged")).select(*tables.read(name).columns),
                f"{run_dir}/{name}.parquet",
            )
        review_counts = (
            flagged_tables["post_reviews"]
            .groupBy("purged")
            .count()
            .toDF("post_id", "review_rows")
        )
        return write_table(
            withdrawn.join(review_counts, "post_id", "left").fillna(0),
            f"{run_dir}/purge_log.parquet",
        )


def _find_withdrawn_posts(posts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return withdrawn posts with their ``reason`` and row counts. Fetches always supersede archive rows."""
    versions = fetches.select("id", "fetched_at", "fetch_id", "selftext").union(
        posts.select("post_id", F.lit(None), "row_id", "content")
    )
    reason = F.when(
        F.col("selftext").isin(*DELETED_BODY_MARKERS), F.btrim("selftext", F.lit("[]"))
    )
    latest_status = (
        versions.withColumn("reason", reason)
        .groupBy(F.col("id").alias("post_id"))
        .agg(
            F.max_by("reason", F.struct("fetched_at", "fetch_id")).alias("reason"),
            F.count_if(F.isnull("fetched_at")).alias("archive_rows"),
            F.count("fetched_at").alias("fetch_rows"),
        )
    )
    return latest_status.dropna()
