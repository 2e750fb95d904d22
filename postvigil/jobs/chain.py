"""Run collection, classification and geolocation in sequence, with each stage reading the previous stage's files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.engagement import heat_weight
from postvigil.jobs.classify import write_classification
from postvigil.jobs.collect import collect_posts
from postvigil.jobs.geolocate import weighted_mentions, write_map
from postvigil.operators import places
from postvigil.operators.sizing import cached
from postvigil.plans.archive import Archive
from postvigil.sources.files import read_files
from postvigil.sources.folders import VersionedOutput, make_run_path
from postvigil.sources.schemas import (
    CLASSIFIED_POSTS_SCHEMA,
    COLLECTED_POSTS_SCHEMA,
    MAPPED_POSTS_SCHEMA,
)
from postvigil.sources.tables import TableReader


def collect_classify_geolocate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Run all three jobs and return each collected post with its classification and locations.

    Each stage writes to its own subdirectory of ``output_dir``. Rerunning with the same directory skips completed
    stages and restarts the first incomplete one.
    """
    run_dir = output_dir or make_run_path(spark, "chain")

    def run_stage(name: str, stage_fn: Callable[[str], object]) -> str:
        stage_output = VersionedOutput(spark, f"{run_dir}/{name}")
        if stage_output.latest() is None:
            with stage_output.attempt(name) as attempt_dir:
                stage_fn(attempt_dir)
        return stage_output.latest()

    collected_dir = run_stage(
        "collect",
        lambda out: collect_posts(
            spark, data_dir, output_dir=out, communities=communities, name="posts"
        ),
    )
    classified_dir = run_stage(
        "classify", lambda out: _classify(spark, data_dir, collected_dir, out)
    )
    geolocated_dir = run_stage(
        "geolocate", lambda out: _geolocate(spark, data_dir, classified_dir, out)
    )
    return spark.read.schema(MAPPED_POSTS_SCHEMA).parquet(
        f"{geolocated_dir}/mapped_posts.parquet"
    )


def _classify(spark: SparkSession, data_dir: str, source: str, folder: str) -> None:
    posts_df = read_files(
        spark, f"{source}/posts.csv", COLLECTED_POSTS_SCHEMA, missing_ok=True
    )
    write_classification(TableReader(spark, data_dir), posts_df, folder, "csv")


def _geolocate(spark: SparkSession, data_dir: str, source: str, folder: str) -> None:
    # Collected posts are already deduplicated, so post_id can serve as row_id.
    posts_df = read_files(
        spark, f"{source}/classified_posts.csv", CLASSIFIED_POSTS_SCHEMA
    )
    archive = Archive(spark, data_dir, posts_df.withColumn("row_id", F.col("post_id")))
    # Cache the posts: location extraction and the per-post aggregation both use them, and CSV scans read whole files.
    required_columns = {
        "row_id",
        "title",
        "content",
        "likes",
        "comments",
        *MAPPED_POSTS_SCHEMA.names,
    }
    archive.posts = archive.posts.select(
        *(name for name in archive.posts.columns if name in required_columns)
    )
    with cached(archive.posts):
        _write_mapped_posts(archive, folder)


def _write_mapped_posts(archive: Archive, folder: str) -> None:
    mentions_df = weighted_mentions(archive)
    write_map(archive, mentions_df, folder)

    geocoded_df = places.join_geocodes(
        mentions_df, archive.read("geocodes"), archive.watch_terms.generic, "left"
    )
    units = F.when(F.col("latitude").isNotNull(), F.col("heat_units"))
    mapped_df = places.collect_locations_per_post(
        archive.posts,
        geocoded_df,
        F.count(units).alias("points"),
        heat_weight(F.sum(units)).alias("heat_weight"),
    )
    mapped_df.select(*MAPPED_POSTS_SCHEMA.names).fillna(0).write.parquet(
        f"{folder}/mapped_posts.parquet"
    )
