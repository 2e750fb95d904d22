"""Jobs that build and query the listing store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators.listings import LISTING_LIMIT
from postvigil.operators.sizing import create_literal_df
from postvigil.sources.files import write_files, write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.listing_store import (
    POSTS_PER_PARTITION,
    Listing,
    ListingStore,
    week_label,
)
from postvigil.sources.tables import TableReader
from postvigil.wordlists import DEFAULT_COMMUNITIES


def build_listing_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shelf_posts: int = POSTS_PER_PARTITION,
) -> DataFrame:
    """Partition the landed posts so that listing queries can prune by week and community, and return the catalogue.

    Writes the ``store``, then queries it for the default weekly listing of the requested communities (see
    :func:`stored_listing`). ``catalogue.parquet`` has one row per community and week, with its post and fetch counts
    and the number of posts in that listing (``listed``).
    """
    tables = TableReader(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "listing_store")
    store = ListingStore(spark, f"{run_dir}/store").build(
        tables.read("submissions"), shelf_posts
    )
    weekly_listing = _write(store.listing(tables.requested(), "week"), run_dir)
    counts = weekly_listing.groupBy("subreddit", week_label().alias("week")).agg(
        F.count("*").alias("listed")
    )
    catalogue = (
        store.catalogue()
        .withColumnRenamed("community", "subreddit")
        .drop("newest_created", "shelves")
    )
    return write_table(
        catalogue.join(counts, ["subreddit", "week"], "left").fillna(0),
        f"{run_dir}/catalogue.parquet",
    )


def stored_listing(
    spark: SparkSession,
    store_dir: str,
    *,
    communities: Sequence[str] = DEFAULT_COMMUNITIES,
    horizon: str = "week",
    limit: int = LISTING_LIMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Query a store from :func:`build_listing_store` for the top-scoring posts of ``communities`` within ``horizon``.

    Writes ``listing.parquet``, and ``listing_usage.csv`` with the files and bytes scanned versus the store's totals.
    """
    communities_df = create_literal_df(spark, zip(communities), "subreddit string")
    listing = ListingStore(spark, store_dir).listing(communities_df, horizon, limit)
    return _write(listing, output_dir or make_run_path(spark, "listing"))


def _write(listing: Listing, run_dir: str) -> DataFrame:
    posts = write_table(listing.posts, f"{run_dir}/listing.parquet")
    write_files(listing.usage, f"{run_dir}/listing_usage.csv")
    return posts
