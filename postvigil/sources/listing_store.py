"""Partitioned post storage that lets a listing read only the weeks and communities it needs.

Posts are partitioned by the ``shelf`` column. Within each week, communities are sorted by name and their posts are
split into equal-sized partitions. Small communities share a partition and large ones span several, which avoids tiny
or oversized files regardless of skew. A catalogue maps each community and week to its partitions. A listing joins the
posts with the required partition keys, so Spark's dynamic partition pruning skips all other files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postvigil.functions import utc
from postvigil.functions.columns import zero_if_null
from postvigil.functions.labels import UNKNOWN
from postvigil.operators import listings
from postvigil.operators.groups import get_latest_per_key, lookup_join
from postvigil.operators.screening import filter_requested_communities
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.files import write_table
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.sources.scratch import Scratch

# Target number of posts per partition. Each file is capped at twice this number.
POSTS_PER_PARTITION = 250_000


class Listing(NamedTuple):
    """The listed ``posts`` and a single-row ``usage`` summary of the files and bytes read versus the totals."""

    posts: DataFrame
    usage: DataFrame


class ListingStore:
    """A directory with the ``posts``, a ``files`` manifest and the ``shelves`` partition catalogue, written last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(
        self, submissions: DataFrame, shelf_posts: int = POSTS_PER_PARTITION
    ) -> ListingStore:
        """Store the latest fetch of each post, unchanged."""
        if shelf_posts < 1:
            raise ValueError(f"A shelf must hold at least one post, not {shelf_posts}")
        with Scratch(self.spark) as scratch:
            stats = scratch.store(_compute_community_week_stats(submissions))
            latest = get_latest_per_key(
                submissions, ["id"], listings.FETCH_ORDER
            ).withColumns(_community_week_columns())
            with_offsets = lookup_join(
                latest,
                stats.select(*_community_week_columns(), "earlier", "posts"),
                list(_community_week_columns()),
                ["id"],
            )
            position = F.col("earlier") + F.pmod(F.xxhash64("id"), F.col("posts"))
            keyed_posts = with_offsets.select(
                *submissions.columns,
                _partition_key(F.floor(position / shelf_posts)).alias("shelf"),
            )
            sorted_posts = keyed_posts.repartition("shelf").sortWithinPartitions(
                "shelf", "created_utc"
            )
            write_table(
                sorted_posts,
                f"{self.path}/posts",
                partition_by="shelf",
                maxRecordsPerFile=2 * shelf_posts,
            )

            file_columns = F.col("_metadata.file_name").alias("file_name"), F.col(
                "_metadata.file_size"
            ).alias("bytes")
            write_table(
                self.posts().select("shelf", *file_columns).distinct(),
                f"{self.path}/files",
            )
            first, last = (
                F.floor((F.col("earlier") + offset) / shelf_posts)
                for offset in (0, F.col("posts") - 1)
            )
            partition_keys = F.transform(F.sequence(first, last), _partition_key)
            write_table(
                stats.withColumn("shelves", partition_keys).drop("earlier"),
                f"{self.path}/shelves",
            )
        return self

    def posts(self) -> DataFrame:
        """Read all stored posts, including the ``shelf`` partition column."""
        schema = StructType([*TABLE_SCHEMAS["submissions"]]).add("shelf", "string")
        return self.spark.read.schema(schema).parquet(f"{self.path}/posts")

    def catalogue(self) -> DataFrame:
        """Read the partition keys (``shelves``) and statistics for each lower-cased ``community`` and ``week``."""
        return self.spark.read.parquet(f"{self.path}/shelves")

    def listing(
        self, requested: DataFrame, horizon: str, limit: int = listings.LISTING_LIMIT
    ) -> Listing:
        """Return :func:`~postvigil.operators.listings.get_top_listings` rows for each ``requested`` ``subreddit``."""
        catalogue = self.catalogue().withColumnRenamed("community", "subreddit")
        now = listings.get_max_timestamp_micros(catalogue, "last_fetched")
        in_horizon = catalogue.filter(
            listings.is_within_horizon(horizon, now, "newest_created")
        )
        partitions = (
            filter_requested_communities(in_horizon, requested)
            .select(F.explode("shelves").alias("shelf"))
            .distinct()
        )
        # The file manifest is an upper bound on the size of the required partition list.
        files = self.spark.read.parquet(f"{self.path}/files")
        partitions = broadcast_if_small(
            partitions.filter(F.col("shelf") > ""), like=files
        )

        posts = filter_requested_communities(
            self.posts().join(partitions, "shelf", "left_semi"), requested
        )
        flagged_files = files.join(
            partitions.withColumn("read", F.lit(1)), "shelf", "left"
        )
        usage = flagged_files.agg(
            F.count("read").alias("files_read"),
            F.count("*").alias("files"),
            zero_if_null(F.sum(F.col("read") * F.col("bytes"))).alias("bytes_read"),
            zero_if_null(F.sum("bytes")).alias("bytes"),
        )
        return Listing(
            listings.rank_posts(
                posts.filter(listings.is_within_horizon(horizon, now)),
                now,
                [horizon],
                limit,
            ),
            usage,
        )


def week_label() -> Column:
    """Return the Monday of the UTC week of ``created_utc``, or ``unknown`` if it is not in the years 1970 to 9999."""
    created = F.when(F.col("created_utc") >= 0, listings.created_epoch_seconds())
    return F.coalesce(
        utc.week(F.timestamp_seconds(created)).cast("string"), F.lit(UNKNOWN)
    )


def _community_week_columns() -> dict[str, Column]:
    return {"community": F.lower("subreddit"), "week": week_label()}


def _partition_key(number: Column) -> Column:
    return F.concat_ws("_", "week", number)


def _compute_community_week_stats(submissions: DataFrame) -> DataFrame:
    """Compute statistics and the in-week row offset (``earlier``) per community and week, without reading post text."""
    metadata_columns = ["fetched_at", "subreddit", "created_utc", "score"]
    fetches = listings.deduplicate_fetches(
        submissions.select("id", "fetch_id", *metadata_columns)
    )
    latest = F.max_by(
        F.struct(*metadata_columns), F.struct(*listings.FETCH_ORDER)
    ).alias("latest")
    posts = (
        fetches.groupBy("id")
        .agg(latest, F.count("*").alias("fetches"))
        .select("latest.*", "fetches")
    )
    stats = (
        posts.withColumns(_community_week_columns())
        .groupBy(*_community_week_columns())
        .agg(
            F.count("*").alias("posts"),
            F.sum("fetches").alias("fetches"),
            F.max("fetched_at").alias("last_fetched"),
            F.max(zero_if_null("score")).alias("max_likes"),
            F.max("created_utc").alias("newest_created"),
        )
    )
    running_total = F.sum("posts").over(Window.partitionBy("week").orderBy("community"))
    return stats.withColumn("earlier", running_total - F.col("posts"))
