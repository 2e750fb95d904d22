"""Geospatial queries for place mentions and map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.operators import clusters, heat, places, regions, spelling
from postvigil.operators.groups import get_top_n_per_key
from postvigil.operators.name_trie import (
    NameTrie,
    build_address_prefixes,
    normalize_names,
)
from postvigil.operators.outbreaks import scan_outbreaks
from postvigil.plans.archive import Archive, deduplicate_posts


def location_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mention of a known place with the position of its first word."""
    return Archive(spark, data_dir).mentions()


def post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with the list of places it mentions."""
    archive = Archive(spark, data_dir)
    return places.collect_locations_per_post(
        archive.posts.select("row_id", "post_id"), archive.mentions()
    )


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentioned place name with its coordinates or the reason they are missing."""
    archive = Archive(spark, data_dir)
    return places.get_geocoding_status(
        archive.mentions(), archive.read("geocodes"), archive.watch_terms.generic
    )


def address_mentions(
    spark: SparkSession, data_dir: str, *, names_path: str | None = None
) -> DataFrame:
    """Find address mentions of any length, such as a town with its region, using case-insensitive matching.

    Names come from the stored addresses, so no geocoder is needed. If ``names_path`` is set, they come from the
    ``name`` column of that Parquet table, and ``listed_as`` contains the first of each name's spellings there.
    """
    archive = Archive(spark, data_dir)
    names = (
        normalize_names(spark.read.parquet(names_path))
        if names_path
        else build_address_prefixes(archive.read("geocodes"))
    )
    return NameTrie(names).find(archive.texts(), ignore_case=True)


def inexact_place_lookup(
    spark: SparkSession, data_dir: str, *, max_edits: int = spelling.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match each name without coordinates to known places, returning all matches, closest first."""
    archive = Archive(spark, data_dir)
    geocodes = archive.read("geocodes")
    unresolved_names = spelling.find_unknown_names(
        archive.mentions(), archive.read("geocode_responses"), geocodes
    )
    return spelling.fuzzy_match_places(
        unresolved_names, geocodes, archive.watch_terms.generic, max_edits
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names to send to the rate-limited geocoder next, with mention counts to set priority."""
    archive = Archive(spark, data_dir)
    return places.get_geocoding_backlog(
        places.count_mentions(archive.mentions()),
        archive.read("geocodes"),
        archive.read("geocode_responses"),
        archive.watch_terms.generic,
    )


def geolocation_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded posts, posts with place mentions, and geocoded posts."""
    archive = Archive(spark, data_dir)
    return places.compute_run_counters(
        archive.read("posts"),
        archive.mentions(),
        archive.read("geocodes"),
        archive.watch_terms.generic,
    )


def top_locations(
    spark: SparkSession, data_dir: str, *, count: int = places.TOP_PLACES
) -> DataFrame:
    """Return the most mentioned places, including those without coordinates."""
    return places.get_most_mentioned(
        places.count_mentions(Archive(spark, data_dir).mentions()), count
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build markers with popup text for the ten most mentioned places, skipping any without coordinates."""
    archive = Archive(spark, data_dir)
    mention_counts = places.count_mentions(archive.mentions())
    return places.build_markers(
        mention_counts, archive.read("geocodes"), archive.watch_terms.generic
    )


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heatmap point per mention, weighted by the post's likes and comments."""
    return heat.build_weighted_points(Archive(spark, data_dir).points())


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map center as the mean position of all points."""
    return heat.center(Archive(spark, data_dir).points())


def heat_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points into web map tiles at zoom levels 0 to 10, so the map scales to any number of posts."""
    return heat.aggregate_by_tile(Archive(spark, data_dir).points())


def heat_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed heatmap density on a half-degree global grid."""
    return heat.density(Archive(spark, data_dir).points())


def merge_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location report, merging abbreviations and case variants into one row per place."""
    return places.merge_spellings(Archive(spark, data_dir).points())


def suspect_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible geocoding errors: names that resolve far from the places they co-occur with."""
    return places.flag_coordinate_outliers(Archive(spark, data_dir).points())


def location_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk level distribution and mean sentiment of the posts that mention each place."""
    archive = Archive(spark, data_dir)
    scored_posts = archive.rated().select("row_id", "risk_level", "compound")
    return regions.compute_risk_profile(
        scored_posts.join(places.collect_places_per_post(archive.points()), "row_id")
    )


def regional_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mention and post counts to region, country and global level. Subtotals are labelled ``(all)``."""
    archive = Archive(spark, data_dir)
    return regions.aggregate_by_region(archive.points(archive.high_risk))


def weekly_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-risk posts that mention each country, for every week in the archive."""
    archive = Archive(spark, data_dir)
    first_week, last_week = (
        archive.read("posts").agg(utc.week(agg_fn("timestamp"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    return regions.compute_weekly_country_trends(
        archive.points("timestamp", archive.high_risk), first_week, last_week
    )


def crisis_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test one-degree grid cells for a high-risk post rate significantly above the overall rate."""
    archive = Archive(spark, data_dir)
    return regions.detect_hotspots(archive.points(archive.high_risk))


def crisis_outbreak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find space-time clusters with more high-risk posts than expected from the area's baseline and overall trend.

    Each post is counted once, using its latest row and its first geocoded mention.
    """
    archive = Archive(spark, data_dir)
    latest_posts = deduplicate_posts(archive.read("posts").select("post_id", "row_id"))
    points = Archive(spark, data_dir, archive.posts.filter(archive.high_risk)).points(
        utc.day().alias("day")
    )
    return scan_outbreaks(
        get_top_n_per_key(points, ["row_id"], ["pos"], 1).join(
            latest_posts, "row_id", "left_semi"
        )
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the places mentioned in high-risk posts into density-based clusters of arbitrary shape."""
    archive = Archive(spark, data_dir)
    return clusters.cluster_by_density(
        archive.points(archive.high_risk).filter("high_risk")
    )


def regional_map_centers(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Compute regional map centers with spherical k-means, which fits scattered mentions better than a global mean."""
    return clusters.fit_spherical_kmeans(Archive(spark, data_dir).points(), count)
