"""Geolocation job that builds the location report and map data from place names in posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postvigil.functions.engagement import heat_units
from postvigil.operators import heat, places
from postvigil.operators.sizing import broadcast_if_small, materialize
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_reports
from postvigil.sources.folders import make_run_path
from postvigil.sources.posts import read_posts
from postvigil.sources.scratch import Scratch


def geolocate_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    chart_path: str | None = None,
    report_path: str | None = None,
    top: int = places.TOP_PLACES,
) -> DataFrame:
    """Geolocate the archived posts, or the posts at ``input_path``, and return the location report.

    Writes ``heat_points``, ``map_center``, ``map_markers``, ``top_locations`` and ``location_report`` as
    CSV, the last two to ``chart_path`` and ``report_path`` if given. Empty outputs are skipped.
    The input is read in full before any write, so unreadable input produces no partial output.
    """
    with Scratch(spark):
        archive = Archive(
            spark, data_dir, read_posts(spark, input_path) if input_path else None
        )
        mentions = weighted_mentions(archive)
    return write_map(
        archive,
        mentions,
        output_dir or make_run_path(spark, "geolocate"),
        top,
        chart_path,
        report_path,
    )


def weighted_mentions(archive: Archive) -> DataFrame:
    """Return place mentions with their posts' ``heat_units``, materialized for reuse across outputs."""
    return materialize(archive.mentions(heat_units().alias("heat_units")).drop("kind"))


def write_map(
    archive: Archive,
    mentions: DataFrame,
    run_dir: str,
    top: int = places.TOP_PLACES,
    chart_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Write the outputs of :func:`geolocate_posts` from :func:`weighted_mentions`, and return the report."""
    geocodes = archive.read("geocodes")
    generic_words = archive.watch_terms.generic
    mention_counts = materialize(places.count_mentions(mentions))
    # Four outputs need coordinates, so filter the geocodes to the mentioned locations once and reuse the result.
    mentioned_locations = broadcast_if_small(
        mention_counts.select("location"), like=archive.read("gazetteer")
    )
    geocode_args = (
        materialize(geocodes.join(mentioned_locations, "location", "left_semi")),
        generic_words,
    )
    points = places.join_geocodes(mentions, *geocode_args)
    markers = places.build_markers(mention_counts, *geocode_args)
    outputs = {
        report_path
        or f"{run_dir}/location_report.csv": places.location_report(
            mention_counts, *geocode_args
        ),
        chart_path
        or f"{run_dir}/top_locations.csv": places.get_most_mentioned(
            mention_counts, top
        ),
        f"{run_dir}/map_markers.csv": markers,
        f"{run_dir}/heat_points.csv": heat.build_weighted_points(points),
        f"{run_dir}/map_center.csv": heat.center(points),
    }
    # Checking whether an output is empty recomputes it. A marker is a mentioned location with coordinates,
    # so if any marker exists, every output is non-empty.
    return write_reports(outputs, skip_empty=top == 0 or markers.isEmpty())[0]
