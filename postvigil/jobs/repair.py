"""Geocode repair job that disambiguates place names using the locations mentioned in the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.jobs.stores import filter_valid_geocodes
from postvigil.operators import heat, places
from postvigil.operators.disambiguation import (
    NEAR_KM,
    disambiguate_positions,
    build_co_mention_edges,
    get_candidate_positions,
    support,
)
from postvigil.operators.groups import get_latest_per_key
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_reports, write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.scratch import Scratch


def repair_geocodes(
    spark: SparkSession,
    data_dir: str,
    *,
    near_km: int = NEAR_KM,
    output_dir: str | None = None,
) -> DataFrame:
    """Resolve each geocoded name to the coordinates that put it within ``near_km`` of its co-mentioned places.

    A name's candidates (``options``) are its stored position, the latest geocoder response, and those of its case
    variants. Its ``support`` is the number of posts it shares with each nearby place, summed over those places.

    Writes the selected positions to ``chosen_geocodes.parquet``, regenerates ``location_report`` and ``heat_points``
    from them as CSV, and logs every change in ``moved_locations``. Empty reports are skipped.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "repair")
    geocodes = archive.read("geocodes")
    generic_words = archive.watch_terms.generic
    responses = filter_valid_geocodes(archive.read("geocode_responses"), generic_words)
    latest_geocodes = get_latest_per_key(
        responses, ["location"], ["answered_at", "arrival"]
    ).select(*geocodes.columns)
    with Scratch(spark) as scratch:
        mentions = scratch.store(
            archive.points().select("row_id", "pos", "location", "heat_units")
        )
        counts = scratch.store(places.count_mentions(mentions))
        edges = scratch.store(build_co_mention_edges(mentions))
        stored_geocodes = geocodes.join(counts, "location", "left_semi")
        candidates = scratch.store(
            get_candidate_positions(stored_geocodes, geocodes.union(latest_geocodes))
        )
        stored_support = support(stored_geocodes, edges, near_km)
        stored_support = stored_support.toDF(
            "location", *(f"stored_{name}" for name in stored_support.columns[1:])
        )
        resolved = write_table(
            support(
                scratch.store(disambiguate_positions(candidates, edges, near_km)),
                edges,
                near_km,
            )
            .join(stored_support, "location")
            .join(
                candidates.groupBy("location").agg(
                    F.count("*").cast("int").alias("options")
                ),
                "location",
            )
            .withColumn("moved", F.col("option") > 0)
            .drop("option"),
            f"{run_dir}/chosen_geocodes.parquet",
        )
        geocode_args = resolved.select(*geocodes.columns), generic_words
        reports = {
            f"{run_dir}/location_report.csv": places.location_report(
                counts, *geocode_args
            ),
            f"{run_dir}/heat_points.csv": heat.build_weighted_points(
                places.join_geocodes(mentions, *geocode_args)
            ),
            f"{run_dir}/moved_locations.csv": resolved.filter("moved").drop("moved"),
        }
        write_reports(reports, skip_empty=True)
    return resolved.select(
        "location",
        "options",
        "stored_support",
        "latitude",
        "longitude",
        "support",
        "moved",
    )
