"""Jobs that publish data for external use, with personally identifiable information (PII) removed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postvigil.operators import privacy
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_files, write_table
from postvigil.sources.folders import make_run_path

SECRET_VARIABLE = "POSTVIGIL_SECRET"


def anonymize_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    secret: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``anonymous_posts.parquet``, a pseudonymized copy of the archive without direct identifiers.

    Pseudonyms are deterministic for a given ``secret``. It defaults to the environment variable
    ``POSTVIGIL_SECRET``, which the CLI requires. If neither is set, the secret is derived from the columns
    omitted from the output, and the pseudonyms are stable only while the archive is unchanged.
    """
    archive = Archive(spark, data_dir)
    if secret is None:
        secret = os.environ.get(SECRET_VARIABLE) or privacy.compute_archive_fingerprint(
            archive.read("posts")
        )
    anonymized = privacy.anonymize(archive.posts, secret)
    return write_table(
        anonymized,
        f"{output_dir or make_run_path(spark, 'anonymize')}/anonymous_posts.parquet",
    )


def aggregated_location_release(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``location_release.csv``: monthly counts on a five-degree grid, for cells with at least five authors."""
    archive = Archive(spark, data_dir)
    release = privacy.location_release(
        archive.points("author", "timestamp", archive.high_risk)
    )
    return write_files(
        release, f"{output_dir or make_run_path(spark, 'release')}/location_release.csv"
    )
