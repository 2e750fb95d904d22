"""Jobs that validate and incrementally update the stored tables.

The merge jobs ingest the files that have landed since their last run, in any order, and split them into
``batches`` ranges by arrival sequence number. Each range is merged atomically, so rerunning an interrupted call with
the same ``output_dir`` processes only the remaining ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.jobs import stores
from postvigil.operators import listings
from postvigil.sources.files import write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.sources.tables import TableReader

BATCHES = 3


def validate_submissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route each fetch to ``accepted.parquet`` or ``quarantine.parquet``, and return one row per validation error."""
    validated = (
        TableReader(spark, data_dir)
        .read_complete("submissions")
        .withColumn("faults", listings.faults())
    )
    run_dir = output_dir or make_run_path(spark, "validate")
    has_errors = F.size("faults") > 0
    write_table(
        listings.deduplicate_fetches(validated.filter(~has_errors).drop("faults")),
        f"{run_dir}/accepted.parquet",
    )
    quarantine = write_table(
        listings.deduplicate_fetches(validated.filter(has_errors)),
        f"{run_dir}/quarantine.parquet",
    )
    return quarantine.select(
        "fetch_id", F.explode("faults").alias("fault"), "id", "subreddit"
    )


def post_edit_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each post's text, so that edits and removals don't hide what was classified."""
    history = listings.edit_history(TableReader(spark, data_dir).read("submissions"))
    return write_table(
        history, f"{output_dir or make_run_path(spark, 'history')}/edit_history.parquet"
    )


def upsert_post_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each post's latest fetch into a store seeded from the archive, keeping one row per post."""
    tables = TableReader(spark, data_dir)
    store = stores.post_store(tables, output_dir or make_run_path(spark, "post_store"))
    store.merge_backlog(
        tables.path("submissions"), TABLE_SCHEMAS["submissions"], "fetch_id", batches
    )
    return stores.with_merge_status(store.read(), "fetched_at")


def merge_geocode_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert newer geocoder responses into the geocode cache. Failed lookups never overwrite cached coordinates."""
    tables = TableReader(spark, data_dir)
    cache = stores.geocode_cache(
        tables, output_dir or make_run_path(spark, "geocode_cache")
    )
    cache.merge_backlog(
        tables.path("geocode_responses"),
        TABLE_SCHEMAS["geocode_responses"],
        "response_id",
        batches,
    )
    return stores.with_merge_status(cache.read(), "answered_at")


def refresh_term_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the stored TF-IDF term statistics with the posts that arrived since the last run."""
    tables = TableReader(spark, data_dir)
    store = stores.term_store(
        tables, output_dir or make_run_path(spark, "term_statistics")
    )
    store.merge_backlog(tables.path("posts"), TABLE_SCHEMAS["posts"], "row_id", batches)
    return store.read()
