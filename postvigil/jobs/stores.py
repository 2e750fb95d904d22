"""Tables that persist between runs. Each accepts batches in any order and merges every batch exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.text import full_text
from postvigil.operators.listings import post_columns
from postvigil.operators.places import is_generic
from postvigil.operators.sizing import spread
from postvigil.operators.tfidf import term_statistics
from postvigil.sources.schemas import POST_RECORD_SCHEMA
from postvigil.sources.store import MergedTable, Transform
from postvigil.sources.tables import TableReader


def post_store(tables: TableReader, path: str) -> MergedTable:
    """Return the table of each post's latest row, seeded from the archive and updated from listing records."""
    archived = tables.read("posts").select(
        *POST_RECORD_SCHEMA.names, *_initial_row_metadata("fetched_at", F.col("row_id"))
    )
    update_cols = [*post_columns(), *_update_row_metadata("fetched_at", "fetch_id")]
    return _create_upsert_table(
        archived,
        path,
        "post_id",
        "fetched_at",
        lambda batch: batch.select(*update_cols),
    )


def geocode_cache(tables: TableReader, path: str) -> MergedTable:
    """Return the cache of coordinates per name, seeded from the stored geocodes and updated from geocoder responses."""
    generic_words = tables.watch_terms.generic
    geocodes = (
        tables.read("geocodes")
        .filter(~is_generic(generic_words))
        .select("*", *_initial_row_metadata("answered_at", F.lit(0)))
    )
    return _create_upsert_table(
        geocodes,
        path,
        "location",
        "answered_at",
        lambda batch: filter_valid_geocodes(batch, generic_words),
    )


def filter_valid_geocodes(
    responses: DataFrame, generic_words: Sequence[str]
) -> DataFrame:
    """Return successful geocoder responses with a non-generic name and both coordinates, in the cache schema."""
    successful = responses.filter(
        ~is_generic(generic_words) & (F.col("status") == "ok")
    ).select(
        "location",
        "answer.latitude",
        "answer.longitude",
        F.col("answer.address").alias("full_address"),
        *_update_row_metadata("answered_at", "response_id"),
    )
    return successful.dropna(subset=["latitude", "longitude"])


def term_store(tables: TableReader, path: str) -> MergedTable:
    """Return the table of corpus statistics per term, initially empty and updated from batches of posts."""
    agg_funcs = {
        "occurrences": F.sum,
        "doc_count": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    }

    def count_terms(posts: DataFrame) -> DataFrame:
        texts = spread(posts, "row_id").select("timestamp", full_text().alias("text"))
        timestamp_aggs = F.min("timestamp").alias("first_seen"), F.max(
            "timestamp"
        ).alias("last_seen")
        return term_statistics(texts, tables.stop_words.weighting, *timestamp_aggs)

    def merge_statistics(df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    schema = "term string, occurrences long, doc_count long, first_seen timestamp, last_seen timestamp"
    return MergedTable(tables.spark, path, schema, merge_statistics, count_terms)


def with_merge_status(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Label each post store or geocode cache row with an ``origin`` of ``kept``, ``updated`` or ``inserted``."""
    merge_status = (
        F.when(F.isnull(timestamp_col), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    return df.withColumn("origin", merge_status).drop("arrival", "existed")


def _initial_row_metadata(timestamp_col: str, sequence: Column) -> list[Column]:
    """Return the metadata columns for seed rows. Their timestamp is null, so any update supersedes them."""
    null_timestamp = F.lit(None).cast("timestamp")
    return [
        null_timestamp.alias(timestamp_col),
        sequence.cast("long").alias("arrival"),
        F.lit(True).alias("existed"),
    ]


def _update_row_metadata(timestamp_col: str, sequence_col: str) -> list[Column]:
    return [
        F.col(timestamp_col),
        F.col(sequence_col).alias("arrival"),
        F.lit(False).alias("existed"),
    ]


def _create_upsert_table(
    seed_df: DataFrame, path: str, key: str, timestamp_col: str, prepare: Transform
) -> MergedTable:
    """Create a table from ``seed_df`` that keeps the latest row per key and whether the key ``existed`` in the seed."""
    value_cols = [
        column for column in seed_df.columns if column not in (key, "existed")
    ]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct(timestamp_col, "arrival")
    ).alias("winner")

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(latest_row, F.bool_or("existed").alias("existed"))
            .select(key, "winner.*", "existed")
        )

    table = MergedTable(
        seed_df.sparkSession, path, seed_df.schema, deduplicate, prepare
    )
    table.start_with(seed_df)
    return table
