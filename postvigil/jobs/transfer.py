"""Jobs that import posts from files and export them to files."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators.sizing import cached, spread
from postvigil.sources import landing
from postvigil.sources.files import FORMATS, read_files, write_files, write_table
from postvigil.sources.folders import (
    VersionedOutput,
    is_folder,
    escape_glob,
    make_run_path,
)
from postvigil.sources.open_records import (
    field_report,
    read_schemaless_bodies,
    read_schemaless_path,
)
from postvigil.sources.posts import (
    LoadedPosts,
    raise_if_unreadable,
    infer_text_columns,
    cast_fields_to_schema,
)
from postvigil.sources.schemas import POST_RECORD_SCHEMA, POSTS_SCHEMA
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader


def load_post_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load exported CSV and JSON files, from the ``post_files`` table or ``landing_dir``, into one typed table.

    Writes ``records.parquet``, and ``unreadable_files.parquet`` with each rejected file and the reason.
    """
    return load_landing_files(
        TableReader(spark, data_dir),
        landing_dir,
        output_dir or make_run_path(spark, "load"),
    ).posts


def load_landing_files(
    tables: TableReader, landing_dir: str | None, run_dir: str
) -> LoadedPosts:
    """Write both outputs of :func:`load_post_files` to ``run_dir``, and return them."""

    def write_outputs(records: DataFrame, unreadable: DataFrame) -> LoadedPosts:
        posts = write_table(
            records.fillna("", ["title", "content"]), f"{run_dir}/records.parquet"
        )
        return LoadedPosts(
            posts, write_table(unreadable, f"{run_dir}/unreadable_files.parquet")
        )

    if landing_dir:
        with Scratch(tables.spark) as scratch:
            raw = read_schemaless_path(tables.spark, landing_dir, scratch)
            return write_outputs(
                raw.records.select(
                    "file_id", "record_no", *cast_fields_to_schema(POST_RECORD_SCHEMA)
                ),
                raw.unreadable(),
            )
    with cached(
        landing.parse_files(spread(tables.read("post_files"), "file_id"))
    ) as parsed:
        return write_outputs(landing.records(parsed), landing.unreadable(parsed))


def consolidate_post_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge exported files with any schema into one table that preserves all fields, and report each field's types.

    Reads the ``post_files`` table, or the CSV and JSON files in ``landing_dir``. In ``records.parquet``, fields are
    accessed by exact name, as in ``fields['flair']::string``. ``field_report.parquet`` shows schema drift (added
    fields and type changes), and ``unreadable_files.parquet`` lists each rejected file and the reason.
    """
    run_dir = output_dir or make_run_path(spark, "consolidate")
    with Scratch(spark) as scratch:
        if landing_dir:
            raw = read_schemaless_path(spark, landing_dir, scratch)
        else:
            raw = read_schemaless_bodies(
                TableReader(spark, data_dir).read("post_files"), scratch
            )
        records = write_table(raw.records, f"{run_dir}/records.parquet")
        write_table(raw.unreadable(), f"{run_dir}/unreadable_files.parquet")
    return write_table(field_report(records), f"{run_dir}/field_report.parquet")


def import_file(
    spark: SparkSession, input_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import one CSV or JSON file of any size into the typed table ``posts.parquet``, reading it in parallel.

    Each post has a zero-based ``record_no`` and starting ``byte_offset``, so it can be traced back to the source.
    Columns are matched by name, and unknown columns are appended as strings. Null strings become empty strings. A
    file that is truncated, or has a record with more fields than its header, is rejected before anything is written.
    """
    if is_folder(spark, input_path):
        raise ValueError(
            f"{input_path} is a folder; load or consolidate its files instead"
        )
    with Scratch(spark) as scratch:
        raw = read_schemaless_path(spark, escape_glob(input_path), scratch)
        lineage_cols = ["record_no", "byte_offset"]
        raise_if_unreadable(raw.unreadable())
        extra_cols = [
            col
            for name, col in infer_text_columns(raw.records, lineage_cols).items()
            if name not in POSTS_SCHEMA.names
        ]
        posts = raw.records.select(
            *lineage_cols, *cast_fields_to_schema(POSTS_SCHEMA), *extra_cols
        ).fillna("")
        return write_table(
            posts, f"{output_dir or make_run_path(spark, 'import')}/posts.parquet"
        )


def export_posts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV and JSON, and return the exported posts via :func:`read_export`.

    A rerun into the same directory atomically replaces the previous export once both formats are written.
    """
    export_dir = output_dir or make_run_path(spark, "export")
    posts = spread(TableReader(spark, data_dir).read("posts"), "row_id")
    with VersionedOutput(spark, export_dir).attempt("export") as version_dir:
        for file_format in FORMATS:
            write_files(posts, f"{version_dir}/posts.{file_format}", file_format)
    return read_export(spark, export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest completed export in ``export_dir``, returning each post once per ``file_format``."""
    version_dir = VersionedOutput(spark, export_dir).latest()
    if version_dir is None:
        raise FileNotFoundError(f"{export_dir} holds no finished export")
    format_dfs = (
        read_files(spark, f"{version_dir}/posts.{fmt}", POSTS_SCHEMA, fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in FORMATS
    )
    return functools.reduce(DataFrame.unionByName, format_dfs)
