"""Load posts from CSV, JSON or Parquet files written by any tool."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from postvigil.functions.columns import column_named, zero_if_null
from postvigil.operators.groups import lookup_join
from postvigil.operators.sizing import (
    collect_small,
    create_literal_df,
    repartition_unsplittable,
    spread,
    repartition_by_uncompressed_size,
)
from postvigil.sources.files import FORMATS, parse_field
from postvigil.sources.folders import is_folder
from postvigil.sources.open_records import (
    SchemalessFiles,
    field_text,
    read_schemaless_path,
)
from postvigil.sources.parsing import EMPTY
from postvigil.sources.schemas import POSTS_SCHEMA
from postvigil.sources.scratch import Scratch

# Input with more distinct fields than this cannot be loaded as columns. Schemaless records have no such limit.
MAX_COLUMNS = 10_000

_FILE_ORDER_COLUMN = "_file_order"


class LoadedPosts(NamedTuple):
    """The ``posts`` of the readable files, and the ``unreadable`` files with the ``reason`` for each."""

    posts: DataFrame
    unreadable: DataFrame


def load_posts(spark: SparkSession, path: str) -> LoadedPosts:
    """Load a ``.parquet`` table, a ``.csv`` or ``.json`` file of any size, or a directory of CSV and JSON files.

    Columns are resolved by name from each file's header or each record's keys, and cast to their declared types.
    Missing columns are null, and extra record fields are appended as strings. Unless every row has a unique
    ``row_id``, IDs are reassigned in file name and record order, and the original values are preserved as
    ``given_row_id``.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    if extension not in (*FORMATS, "parquet") and not is_folder(spark, path):
        raise ValueError(
            f"Cannot read {path}: unless it is a folder, its name must end in .csv, .json or .parquet"
        )
    with Scratch(spark) as scratch:
        if extension == "parquet":
            return LoadedPosts(
                _from_parquet(spark.read.parquet(path), scratch),
                create_empty_unreadable_df(spark),
            )
        source = read_schemaless_path(spark, path, scratch)
        return LoadedPosts(
            _from_records(source, scratch),
            scratch.keep(scratch.store(source.unreadable())),
        )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Return the posts from :func:`load_posts`, raising an error if any non-blank file is unreadable."""
    loaded = load_posts(spark, path)
    raise_if_unreadable(loaded.unreadable)
    return loaded.posts


def raise_if_unreadable(unreadable: DataFrame) -> None:
    """Raise ``ValueError`` if any file was rejected for a reason other than being empty."""
    if invalid_file := unreadable.filter(F.col("reason") != EMPTY).first():
        raise ValueError(
            f"Cannot read {invalid_file.file_name}: it is {invalid_file.reason}"
        )


def create_empty_unreadable_df(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the unreadable-files schema."""
    return create_literal_df(
        spark, [], "file_id long, file_name string, landed_at timestamp, reason string"
    )


def cast_fields_to_schema(schema: StructType) -> list[Column]:
    """Extract the fields in ``schema`` from schemaless records and cast them to their declared types."""
    return [
        parse_field(field_text(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def infer_text_columns(
    records: DataFrame, reserved: Iterable[str]
) -> dict[str, Column]:
    """Return a string column for every field in the schemaless ``records``, keyed by column name.

    Spark column names are case-insensitive, so a field gets a numeric suffix if its name would collide with another
    field, a post schema column or a ``reserved`` name.
    """
    field_positions = (
        records.select(F.posexplode(F.map_keys("fields")))
        .groupBy("col")
        .agg(F.min("pos"))
    )
    field_rows = collect_small(field_positions, "The list of fields", MAX_COLUMNS)
    used_names = {*POSTS_SCHEMA.names, *reserved, ""}
    columns = {}
    for name, _ in sorted(field_rows, key=lambda row: row[::-1]):
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        alias = (
            name
            if name in POSTS_SCHEMA.names
            else next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(alias.lower())
        columns[alias] = F.nullif(field_text(name), F.lit("")).alias(alias)
    return columns


def _from_records(source: SchemalessFiles, scratch: Scratch) -> DataFrame:
    # The unpartitioned window has one row per file, so it is no larger than Spark's own file listing.
    row_offset = (
        F.sum("records").over(Window.orderBy("file_name")) - F.col("records")
    ).alias("earlier")
    with_offsets = lookup_join(
        source.records,
        source.files.select("file_id", row_offset),
        ["file_id"],
        ["record_no"],
    )
    row_index = (F.col("earlier") + F.col("record_no")).alias(_FILE_ORDER_COLUMN)
    fields = infer_text_columns(source.records, [_FILE_ORDER_COLUMN])
    total_bytes = F.sum(F.octet_length(F.concat_ws("", *map(column_named, fields))))
    stored, metrics = scratch.store_and_measure(
        with_offsets.select(row_index, *fields.values()), size=zero_if_null(total_bytes)
    )
    df = repartition_by_uncompressed_size(
        scratch.keep(stored), _FILE_ORDER_COLUMN, metrics["size"]
    )
    columns = _align_to_post_schema(stored.drop(_FILE_ORDER_COLUMN), parse_field)
    return (
        df.select(*columns)
        if _has_unique_row_ids(stored, columns[0])
        else _reassign_row_ids(df, columns)
    )


def _from_parquet(df: DataFrame, scratch: Scratch) -> DataFrame:
    columns = _align_to_post_schema(
        df, lambda value, data_type: value.try_cast(data_type)
    )
    if _has_unique_row_ids(df, columns[0]):
        return spread(df.select(*columns), "row_id")
    # Materialize the generated IDs so they stay stable across reads.
    numbered = df.withColumn(_FILE_ORDER_COLUMN, F.monotonically_increasing_id())
    return _reassign_row_ids(
        scratch.keep(
            scratch.store(repartition_unsplittable(numbered, _FILE_ORDER_COLUMN))
        ),
        columns,
    )


def _align_to_post_schema(
    df: DataFrame, cast_fn: Callable[[Column, DataType], Column]
) -> list[Column]:
    """Return the post schema columns, starting with ``row_id``, followed by any extra columns."""

    def cast_or_null(field: StructField) -> Column:
        return (
            cast_fn(F.col(field.name), field.dataType)
            if field.name in names
            else F.lit(None).cast(field.dataType)
        )

    names = df.columns
    extra_columns = [
        column_named(name) for name in names if name not in POSTS_SCHEMA.names
    ]
    return [
        *(cast_or_null(field).alias(field.name) for field in POSTS_SCHEMA),
        *extra_columns,
    ]


def _has_unique_row_ids(df: DataFrame, row_id: Column) -> bool:
    return (
        "row_id" in df.columns
        and df.agg(F.count("*") == F.count_distinct(row_id)).first()[0]
    )


def _reassign_row_ids(df: DataFrame, columns: list[Column]) -> DataFrame:
    preserve_original_id = "row_id" in df.columns and "given_row_id" not in df.columns
    original_id_columns = (
        [F.col("row_id").alias("given_row_id")] if preserve_original_id else []
    )
    return df.select(
        F.col(_FILE_ORDER_COLUMN).alias("row_id"), *columns[1:], *original_id_columns
    )
