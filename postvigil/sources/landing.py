"""Validate and load exported post files from the landing zone, where each row represents one file."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from postvigil.sources.files import parse_field
from postvigil.sources.parsing import OK, split_batches
from postvigil.sources.schemas import POST_RECORD_SCHEMA, TEXT


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its parse ``status``, the post ``fields`` present and its raw ``records``."""
    string_array = ArrayType(TEXT)
    schema = StructType([field for field in files.schema if field.name != "body"])
    schema = (
        schema.add("status", TEXT)
        .add("fields", string_array)
        .add("records", ArrayType(string_array))
    )
    return files.mapInArrow(
        functools.partial(split_batches, wanted=POST_RECORD_SCHEMA.names), schema
    )


def audit_files(parsed_files: DataFrame) -> DataFrame:
    """Report the status, record count and missing text columns of each file from :func:`parse_files`."""
    missing_flags = [
        (~F.array_contains("fields", name)).alias(f"missing_{name}")
        for name in ("title", "content")
    ]
    return parsed_files.select(
        "file_id",
        "file_name",
        "status",
        F.size("records").cast("long").alias("records"),
        *missing_flags,
    )


def unreadable(parsed_files: DataFrame) -> DataFrame:
    """Return the files rejected by :func:`parse_files`, with the rejection ``reason``."""
    rejected = parsed_files.filter(F.col("status") != OK)
    return rejected.select(
        "file_id", "file_name", "landed_at", F.col("status").alias("reason")
    )


def records(parsed_files: DataFrame, *file_columns: str) -> DataFrame:
    """Explode :func:`parse_files` output into one typed row per record, indexed within its file by ``record_no``."""
    exploded = parsed_files.select(
        "file_id", *file_columns, F.posexplode("records").alias("record_no", "values")
    )
    typed_columns = [
        parse_field(F.col("values")[index], field.dataType).alias(field.name)
        for index, field in enumerate(POST_RECORD_SCHEMA)
    ]
    return exploded.select(
        "file_id", "record_no", *file_columns, *typed_columns
    ).fillna("", ["title", "content"])
