"""Schemas and readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators.sizing import spread

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int, spans array<struct<start:long,end:long>>",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, including the ``topic`` column if the files have it."""
    path = _table_path(data_dir, "documents")
    topic_field = (
        ", topic string" if "topic" in spark.read.parquet(path).columns else ""
    )
    return spark.read.schema(SCHEMAS["documents"] + topic_field).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning across the cores if the input is only a few small files."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
