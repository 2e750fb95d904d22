"""CSV and JSON readers and writers that preserve post text exactly between jobs."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from postvigil.session import temporarily
from postvigil.sources.folders import exists

FORMATS = ("csv", "json")

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
# RFC 4180: a quote is escaped by doubling it. An explicit line separator preserves line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    **_TIMESTAMP_OPTIONS,
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}


def validate_format(file_format: str) -> str:
    """Return the lowercase format name, or raise ``ValueError`` if it is not CSV or JSON."""
    if file_format.lower() not in FORMATS:
        raise ValueError(
            f"Unsupported format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return file_format.lower()


def write_files(df: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Write ``df`` to the new directory ``path``, one file per task, and return a DataFrame that reads it back."""
    file_format = validate_format(file_format)
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)
    return read_files(df.sparkSession, path, df.schema, file_format)


def write_reports(
    reports: Mapping[str, DataFrame], skip_empty: bool = False
) -> list[DataFrame]:
    """Write each DataFrame to its path as CSV. Writes run concurrently, since no single one saturates the cluster."""

    def write_report(path: str) -> DataFrame:
        return (
            reports[path]
            if skip_empty and reports[path].isEmpty()
            else write_files(reports[path], path)
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(write_report), path)
            for path, df in reports.items()
        ]
        return [future.result() for future in futures]


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "csv",
    missing_ok: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_files`. Null strings become empty, since CSV cannot distinguish the two."""
    file_format = validate_format(file_format)
    if missing_ok and not exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
        .load(path)
        .fillna("")
    )


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options: int | str
) -> DataFrame:
    """Write ``df`` as a new Parquet table with the writer ``options``, and return a DataFrame that reads it back."""
    # Spark defaults to the legacy INT96 type, which other tools don't read as a UTC instant.
    with temporarily(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parse_field(text: Column, kind: DataType) -> Column:
    """Cast a raw string field to the data type ``kind``, returning null for empty or invalid values."""
    if isinstance(kind, TimestampType):
        is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
        return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast(kind))
    if isinstance(kind, IntegralType):
        return F.regexp_extract(text, r"\A([+-]?\d+)(?:\.\d+)?\z", 1).try_cast(kind)
    return F.nullif(text, F.lit("")).try_cast(kind)
