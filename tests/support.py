"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from postvigil import definitions
from postvigil.sources.folders import get_shared_folder
from postvigil.sources.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 11, 4, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (a Monday at 00:00 UTC) plus the given offset."""
    return BASE_TIMESTAMP + timedelta(**offset)


def post(row_id: int, content: str | None = "", **values) -> dict:
    """Build a ``posts`` row, with ``values`` overriding the defaults."""
    return {
        "row_id": row_id,
        "post_id": f"p{row_id}",
        "timestamp": BASE_TIMESTAMP,
        "title": "",
        "content": content,
        "likes": 0,
        "comments": 0,
        "subreddit": "Calm",
        "author": f"author{row_id}",
        "permalink": "/p",
        "url": "u",
    } | values


def make_submission(
    fetch_id: int, post_id: str, selftext: str | None = "", **values
) -> dict:
    """Build a ``submissions`` row, with ``values`` overriding the defaults."""
    return {
        "fetch_id": fetch_id,
        "id": post_id,
        "fetched_at": BASE_TIMESTAMP,
        "created_utc": BASE_TIMESTAMP.timestamp() - 60,
        "title": "",
        "selftext": selftext,
        "score": 1,
        "num_comments": 0,
        "subreddit": "Calm",
        "author": "someone",
        "permalink": "/p",
        "url": "u",
    } | values


def to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the schema declared for table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_rows in tables.items():
        pq.write_table(to_arrow_table(name, table_rows), folder / f"{name}.parquet")
    return str(folder)


def read_table(folder: str | Path, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in rows(df.select(*columns or "*"))),
        key=_nulls_first_key,
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``read_counter`` is incremented each time a row is read."""

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(count_read, "boolean").asNondeterministic()())


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of intermediate tables and checkpoints in the session's shared folder."""
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    return {*folder.glob("postvigil/scratch_*"), *folder.glob("*/rdd-*")}


def run_sql_definition(
    folder: str, name: str, **overrides: Iterable[dict]
) -> list[dict]:
    """Run SQL definition ``name`` in DuckDB, reading each table from ``overrides`` if given, else from ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if table in overrides:
                connection.register(table, to_arrow_table(table, overrides[table]))
            elif path.exists():
                connection.register(table, pq.read_table(path))
        return (
            connection.sql(definitions.build_statement(name))
            .to_arrow_table()
            .to_pylist()
        )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_values), sorted(expected, key=_non_float_values)
    ):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            approx_floats = {
                k: pytest.approx(v, tolerance, tolerance)
                for k, v in expected_row.items()
                if isinstance(v, float)
            }
            assert actual_row == expected_row | approx_floats


def _non_float_values(row: Mapping) -> list[tuple[str, str]]:
    return [
        (name, str(value))
        for name, value in row.items()
        if value is not None and not isinstance(value, float)
    ]


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
