"""Size-aware DataFrame helpers for broadcasting, collecting, repartitioning and persisting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postvigil.functions.columns import literal_array
from postvigil.sources.folders import get_shared_folder

MAX_BROADCAST_BYTES = 32 << 20
MAX_COLLECTED_ROWS = 100_000

# A smaller Parquet split is unlikely to contain its own row group, and a smaller task isn't worth the overhead.
SMALL_SPLIT_BYTES = 16 << 20
MIN_TASK_BYTES = 64 << 10
LARGE_TASK_BYTES = 64 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup table if it is known to be small; otherwise leave it to a shuffle join.

    For a derived table, pass ``like`` to estimate the size from a stored table that is at least as large.
    """
    return (
        F.broadcast(lookup)
        if is_broadcastable(lookup if like is None else like)
        else lookup
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a config table or model to the driver. Raises rather than truncates if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows, too many to build into a query"
        )
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(columns)
    records = literal_array(
        (dict(zip(schema.names, row)) for row in rows), schema.simpleString()
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


class ConstantMap(NamedTuple):
    """A lookup table embedded in a query: its ``keys``, and a ``get`` function returning a key's record or null."""

    keys: list[str]
    get: Callable[[Column], Column]


def build_constant_map(
    table: DataFrame, key: str, fields: Sequence[str], description: str
) -> ConstantMap:
    """Embed a small table in the query as a map from a string ``key`` to a struct of ``fields``.

    Spark map lookups are linear scans, so the keys are first hashed into many small buckets.
    """
    rows = collect_small(table.select(F.hash(key), key, *fields), description)
    buckets = [{} for _ in range(len(rows) + 1)]
    for key_hash, row_key, *values in rows:
        buckets[key_hash % len(buckets)][row_key] = dict(zip(fields, values))
    hash_table = literal_array(
        buckets, f"map<string,{table.select(*fields).schema.simpleString()}>"
    )
    keys = [row[key] for row in rows if row[key] is not None]
    return ConstantMap(
        keys,
        lambda lookup_key: hash_table[F.pmod(F.hash(lookup_key), len(buckets))][
            lookup_key
        ],
    )


def spread(df: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive text processing.

    An input with enough files or bytes to keep the cores busy is returned unchanged, without a shuffle.
    A stream has no size estimate, so pass the table it reads as ``like``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    source = df if like is None else like
    size_bytes = estimate_size_bytes(source)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES + 1)
    if (
        size_bytes > cores * SMALL_SPLIT_BYTES
        or max(len(source.inputFiles()), 1) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions, *keys)


def repartition_by_uncompressed_size(
    table: DataFrame, key: str, uncompressed_bytes: int
) -> DataFrame:
    """Like :func:`spread`, for a table whose files may be far smaller than their ``uncompressed_bytes`` of text."""
    num_partitions = min(
        table.sparkSession.sparkContext.defaultParallelism,
        uncompressed_bytes // MIN_TASK_BYTES + 1,
    )
    return (
        table
        if len(table.inputFiles()) >= num_partitions
        else table.repartition(num_partitions, key)
    )


def repartition_unsplittable(df: DataFrame, key: str) -> DataFrame:
    """Repartition unsplittable files of any size across the cores, using more partitions for large inputs."""
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            min(cores, size_bytes // MIN_TASK_BYTES + 1), size_bytes // LARGE_TASK_BYTES
        ),
        key,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, where it survives executor loss, and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
