"""Skew-resistant joins and aggregations that salt hot keys or pre-aggregate each group before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.operators.sizing import is_broadcastable

NUM_SALTS = 256

# Number of replicas of a large dimension table across which the rows of a hot key are distributed.
REPLICATION_FACTOR = 64

# Placeholder value for a rolled-up column in subtotal rows.
ALL = "(all)"


def salt(*columns: str) -> Column:
    """Return a deterministic salt, hashed from ``columns``, for splitting hot keys."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS)).alias("salt")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table with few rows per key, salting on the ``salt_by`` columns.

    Each lookup row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn("lookup_salt", salt(*salt_by))
    salted_lookup = (
        salted.select(*keys, "lookup_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(salted_lookup, [*keys, "lookup_salt"], "left").drop(
        "lookup_salt"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup`` by broadcast if it is known to be small, otherwise with :func:`salted_lookup_join`."""
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), "left")
    return salted_lookup_join(df, lookup, keys, salt_by)


def join_dimension_table(
    df: DataFrame, dimension: DataFrame, key: str, how: str, salt_by: Sequence[str]
) -> DataFrame:
    """Join ``df`` to a fixed-size ``dimension`` table, such as a gazetteer. Right and full joins are not supported.

    A table too large to broadcast is replicated ``REPLICATION_FACTOR`` times, and the ``salt_by`` columns determine
    each row's replica. Unlike :func:`salted_lookup_join`, this reads ``df`` once, so it can be chained and works on
    streams.
    """
    if is_broadcastable(dimension):
        return df.join(F.broadcast(dimension), key, how)
    replicated = dimension.withColumn(
        "_replica", F.explode(F.sequence(F.lit(0), F.lit(REPLICATION_FACTOR - 1)))
    )
    salted = df.withColumn("_replica", salt(*salt_by) % REPLICATION_FACTOR)
    return salted.join(replicated, [key, "_replica"], how).drop("_replica")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key.

    Spark drops duplicates before the shuffle in batch queries, but not in streaming queries. For streams, each
    Arrow batch is deduplicated first, so a heavily redelivered record doesn't overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "row": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns. Nulls sort first."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(column).alias(column) for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(*sums).select(*df.columns)


def with_subtotal_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeat each row for every subtotal it belongs to. Unlike ``cube``, this preserves the partitioning."""
    for column in columns:
        df = df.withColumn(column, F.explode(F.array(column, F.lit(ALL))))
    return df


def get_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, but only when ``n`` is below the window
    group limit threshold. For larger values, a salted first pass has the same effect.
    """

    def limit_per_group(rows: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, salt(*df.columns))
    return limit_per_group(df, *keys)


def count_cooccurrences(itemsets: DataFrame, items_column: str) -> DataFrame:
    """Count how often each pair of items from a fixed vocabulary (terms, communities) occurs in the same set.

    Returns pairs ``a < b`` with the number of sets containing each item (``with_a``, ``with_b``) and ``both``.
    Identical sets are aggregated first, then identical suffixes of the sorted sets, so the cost scales with the
    number of distinct combinations rather than the number of rows.
    """
    combinations = itemsets.groupBy(F.sort_array(items_column).alias("members")).agg(
        F.count("*").alias("sets")
    )
    suffixes = (
        combinations.select("*", F.posexplode("members").alias("start", "a"))
        .groupBy(
            "a", F.slice("members", F.col("start") + 1, F.size("members")).alias("tail")
        )
        .agg(F.sum("sets").alias("sets"))
    )
    # Each suffix starts with item a itself, so the rows where a equals b hold the single-item counts.
    pair_counts = suffixes.select(
        "a", F.explode("tail").alias("b"), F.col("sets").alias("both")
    )
    item_count = F.max(F.when(F.col("a") == F.col("b"), F.col("both")))
    return (
        sum_per_key(pair_counts, ["a", "b"])
        .withColumns(
            {f"with_{side}": item_count.over(Window.partitionBy(side)) for side in "ab"}
        )
        .filter(F.col("a") < F.col("b"))
    )
