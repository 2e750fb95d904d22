"""Intermediate tables for a single run, written to shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postvigil.session import temporarily
from postvigil.sources.folders import resolve_hadoop_path, make_run_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may be large, so the writer checks the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


class Scratch:
    """Context manager that materializes DataFrames in temporary directories and cleans them up.

    Exiting the ``with`` block deletes every table that was not passed to :meth:`keep`. When blocks are nested,
    ownership of a kept table passes to the enclosing block. A caller that runs queries and consumes their results
    inside ``with Scratch(spark):`` therefore leaves no intermediate tables behind.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, str]] = []
        self._folders: list[str] = []
        self._outer = _active_scratch.get()

    def __enter__(self) -> Scratch:
        _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scratch.set(self._outer)
        self.release(*(table for table, _ in self._tables))
        for path in self._folders:
            self._remove(path)

    def folder(self) -> str:
        """Return an unused temporary path for arbitrary files, which are deleted when the block exits."""
        self._folders.append(make_run_path(self.spark, "scratch"))
        return self._folders[-1]

    def store(self, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Materialize ``df``, truncate its lineage and free its shuffle files. The optimizer sees its actual size.

        ``extra_dfs`` are appended to the same table, each after the previous write's shuffle files are freed.
        """
        path = self.folder()
        with temporarily(self.spark, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.options(**_WRITE_OPTIONS).parquet(path)
            for extra_df in extra_dfs:
                extra_df.write.options(**_WRITE_OPTIONS).parquet(path, mode="append")
        table = self.spark.read.schema(df.schema).parquet(path)
        self._folders.remove(path)
        self._tables.append((table, path))
        return table

    def store_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return the aggregate ``metrics`` observed during the write."""
        observation = Observation()
        table = self.store(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return table, observation.get

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain ``table`` after the block exits. Use this when a returned DataFrame depends on it."""
        retained = self._take_out([table])
        if self._outer:
            self._outer._tables += retained
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` owned by this instance. They must not be read afterwards."""
        for _, path in self._take_out(tables):
            self._remove(path)

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)

    def _take_out(self, tables: Sequence[DataFrame]) -> list[tuple[DataFrame, str]]:
        table_ids = {id(table) for table in tables}
        removed = [entry for entry in self._tables if id(entry[0]) in table_ids]
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in table_ids
        ]
        return removed
