"""An incrementally updated Parquet table that merges each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postvigil.sources.folders import VersionedOutput, escape_glob, get_size_bytes

COMPACTION_THRESHOLD = 16
_COMPACTED_PREFIX = "compacted_after_"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


@dataclass
class MergedTable:
    """A merge-on-read table whose batches are transformed by ``prepare`` and reduced by ``combine``.

    ``combine`` must give the same result however its input is split or ordered, as sums and "latest wins"
    do. Merging then writes only the batch instead of rewriting the table: each batch is stored as a separate
    part, and the parts are combined on read. Once there are more than ``compact_after`` parts, the newer ones
    are compacted into one; an old part is rewritten only when the newer parts total at least its size.

    With ``sort_by``, a filter on that column reads only the few Parquet pages that can contain matching values.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Transform
    prepare: Transform = unchanged
    compact_after: int = COMPACTION_THRESHOLD
    sort_by: str | None = None

    def __post_init__(self) -> None:
        self._versions = VersionedOutput(self.spark, self.path)

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, skipping ``prepare``, if it has no committed version yet."""
        if not self._versions.finished():
            self._write("start", self.combine(rows))

    def holds(self, batch_id: int | str) -> bool:
        """Return whether the given batch has already been merged."""
        return any(
            version.label == f"batch-{batch_id}"
            for version in self._versions.finished()
        )

    def merge(self, batch_id: int | str, rows: DataFrame) -> None:
        """Merge ``rows`` atomically. This is a no-op if ``batch_id`` has already been merged."""
        if not self.holds(batch_id):
            self._add(batch_id, rows)

    def merge_backlog(
        self, source: str, schema: StructType, sequence_col: str, num_batches: int
    ) -> None:
        """Merge unprocessed rows from the Parquet table ``source``, in ``num_batches`` ranges of ``sequence_col``.

        Files may land in any order. A fully merged file is not read again unless it changes. Each batch also
        records its sequence numbers, so a row is merged once even if it is redelivered or a run is interrupted.
        """
        if num_batches < 1:
            raise ValueError(
                f"The number of batches must be at least 1, not {num_batches}"
            )
        source_files = self.spark.read.format("binaryFile").load(source).drop("content")
        manifests = VersionedOutput(self.spark, f"{self.path}/merged_files")
        if manifests.finished():
            merged_files = self.spark.read.schema(source_files.schema).parquet(
                *(path for _, path in manifests.finished())
            )
            source_files = source_files.exceptAll(merged_files)
        new_files = source_files.toArrow()
        if not len(new_files):
            return
        paths = [escape_glob(unquote(path)) for path in new_files["path"].to_pylist()]
        pending = self.spark.read.schema(schema).parquet(*paths)
        low, high = pending.agg(F.min(sequence_col), F.max(sequence_col)).first()
        if low is not None:
            pending = self._without_merged_rows(
                pending, F.col(sequence_col).between(low, high), sequence_col
            )
            stride = (high - low) // num_batches + 1
            for start in range(low, high + 1, stride):
                rows = pending.filter(
                    F.col(sequence_col).between(start, min(start + stride - 1, high))
                )
                self._add(f"from_{start}", rows, rows.select(sequence_col))
        with manifests.attempt("files") as output_dir:
            self.spark.createDataFrame(new_files).coalesce(1).write.mode(
                "append"
            ).parquet(output_dir)

    def read(self, key_filter: Transform = unchanged) -> DataFrame:
        """Return the current rows. ``key_filter`` restricts them to a subset of keys before any shuffle."""
        parts = self._parts()
        rows = key_filter(self._scan(parts))
        return self.combine(rows) if len(parts) > 1 else rows

    def superseded(self) -> list[str]:
        """Return the directories replaced by compaction. They can be deleted once they have no active readers."""
        current = set(self._parts())
        return [
            version.path
            for version in self._versions.finished()
            if version.path not in current
        ]

    def _add(
        self,
        batch_id: int | str,
        rows: DataFrame,
        sequence_numbers: DataFrame | None = None,
    ) -> None:
        with self._versions.attempt(f"batch-{batch_id}") as output_dir:
            self._save(self.combine(self.prepare(rows)), output_dir)
            if sequence_numbers is not None:
                sequence_numbers.write.parquet(self._arrivals_of(output_dir))
        if len(self._parts()) > self.compact_after:
            self._compact()

    def _without_merged_rows(
        self, rows: DataFrame, in_range: Column, sequence_col: str
    ) -> DataFrame:
        committed = self._versions.finished()
        sequence_paths = [
            self._arrivals_of(path)
            for label, path in committed
            if label.startswith("batch-from_")
        ]
        if not sequence_paths:
            return rows
        merged = (
            self.spark.read.schema(rows.select(sequence_col).schema)
            .parquet(*sequence_paths)
            .filter(in_range)
        )
        return (
            rows if merged.isEmpty() else rows.join(merged, sequence_col, "left_anti")
        )

    def _arrivals_of(self, part: str) -> str:
        """Return the path of a batch's sequence numbers. They take effect on commit and survive compaction."""
        return f"{self.path}/arrivals/{part.rpartition('/')[2]}"

    def _parts(self) -> list[str]:
        """Return the current parts, oldest first. A compacted part's label records how many older parts it retained."""
        parts: list[str] = []
        for label, path in self._versions.finished():
            if label.startswith(_COMPACTED_PREFIX):
                parts = parts[: int(label.removeprefix(_COMPACTED_PREFIX))]
            parts.append(path)
        return parts

    def _compact(self) -> None:
        parts = self._parts()
        sizes = [get_size_bytes(self.spark, part) for part in parts]
        num_retained = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(parts) - 2,
        )
        self._write(
            f"{_COMPACTED_PREFIX}{num_retained}",
            self.combine(self._scan(parts[num_retained:])),
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts)

    def _write(self, label: str, rows: DataFrame) -> None:
        with self._versions.attempt(label) as output_dir:
            self._save(rows, output_dir)

    def _save(self, rows: DataFrame, output_dir: str) -> None:
        if self.sort_by:
            rows.sortWithinPartitions(self.sort_by).write.options(
                **_SMALL_PAGE_OPTIONS
            ).mode("append").parquet(output_dir)
        else:
            rows.write.mode("append").parquet(output_dir)
