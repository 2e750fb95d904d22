"""Shuffle large numbers of small records, such as one per word or per byte, as compressed binary blobs ("parcels").

As a Spark row, such a record costs several times its own size and about a microsecond per shuffle. Each task therefore
packs all of its records for a bucket into a single row, and Spark shuffles and groups those rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData

from postvigil.llm.arrays import run_start_mask

PARCEL_COLUMNS = "bucket long, parcel binary"

# Number of records a task holds in memory at a time.
BUCKET_RECORDS = 1_000_000

# Maximum number of parcels a task splits its records into.
FAN_OUT = 1024

_BUCKETS_PER_TASK = 4

# Columnar records: each attribute is an array with one element per record.
Records = SimpleNamespace


def required_buckets(records: int) -> int:
    """Return the number of buckets needed to keep each within ``BUCKET_RECORDS``."""
    return records // BUCKET_RECORDS + 1


class ShufflePass(NamedTuple):
    """One of ``count`` equal subsets of the buckets. Processing them sequentially reduces peak disk usage."""

    number: int
    count: int

    def has(self, bucket: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether each ``bucket`` belongs to this pass."""
        return bucket % self.count == self.number


SINGLE_PASS = ShufflePass(0, 1)


def plan_passes(buckets: int, max_passes: int) -> list[ShufflePass]:
    """Plan one pass for a few ``buckets``, scaling up to ``max_passes`` by the time routing needs a second shuffle."""
    num_passes = min(buckets * max_passes // FAN_OUT + 1, max_passes)
    return [ShufflePass(i, num_passes) for i in range(num_passes)]


def repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition ``rows`` by ``bucket``, with a few buckets per task regardless of the bucket count.

    Compressed records take much more work than their size suggests, so this isn't left to adaptive query execution.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(buckets // _BUCKETS_PER_TASK, min(buckets, cores) * 2), "bucket"
    )


def group_by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Apply :func:`repartition_by_bucket` and group by ``bucket``.

    Two results with equal ``buckets`` are co-partitioned, so they can be cogrouped without another shuffle.
    """
    return repartition_by_bucket(rows, buckets).groupBy("bucket")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of ``batches``, copying one at a time because each may be large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def coalesce_batches(pieces: Iterable[Records]) -> Iterator[Records]:
    """Merge small batches into batches of about ``BUCKET_RECORDS`` records."""
    buffer, count = [], 0
    for batch in pieces:
        buffer.append(batch)
        count += len(next(iter(vars(batch).values())))
        if count >= BUCKET_RECORDS:
            merged, buffer, count = concatenate(buffer), [], 0
            yield merged
    if count:
        yield concatenate(buffer)


def concatenate(pieces: Sequence[Records]) -> Records:
    """Concatenate the record batches in ``pieces``, preserving order."""
    return Records(
        **{
            name: np.concatenate([getattr(batch, name) for batch in pieces])
            for name in vars(pieces[0])
        }
    )


def select(records: Records, rows: np.ndarray) -> Records:
    """Select records by index or boolean mask."""
    return Records(**{name: values[rows] for name, values in vars(records).items()})


class RecordLayout:
    """A record schema of field names and NumPy dtypes. A dtype such as ``3i8`` is a fixed-size array per record."""

    def __init__(self, **types: str):
        self.types = {name: np.dtype(dtype) for name, dtype in types.items()}
        self._width = sum(dtype.itemsize for dtype in self.types.values())

    def pack(self, **columns: np.ndarray) -> bytes:
        """Serialize and compress the records into one parcel."""
        count = len(next(iter(columns.values())))
        data = np.empty(count * self._width, np.uint8)
        for name, field in self._fields(data, count):
            field[:] = (
                np.ascontiguousarray(columns[name], self.types[name].base)
                .view(np.uint8)
                .reshape(field.shape)
            )
        return count.to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)

    def unpack(self, parcels: pa.Table | bytes) -> Records:
        """Deserialize a single parcel, or every parcel in a table's ``parcel`` column."""
        parcels = (
            [parcels] if isinstance(parcels, bytes) else parcels["parcel"].to_pylist()
        )
        counts = [_record_count(parcel) for parcel in parcels]
        columns = {
            name: np.empty(sum(counts), dtype) for name, dtype in self.types.items()
        }
        offset = 0
        for parcel, count in zip(parcels, counts):
            data = np.frombuffer(
                pa.decompress(parcel[4:], count * self._width, "zstd", asbytes=True),
                np.uint8,
            )
            for name, field in self._fields(data, count):
                columns[name][offset : offset + count].view(np.uint8).reshape(
                    field.shape
                )[:] = field
            offset += count
        return Records(**columns)

    def _fields(self, data: np.ndarray, count: int) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each field's name and a ``[record, byte]`` view of its slice of ``data``."""
        for name, dtype in self.types.items():
            field = data[: count * dtype.itemsize]
            data = data[count * dtype.itemsize :]
            # The high bytes of counts and positions rarely vary, so they compress best when stored contiguously.
            yield name, field.reshape(
                (count, dtype.itemsize), order="F" if dtype.base.kind == "i" else "C"
            )


class ShuffleRoute(RecordLayout):
    """Routes records to ``buckets`` numbered buckets.

    With more than ``FAN_OUT`` buckets, parcels would shrink to single records. Routing then uses multiple shuffles,
    each partitioning on the next digit of the bucket ID. Intermediate buckets forward their records in batches of about
    ``BUCKET_RECORDS``, regardless of how many they receive.
    """

    def __init__(self, buckets: int, **types: str):
        num_shuffles = next(
            count for count in itertools.count(1) if FAN_OUT**count >= buckets
        )
        # The smallest sufficient base gives every shuffle the same fan-out and keeps parcels large.
        self.fan_out = next(
            base for base in itertools.count(1) if base**num_shuffles >= buckets
        )
        self.buckets, self.span, self._lot_records = (
            buckets,
            self.fan_out ** (num_shuffles - 1),
            BUCKET_RECORDS,
        )
        super().__init__(**types, **({"destination": "i8"} if self.span > 1 else {}))

    def send(self, destination: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Pack records into ``PARCEL_COLUMNS`` rows for routing to their buckets. Must be called inside a task."""
        return self._forward(
            TaskContext.get().partitionId(),
            self.span,
            {**columns, "destination": destination},
        )

    def arrivals(self, parcels: DataFrame) -> GroupedData:
        """Route ``parcels`` and group them by destination bucket."""
        return self.delivered(parcels).groupBy("bucket")

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Apply any intermediate shuffles, returning parcels whose ``bucket`` is their final destination."""
        span = self.span
        while span > 1:
            span //= self.fan_out
            df = repartition_by_bucket(
                parcels, self.buckets // _BUCKETS_PER_TASK + 1
            ).sortWithinPartitions("bucket")
            parcels = df.mapInArrow(self._relay(span), PARCEL_COLUMNS)
        return parcels

    def unpack(self, parcels: pa.Table | bytes) -> Records:
        """Deserialize the records and drop the ``destination`` routing field."""
        records = RecordLayout.unpack(self, parcels)
        vars(records).pop("destination", None)
        return records

    def _relay(
        self, span: int
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def forward_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket, parcels in _batches_by_bucket(batches, self._lot_records):
                yield from self._forward(
                    bucket, span, vars(RecordLayout.unpack(self, parcels))
                ).to_batches()

        return forward_batches

    def _forward(
        self, source_id: int, span: int, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        prefixes = columns["destination"] // span
        order = np.argsort((prefixes % self.fan_out).astype(np.uint16), kind="stable")
        starts = np.flatnonzero(run_start_mask(prefixes[order]))
        sorted_columns = {
            name: columns[name].take(order, axis=0) for name in self.types
        }
        parcels = [
            self.pack(
                **{name: values[start:end] for name, values in sorted_columns.items()}
            )
            for start, end in zip(starts, [*starts[1:], len(order)])
        ]
        next_buckets = prefixes[order[starts]] * span + source_id % span
        return pa.table(
            {
                "bucket": pa.array(next_buckets, pa.int64()),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )


def _record_count(parcel: bytes) -> int:
    return int.from_bytes(parcel[:4], "little")


def _batches_by_bucket(
    batches: Iterable[pa.RecordBatch], records: int
) -> Iterator[tuple[int, pa.Table]]:
    """Batch consecutive parcels with the same ``bucket``, flushing once the record count reaches ``records``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    for bucket, group in itertools.groupby(rows, key=lambda row: row[0]):
        buffer, count = [], 0
        for _, parcel in group:
            buffer.append(parcel.as_py())
            count += _record_count(buffer[-1])
            if count >= records:
                yield bucket, pa.table({"parcel": buffer})
                buffer, count = [], 0
        if buffer:
            yield bucket, pa.table({"parcel": buffer})
