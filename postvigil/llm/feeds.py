"""Publish the records of a bucketed table to the tasks that read them, each time they change.

Each bucket stores the readers of its records once. Every later update then takes a scan and one shuffle, without
sending requests or keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postvigil.llm.parcels import (
    SINGLE_PASS,
    PARCEL_COLUMNS,
    RecordLayout,
    Records,
    ShuffleRoute,
    ShufflePass,
    iter_rows,
    select,
)

# Request fields: the requesting bucket, and the index at which it expects the response.
RETURN_ADDRESS = {"reader": "i8", "number": "i4"}

_READERS_LAYOUT = RecordLayout(**RETURN_ADDRESS, row="i4")


def return_address(reader: int, indices: np.ndarray) -> dict[str, np.ndarray]:
    """Build the ``RETURN_ADDRESS`` fields for requests from one bucket."""
    return {"reader": np.full(len(indices), reader), "number": indices}


def pack_readers(requests: Records, wanted: np.ndarray, keep_mask: np.ndarray) -> bytes:
    """Serialize a bucket's ``readers``. ``wanted`` maps requests to candidates; ``keep_mask`` marks those stored."""
    matched = np.flatnonzero(keep_mask[wanted])
    rows = keep_mask.cumsum()[wanted[matched]] - 1
    return _READERS_LAYOUT.pack(
        reader=requests.reader[matched], number=requests.number[matched], row=rows
    )


class Feed(ShuffleRoute):
    """Shuffle route that sends selected record fields to reader buckets with ids below ``readers``."""

    def __init__(self, readers: int, **types: str):
        super().__init__(readers, number=RETURN_ADDRESS["number"], **types)
        self.names = list(types)

    def publish(
        self,
        df: DataFrame,
        unpack: Callable[[bytes], Records],
        shuffle_pass: ShufflePass = SINGLE_PASS,
    ) -> DataFrame:
        """Return payloads that route the records in each ``parcel`` to its ``readers`` in this ``shuffle_pass``."""

        def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                records, readers = unpack(row["parcel"]), _READERS_LAYOUT.unpack(
                    row["readers"]
                )
                if shuffle_pass != SINGLE_PASS:
                    readers = select(readers, shuffle_pass.has(readers.reader))
                fields = {
                    name: getattr(records, name).take(readers.row, axis=0)
                    for name in self.names
                }
                yield from self.send(
                    readers.reader, number=readers.number, **fields
                ).to_batches()

        return self.delivered(
            df.select("parcel", "readers").mapInArrow(emit_records, PARCEL_COLUMNS)
        )

    def read(self, payloads: pa.Table, size: int) -> Records:
        """Return a reader task's ``size`` responses in request order, with zeros for missing records."""
        received = self.unpack(payloads)
        responses = {name: np.zeros(size, self.types[name]) for name in self.names}
        for name, values in responses.items():
            values[received.number] = getattr(received, name)
        return Records(**responses)
