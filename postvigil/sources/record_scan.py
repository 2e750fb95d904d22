"""Split CSV and JSON files of any size into numbered records, using multiple tasks per file.

Spark reads a file with multi-line records in a single task, because a reader starting mid-file can't know whether it
is inside quotes. Here each task scans its chunks under both initial quote states (:mod:`postvigil.sources.boundaries`).
Running totals over small per-chunk summaries then resolve each chunk's actual quote state and its record and byte
offsets. Only records that cross a chunk boundary are shuffled.
"""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postvigil.functions.columns import let, zero_if_null
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.boundaries import SYNTAX_BY_FORMAT
from postvigil.sources.parsing import EMPTY, MALFORMED, OK
from postvigil.sources.scratch import Scratch

# Lines are joined into chunks of about this size.
PIECE_BYTES = 1 << 20

# A record must fit in a single task, so a file with a record above this limit gets the status OVERSIZED.
MAX_RECORD_BYTES = 64 << 20
OVERSIZED = "oversized"

_BOM_LENGTH = len(codecs.BOM_UTF8)
_CHUNK_KEY = ["file_id", "block", "piece"]
_SUMMARY_TYPE = pa.struct(
    {
        "ends_quoted": pa.bool_(),
        "deeper": pa.int64(),
        "floor": pa.int64(),
        "closed": pa.int32(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "block": pa.int64(),
        "file_format": pa.string(),
        "file_bytes": pa.int64(),
        "piece": pa.int64(),
        "size": pa.int32(),
        "blank": pa.bool_(),
        "readings": pa.list_(_SUMMARY_TYPE),
        "ends": pa.list_(pa.list_(pa.int32())),
        "data": pa.binary(),
    }
)


class ScanResult(NamedTuple):
    """``files`` has a ``status`` per ``file_id``, and ``records`` has the contents of the files that passed the scan.

    Each record has its ``number`` in the file, its ``byte_offset`` and its ``text``, which starts right after the
    previous record. Trailing content after a file's last record is an extra row, flagged ``is_rest``.
    """

    files: DataFrame
    records: DataFrame


def scan_records(lines: DataFrame, scratch: Scratch) -> ScanResult:
    """Find the records in ``lines``: ``file_id``, ``block``, ``file_format``, ``file_bytes`` and the binary ``line``.

    Each file must be either split on its format's separator or unsplit. The lines of a block must be consecutive
    within one partition, and the blocks of a file are ordered by ``block``.
    """
    chunks = scratch.store(
        lines.mapInArrow(_scan_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    positions = scratch.store(_resolve_chunk_positions(chunks.drop("ends", "data")))
    valid_positions = broadcast_if_small(positions).where(F.col("status") == OK)
    resolved = chunks.select(*_CHUNK_KEY, "ends", "data").join(
        valid_positions, _CHUNK_KEY
    )
    record_ends = F.slice(F.col("ends")[F.col("quoted")], 1, F.col("closed"))
    resolved = resolved.withColumn(
        "cuts", F.concat(F.lit([0]), record_ends, F.array("size"))
    )

    def is_complete(index: Column) -> Column:
        return ((index > 0) | F.col("opens_file")) & (
            (index < F.col("closed")) | F.col("closes_file")
        )

    complete_records = _split_chunks(
        resolved, F.filter(F.sequence(F.lit(0), "closed"), is_complete)
    )
    fragment_indices = F.filter(
        F.array_distinct(F.array(F.lit(0), "closed")), lambda index: ~is_complete(index)
    )
    fragments = F.sort_array(F.collect_list(F.struct("byte_offset", "text")))["text"]
    reassembled_records = (
        _split_chunks(resolved, fragment_indices)
        .groupBy("file_id", "file_format", "number")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            F.array_join(fragments, "").alias("text"),
            F.bool_or("is_rest").alias("is_rest"),
        )
    )
    records = complete_records.unionByName(reassembled_records).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return ScanResult(
        positions.where("opens_file").select("file_id", "status"), records
    )


def _scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_ids = itertools.count()
    previous_block = None
    for batch in filter(len, batches):
        lines, chunks = batch["line"].to_pylist(), []
        size_buckets = np.cumsum([len(line) + 1 for line in lines]) // PIECE_BYTES
        keys = np.array([batch["file_id"], batch["block"], size_buckets])
        starts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
        chunk_metadata = batch.drop_columns("line").take(starts).to_pylist()
        for metadata, start, end in zip(
            chunk_metadata, starts, [*starts[1:], len(lines)]
        ):
            syntax = SYNTAX_BY_FORMAT[metadata["file_format"]]
            block = (metadata["file_id"], metadata["block"])
            data = syntax.rejoin(
                lines[start:end], metadata["block"] == 0 and block != previous_block
            )
            scans, previous_block = syntax.read(data), block
            chunks.append(
                metadata
                | {
                    "piece": next(chunk_ids),
                    "size": len(data),
                    "blank": not data.decode(errors="replace").strip(),
                    "readings": [(*scan[:-1], len(scan.ends)) for scan in scans],
                    "ends": [scan.ends.astype(np.int32) for scan in scans],
                    "data": data,
                }
            )
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _resolve_chunk_positions(summaries: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state (``quoted``), count of record ends (``closed``) and file position."""
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block", "piece")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column | str) -> Column:
        return zero_if_null(F.sum(value).over(preceding_window))

    # A chunk whose two scans end in the same quote state resets the state. Any other chunk toggles or preserves it.
    end_if_unquoted, end_if_quoted = (
        F.col("readings")[quoted]["ends_quoted"] for quoted in (0, 1)
    )
    flips_at_reset = zero_if_null(
        F.max(F.when(end_if_unquoted == end_if_quoted, F.col("flips"))).over(
            preceding_window
        )
    )
    scan = F.col("readings")[F.col("quoted")]
    resolved = (
        summaries.withColumn("flips", sum_preceding(end_if_unquoted.cast("int")))
        .withColumn("quoted", ((F.col("flips") - flips_at_reset) % 2).cast("int"))
        .withColumn("floor", sum_preceding(scan["deeper"]) + scan["floor"])
        .withColumn("closed", F.when(F.col("floor") == 0, scan["closed"]).otherwise(0))
    )

    # The line reader drops a byte order mark and a trailing separator. Infer both from the file size.
    dropped_bytes = F.col("file_bytes") - F.sum("size").over(file_window)
    has_dropped_brace = dropped_bytes.isin(1, _BOM_LENGTH + 1)
    resolved = resolved.withColumns(
        {
            "number": sum_preceding("closed"),
            "byte_offset": sum_preceding("size")
            + F.when(dropped_bytes > 1, _BOM_LENGTH).otherwise(0),
            "ending": F.when(has_dropped_brace, "}").otherwise(""),
            "opens_file": F.lag("piece").over(ordered_window).isNull(),
            "closes_file": F.lead("piece").over(ordered_window).isNull(),
        }
    )
    is_malformed = (F.col("closes_file") & scan["ends_quoted"]) | (F.col("floor") < 0)
    is_unbalanced = F.sum(scan["deeper"]).over(file_window) != F.length("ending")
    last_closed_chunk_end = F.max(
        F.when(F.col("closed") > 0, F.col("byte_offset") + F.col("size"))
    ).over(preceding_window)
    resolved = resolved.withColumn(
        "open_bytes", F.col("byte_offset") - zero_if_null(last_closed_chunk_end)
    )
    status = (
        F.when(F.bool_and("blank").over(file_window) & (F.col("ending") == ""), EMPTY)
        .when(F.bool_or(is_malformed).over(file_window) | is_unbalanced, MALFORMED)
        .when(F.max("open_bytes").over(file_window) > MAX_RECORD_BYTES, OVERSIZED)
        .otherwise(OK)
    )
    return resolved.withColumn("status", status).drop(
        "readings", "blank", "file_bytes", "flips", "floor", "open_bytes"
    )


def _split_chunks(chunks: DataFrame, indices: Column) -> DataFrame:
    """Return one row for each of a chunk's ``indices``, holding the segment from that boundary to the next."""

    def extract_segment(data: Column, offsets: Column, index: Column) -> Column:
        is_trailing = F.col("closes_file") & (index == F.col("closed"))
        text = data.substr(
            offsets[index] + 1, offsets[index + 1] - offsets[index]
        ).cast("string")
        return F.struct(
            (F.col("number") + index).alias("number"),
            (F.col("byte_offset") + offsets[index]).alias("byte_offset"),
            F.when(is_trailing, F.concat(text, "ending")).otherwise(text).alias("text"),
            is_trailing.alias("is_rest"),
        )

    def extract_segments(data: Column) -> Column:
        return let(
            F.col("cuts"),
            lambda offsets: F.transform(
                indices, lambda index: extract_segment(data, offsets, index)
            ),
        )

    return chunks.select(
        "file_id", "file_format", F.inline(let(F.col("data"), extract_segments))
    )
