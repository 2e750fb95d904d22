"""Parse the body of an exported file into records.

Spark's readers require paths, silently repair malformed files, and don't number records. Files that arrive as
column values and must be validated as a whole are therefore parsed with the standard library inside Spark tasks.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa

OK = "ok"
UNSUPPORTED = "unsupported"
EMPTY = "empty"
MALFORMED = "malformed"


def parse_file(name: str, body: str | None) -> tuple[str, set[str], list[dict]]:
    """Return the file's status and, if it is readable, its field names and records."""
    parser = {".csv": _parse_csv, ".json": _parse_json}.get(name[name.rfind(".") :])
    if parser is None:
        return UNSUPPORTED, set(), []
    if not body or body.isspace():
        return EMPTY, set(), []
    try:
        return OK, *parser(body)
    except (ValueError, RecursionError, csv.Error):
        return MALFORMED, set(), []


def split_batches(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``body`` with ``status``, ``fields`` and ``records``, extracting the ``wanted`` fields as strings."""
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        statuses, field_names, values = [], [], []
        for name, body in zip(batch["file_name"], batch["body"]):
            status, fields, records = parse_file(name.as_py(), body.as_py())
            statuses.append(status)
            field_names.append(
                [field for field in wanted if field in fields] if status == OK else None
            )
            values.append(
                [
                    [_as_text(record.get(field)) for field in wanted]
                    for record in records
                ]
            )
        yield (
            batch.drop_columns("body")
            .append_column("status", pa.array(statuses, pa.string()))
            .append_column("fields", pa.array(field_names, string_list_type))
            .append_column("records", pa.array(values, pa.list_(string_list_type)))
        )


def _parse_csv(body: str) -> tuple[set[str], list[dict]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(body) + 2))
    # The appended blank line is a sentinel: it parses as an empty row unless an unclosed quote consumes it.
    *rows, sentinel_row = csv.reader(io.StringIO(body + "\n\n", newline=""))
    if sentinel_row:
        raise ValueError("a quoted field never closes")
    header, *records = filter(None, rows)
    if any(len(record) > len(header) for record in records):
        raise ValueError("a record has more fields than the header")
    return set(header), [dict(zip(header, record)) for record in records]


def _parse_json(body: str) -> tuple[set[str], list[dict]]:
    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    ).decode
    if body.lstrip().startswith("["):
        records = decode(body)
    else:
        records = [decode(line) for line in body.split("\n") if line.strip()]
    if not all(isinstance(record, dict) for record in records):
        raise ValueError("a record is not an object")
    return set().union(*records), records


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _as_text(value: object) -> str | None:
    if not isinstance(value, str):
        return None if value is None else json.dumps(value)
    # JSON can contain unpaired surrogates, which UTF-8 cannot encode.
    return value if value.isascii() else value.encode(errors="replace").decode()
