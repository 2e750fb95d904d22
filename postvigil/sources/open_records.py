"""Read arbitrary CSV and JSON files into a single table of records, preserving every field.

No schema is supplied or inferred. Each record stores its fields in a map from name to VARIANT, keyed by its file's
header for CSV and by the object's keys for JSON. Each file is validated as a whole, and only valid files yield records.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.operators.groups import lookup_join
from postvigil.operators.sizing import spread
from postvigil.session import temporarily
from postvigil.sources.boundaries import SYNTAX_BY_FORMAT
from postvigil.sources.parsing import EMPTY, MALFORMED, OK, UNSUPPORTED
from postvigil.sources.record_scan import scan_records
from postvigil.sources.scratch import Scratch

# Matches a CSV field after any leading blank lines: an optional quoted part, unquoted text, then the delimiter.
_CSV_FIELD_PATTERN = r'\G(?:\A(?:\r?\n)*+)?(?:"((?:[^"]++|"")*+)")?+((?:[^,\r\n]++|\r(?!\n))*+)(?:,|\r?\n)'
_CSV_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

_FIELDS_TYPE = "map<string,variant>"

# Maps VARIANT type prefixes to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


class SchemalessFiles(NamedTuple):
    """Metadata and parsed records for a set of files.

    * ``files``: ``file_id``, ``file_name``, ``landed_at``, ``status`` and the number of ``records``.
    * ``records``: ``file_id``, ``file_format``, ``landed_at``, zero-based ``record_no`` and ``byte_offset``, and
      ``fields``. For duplicate field names, CSV keeps the first value and JSON the last. CSV values remain raw
      strings, and a record shorter than the header omits the trailing fields.
    """

    files: DataFrame
    records: DataFrame

    def unreadable(self) -> DataFrame:
        """Return the rejected files with the ``reason`` for each."""
        rejected = self.files.filter(F.col("status") != OK)
        return rejected.select(
            "file_id", "file_name", "landed_at", F.col("status").alias("reason")
        )


def read_schemaless_path(
    spark: SparkSession, path: str, scratch: Scratch
) -> SchemalessFiles:
    """Read a file, or a directory recursively. ``file_name`` is the full path and ``file_id`` is its hash."""

    def read_lines(file_format: str) -> DataFrame:
        options = {
            "lineSep": SYNTAX_BY_FORMAT[file_format].separator,
            "pathGlobFilter": f"*.{file_format}",
        }
        return spark.read.text(path, recursiveFileLookup=True, **options).select(
            F.xxhash64(_normalize_path("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.lit(file_format).alias("file_format"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("value").cast("binary").alias("line"),
        )

    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # A scan skips zero-byte files, but inputFiles() includes them.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(listing.inputFiles(), pa.string())})
    )
    modification_times = listing.select(
        F.col("_metadata.file_path").alias("uri"), "modificationTime"
    )
    files = (
        modification_times.unionByName(uris, allowMissingColumns=True)
        .groupBy(_normalize_path("uri").alias("uri"))
        .agg(F.max("modificationTime").alias("landed_at"))
    )
    file_name = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
    lines = functools.reduce(DataFrame.union, map(read_lines, SYNTAX_BY_FORMAT))
    return _read_schemaless(
        files.select(F.xxhash64("uri").alias("file_id"), file_name, "landed_at"),
        lines,
        scratch,
    )


def read_schemaless_bodies(post_files: DataFrame, scratch: Scratch) -> SchemalessFiles:
    """Read files stored as table rows, with each file's full contents in ``body``."""
    lines = spread(post_files, "file_id").select(
        "file_id",
        F.lit(0).cast("long").alias("block"),
        _file_format().alias("file_format"),
        F.octet_length("body").cast("long").alias("file_bytes"),
        F.col("body").cast("binary").alias("line"),
    )
    return _read_schemaless(post_files.drop("body"), lines.dropna(), scratch)


def field_text(name: str) -> Column:
    """Return a :class:`SchemalessFiles` record field as text: null if missing or null, JSON for arrays and objects."""
    return F.col("fields")[name].cast("string")


def field_report(records: DataFrame) -> DataFrame:
    """Report record counts, file counts and first and last landing times per format, ``field`` and ``value_type``."""
    text = F.col("value").cast("string")
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_types = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    value_type = (
        F.when(
            F.col("file_format") == "json",
            F.coalesce(json_types[variant_type], F.lit("number")),
        )
        .when(text == "", "null")
        .when(text.rlike(_CSV_NUMBER_PATTERN), "number")
        .otherwise("string")
    )
    values = records.select(
        "file_id",
        "file_format",
        "landed_at",
        F.explode("fields").alias("field", "value"),
    )
    return values.groupBy("file_format", "field", value_type.alias("value_type")).agg(
        F.count("*").alias("records"),
        F.count_distinct("file_id").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def _read_schemaless(
    files: DataFrame, lines: DataFrame, scratch: Scratch
) -> SchemalessFiles:
    with Scratch(files.sparkSession) as scan_scratch:
        scan = scan_records(lines, scan_scratch)
        with temporarily(
            files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
        ):
            parsed = scratch.store(_parse_records(scan.records))
        file_statuses = scratch.store(_validate_files(files, scan.files, parsed))

    valid_files = file_statuses.filter(F.col("status") == OK).select(
        "file_id", "landed_at", "status", "header"
    )
    is_csv = F.col("file_format") == "csv"
    entries = F.transform(
        "values",
        lambda value, index: F.struct(F.get("header", index).alias("name"), value),
    )
    csv_fields = F.map_from_entries(
        F.filter(entries, lambda entry: entry["name"].isNotNull())
    )
    rows = lookup_join(
        parsed.filter("is_record").drop("header"), valid_files, ["file_id"], ["number"]
    ).dropna(subset="status")
    fields = F.when(is_csv, csv_fields.cast(_FIELDS_TYPE)).otherwise(
        F.col("object").cast(_FIELDS_TYPE)
    )
    record_no = (F.col("number") - is_csv.cast("int")).alias("record_no")
    records = rows.select(
        "file_id",
        "file_format",
        "landed_at",
        record_no,
        "byte_offset",
        fields.alias("fields"),
    )
    return SchemalessFiles(file_statuses.drop("header"), records)


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into CSV ``values`` or a JSON ``object``, and check JSON array and JSON Lines syntax."""
    text = F.col("text")
    is_csv = F.col("file_format") == "csv"
    is_first = F.col("number") == 0
    is_trailing = F.col("is_rest")
    prefix = F.when(is_csv, F.regexp_extract(text, r"\A(?:\r?\n)*+", 0)).otherwise(
        F.substring_index(text, "{", 1)
    )
    quoted, unquoted = (
        F.regexp_extract_all(text, F.lit(_CSV_FIELD_PATTERN), group) for group in (1, 2)
    )
    values = F.zip_with(
        quoted,
        unquoted,
        lambda escaped, suffix: F.concat(
            F.replace(escaped, F.lit('""'), F.lit('"')), suffix
        ),
    )
    body = F.substr(text, F.length("lead") + 1)
    parsed = records.withColumn("lead", prefix).withColumns(
        {
            "values": F.when(is_csv & ~is_trailing, values),
            "object": F.when(~is_csv & (body != ""), F.try_parse_json(body)),
            "marks": F.translate("lead", " \t\r\n", ""),
        }
    )

    delimiters = F.col("marks")
    is_object = F.col("object").isNotNull()
    is_prefix_only = text == F.col("lead")
    valid_in_array = F.when(
        is_trailing,
        is_prefix_only & (delimiters == F.when(is_first, "[]").otherwise("]")),
    ).otherwise(is_object & (delimiters == F.when(is_first, "[").otherwise(",")))
    is_json_line = (
        is_object & (is_first | F.col("lead").contains("\n")) & ~body.contains("\n")
    )
    return parsed.select(
        "file_id",
        "file_format",
        "number",
        "values",
        "object",
        (F.col("byte_offset") + F.octet_length("lead")).alias("byte_offset"),
        F.when(is_csv, ~is_first & ~is_trailing)
        .otherwise(is_object)
        .alias("is_record"),
        F.when(is_first, F.col("values")).alias("header"),
        F.array_size("values").alias("width"),
        (is_csv | valid_in_array).alias("fits_array"),
        (is_csv | (delimiters == "") & (is_prefix_only | is_json_line)).alias(
            "fits_lines"
        ),
    )


def _validate_files(
    files: DataFrame, scanned: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Return each file with its ``status``, ``records`` count and CSV ``header``, with repeated names set to null."""
    file_stats = parsed.groupBy("file_id").agg(
        F.count_if("is_record").alias("records"),
        F.flatten(F.collect_list("header")).alias("header"),
        F.max("width").alias("width"),
        (F.bool_and("fits_array") | F.bool_and("fits_lines")).alias("well_formed"),
    )
    status = (
        F.when(_file_format().isNull(), UNSUPPORTED)
        .when(~F.col("well_formed") | (F.col("width") > F.size("header")), MALFORMED)
        .otherwise(F.coalesce("status", F.lit(EMPTY)))
    )
    header = F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )
    file_statuses = (
        files.join(scanned, "file_id", "left")
        .join(file_stats, "file_id", "left")
        .withColumn("status", status)
    )
    record_count = F.when(F.col("status") == OK, F.col("records")).otherwise(0)
    return file_statuses.select(
        *files.columns, "status", record_count.alias("records"), header.alias("header")
    )


def _file_format() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("file_name").endswith(f".{name}"), name)
            for name in SYNTAX_BY_FORMAT
        )
    )


def _normalize_path(uri: str) -> Column:
    """Normalize a URI without a host to one slash, since Spark reports it with either one or three."""
    return F.replace(uri, F.lit(":///"), F.lit(":/"))
