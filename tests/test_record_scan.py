"""Reading files of any size and shape, against Python's own parsers. All broken files are made up for the tests."""

import csv
import io
import json
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postvigil.jobs.classify import classify_with_statistics
from postvigil.jobs.transfer import consolidate_post_files, import_file
from postvigil.session import temporarily
from postvigil.sources import record_scan
from postvigil.sources.boundaries import read_csv
from postvigil.sources.open_records import read_schemaless_bodies, read_schemaless_path
from postvigil.sources.parsing import parse_file
from postvigil.sources.posts import read_posts
from postvigil.sources.schemas import POSTS_SCHEMA
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader
from tests.awkward import TEXTS
from tests.support import (
    BASE_TIMESTAMP,
    read_table,
    rows,
    list_scratch_tables,
    collect_sorted_tuples,
)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


@pytest.fixture
def small_pieces(spark, monkeypatch):
    """Split files into chunks of a few lines and input partitions of 2 KB."""
    monkeypatch.setattr(record_scan, "PIECE_BYTES", 7)
    with temporarily(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        with temporarily(spark, "spark.sql.files.openCostInBytes", "1"):
            yield


def parse_reference_records(name, body):
    """Return a file's parse status and records. For duplicate CSV column names, keep the first value."""
    status = parse_file(name, body)[0]
    if status != "ok":
        return status, []
    if name.endswith(".json"):
        is_array = body.lstrip().startswith("[")
        return status, (
            json.loads(body)
            if is_array
            else [json.loads(line) for line in body.split("\n") if line.strip()]
        )
    header, *records = filter(None, csv.reader(io.StringIO(body, newline="")))
    return status, [dict(reversed(list(zip(header, record)))) for record in records]


def collect_records_by_file(scan):
    files_by_id = {
        row["file_id"]: (row["file_name"].rpartition("/")[2], row["status"], [])
        for row in rows(scan.files)
    }
    for file_id, record_no, fields in collect_sorted_tuples(
        scan.records.select("file_id", "record_no", F.to_json("fields"))
    ):
        assert record_no == len(files_by_id[file_id][2])
        files_by_id[file_id][2].append(json.loads(fields))
    return {name: (status, records) for name, status, records in files_by_id.values()}


def generate_random_files():
    rng = random.Random(4)
    files = {
        "none.csv": "",
        "brace.json": "}",
        "upper.CSV": "a\n1",
        "a b+%41.json": "[]",
    }
    for file_no in range(250):
        fragments = rng.choices(
            ['"', '"', '""', ",", "\n", "\r\n", "a", "😔 ", "\\"], k=rng.randrange(25)
        )
        files[f"{file_no}.csv"] = rng.choice(
            ["", "x,y,x,Y,z\n", '\r\n"x\n",y,z,w,v\r\n']
        ) + "".join(fragments)
        values = ['}"{', "\\", '\\"}', {"a": {"b": [{}]}}, None, 1.5, [1, "]"], "é"]
        records = [
            dict(zip(rng.sample("aAb}", 2), rng.sample(values, 2)))
            for _ in range(rng.randrange(4))
        ]
        body = rng.choice(
            [
                json.dumps(records),
                json.dumps(records, indent=1),
                "\n".join(map(json.dumps, records)),
            ]
        )
        offset = rng.randrange(len(body) + 1)
        corrupted = [
            body[:offset],
            body[:offset] + rng.choice('{}[],"\n') + body[offset:],
            body[:-1],
            body + "\n{",
        ]
        files[f"{file_no}.json"] = rng.choice(
            [body, body + "\r\n", body + "\n", *corrupted]
        )
    return files | {
        "twice.json": '{"a": 1, "b": {"c": 1, "c": 2}, "a": 3}',
        "glued.json": "{}{}",
        "blank.csv": " \n",
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(['"', ",", "\n", "\r\n", "a"]), max_size=30), st.booleans()
)
def test_chunk_record_boundaries_match_python_csv_reader(fragments, starts_quoted):
    chunk = "".join(fragments) + "\n"
    lines = ('"' * starts_quoted + chunk).splitlines(keepends=True)
    reader = csv.reader([*lines, "\n"])
    expected_ends = [
        len("".join(lines[: reader.line_num]))
        - starts_quoted
        + (reader.line_num > len(lines))
        for row in reader
        if row
    ]
    boundaries = read_csv(chunk.encode())[starts_quoted]
    assert [
        *boundaries.ends,
        *[len(chunk) + 1] * boundaries.ends_quoted,
    ] == expected_ends


def test_random_files_match_python_parsers_across_chunk_boundaries(
    spark, tmp_path, small_pieces
):
    files = generate_random_files()
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
    expected = {
        name: parse_reference_records(name, body) for name, body in files.items()
    }
    assert 150 < sum(status == "ok" for status, _ in expected.values()) < 400
    with Scratch(spark) as scratch:
        assert (
            collect_records_by_file(read_schemaless_path(spark, str(tmp_path), scratch))
            == expected
        )


def test_random_bodies_match_python_parsers(spark, make_tables):
    files = generate_random_files() | {"null.json": None}
    file_rows = [
        dict(file_id=i, file_name=name, landed_at=BASE_TIMESTAMP, body=files[name])
        for i, name in enumerate(files)
    ]
    with Scratch(spark) as scratch:
        scan = read_schemaless_bodies(
            TableReader(spark, make_tables(post_files=file_rows)).read("post_files"),
            scratch,
        )
        assert collect_records_by_file(scan) == {
            name: parse_reference_records(name, body) for name, body in files.items()
        }


# With the smallest chunks, every record spans a chunk boundary and is shuffled, so use small shuffle partitions too.
@pytest.mark.parametrize(
    "start, line_end, last_end, piece_bytes, least_shuffled",
    [
        ("", "\r\n", "\r\n", 7, "2000"),
        ("\ufeff", "\n\n", "", 7, "2000"),
        ("", "\n", "", record_scan.PIECE_BYTES, "1m"),
    ],
)
def test_parallel_import_of_one_file_preserves_byte_offsets(
    spark,
    tmp_path,
    small_pieces,
    monkeypatch,
    start,
    line_end,
    last_end,
    piece_bytes,
    least_shuffled,
):
    def escape_csv_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if re.search('^"|[,\r\n]', text)
            else text
        )

    embedded_csv = "\r\n".join(f'{n},"inner ""{n}""",x' for n in range(400))
    texts = [
        *(text or "" for text in TEXTS),
        'I am 5" tall',
        embedded_csv,
        '"',
        'a ""b""',
        "last",
    ] * 6
    body = f"{start}likes,content,Content"
    expected = []
    for record_no, text in enumerate(texts):
        body += line_end
        expected.append((record_no, len(body.encode()), record_no, text, "x"))
        body += f"{record_no},{escape_csv_field(text)},x"
    (tmp_path / "in[1].csv").write_bytes((body + last_end).encode())
    scratch_before = list_scratch_tables(spark)
    monkeypatch.setattr(record_scan, "PIECE_BYTES", piece_bytes)
    with temporarily(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", least_shuffled
    ):
        posts = import_file(
            spark, f"{tmp_path}/in[1].csv", output_dir=f"{tmp_path}/out"
        )
    assert posts.columns == [
        "record_no",
        "byte_offset",
        *POSTS_SCHEMA.names,
        "Content_2",
    ]
    assert (
        collect_sorted_tuples(
            posts, "record_no", "byte_offset", "likes", "content", "Content_2"
        )
        == expected
    )
    assert len(posts.inputFiles()) > 4 and list_scratch_tables(spark) <= scratch_before


def test_oversized_record_is_rejected(spark, tmp_path, small_pieces, monkeypatch):
    monkeypatch.setattr(record_scan, "MAX_RECORD_BYTES", 100)
    (tmp_path / "in.csv").write_text('content\n"' + "line\n" * 30 + '"\n')
    with pytest.raises(ValueError, match="oversized"):
        import_file(spark, f"{tmp_path}/in.csv", output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_field_report_matches_python_reference(spark, data_dir, tmp_path):
    def infer_type(file_format, value):
        if file_format == "json":
            return JSON_TYPES.get(type(value), "object")
        return (
            "null"
            if not value
            else "number" if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else "string"
        )

    field_occurrences = defaultdict(list)
    expected_records = {}
    unreadable_files = []
    for file in read_table(data_dir, "post_files"):
        status, records = parse_reference_records(file["file_name"], file["body"])
        file_format = file["file_name"].split(".")[-1]
        unreadable_files += [(file["file_id"], status)] * (status != "ok")
        for record_no, record in enumerate(records):
            expected_records[file["file_id"], record_no] = record
            for name, value in record.items():
                field_occurrences[
                    file_format, name, infer_type(file_format, value)
                ].append((file["landed_at"], file["file_id"]))
    scratch_before = list_scratch_tables(spark)
    assert collect_sorted_tuples(
        consolidate_post_files(spark, data_dir, output_dir=str(tmp_path))
    ) == sorted(
        (
            *key,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in field_occurrences.items()
    )
    output_df = spark.read.parquet(f"{tmp_path}/records.parquet").select(
        "file_id", "record_no", F.to_json("fields")
    )
    assert {
        (file_id, record_no): json.loads(fields)
        for file_id, record_no, fields in collect_sorted_tuples(output_df)
    } == expected_records
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/unreadable_files.parquet"), "file_id", "reason"
    ) == sorted(unreadable_files)
    assert list_scratch_tables(spark) <= scratch_before


def test_field_present_only_in_last_record_is_preserved(spark, make_tables, tmp_path):
    records = [{"content": "plain", "likes": 100.0}] * 3000 + [
        {"content": "last", "flair": {"tags": ["a"]}, "a.b`": 1}
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/posts.json").write_text(json.dumps(records))
    posts = read_posts(spark, f"{tmp_path}/in/posts.json")
    assert collect_sorted_tuples(
        posts.filter("row_id >= 2999"), "row_id", "likes", "flair", "`a.b```"
    ) == [
        (2999, 100, None, None),
        (3000, None, '{"tags":["a"]}', "1"),
    ]
    consolidate_post_files(
        spark, make_tables(), landing_dir=f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
    )
    flairs = spark.read.parquet(f"{tmp_path}/out/records.parquet").selectExpr(
        "record_no", "fields['flair']::string"
    )
    assert collect_sorted_tuples(flairs.dropna()) == [(3000, '{"tags":["a"]}')]


def test_headers_are_resolved_per_file_and_unreadable_files_are_reported(
    spark, make_tables, tmp_path
):
    files = {
        "a.csv": "post_id,title,content,author\na,fine,day,ann\n",
        "b.csv": "post_id,author,title,content\r\nb,bob,overdose,again\r\n",
        "c.csv": 'post_id,content\nc,"cut off\n',
        "d.csv": "flair,content,post_id\nnew,only a body,d\n",
        "e.json": '{"title": "suicide", "post_id": "e"}',
        "f.txt": "notes",
    }
    (tmp_path / "in").mkdir()
    for name, body in files.items():
        (tmp_path / "in" / name).write_bytes(body.encode())
    scratch_before = list_scratch_tables(spark)
    run = classify_with_statistics(
        TableReader(spark, make_tables()),
        f"{tmp_path}/in",
        output_dir=f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(
        run.posts,
        "row_id",
        "post_id",
        "full_text",
        "author",
        "flair",
        "high_risk_matches",
    ) == [
        (0, "a", "fine day", "ann", "", 0),
        (1, "b", "overdose again", "bob", "", 1),
        (2, "d", " only a body", "", "new", 0),
        (3, "e", "suicide ", "", "", 1),
    ]
    assert [
        (name[-5:], reason)
        for name, reason in collect_sorted_tuples(run.unreadable, "file_name", "reason")
    ] == [
        ("c.csv", "malformed"),
        ("f.txt", "unsupported"),
    ]
    assert len(run.statistics) == 4 and list_scratch_tables(spark) <= scratch_before
