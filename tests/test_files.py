"""Reading and writing exported files. The broken files here are made up for the tests."""

import csv
import json

import pytest

from postvigil.jobs.transfer import export_posts, load_post_files, read_export
from postvigil.operators import sizing
from postvigil.plans.intake import post_file_audit
from postvigil.sources.parsing import parse_file
from postvigil.sources.posts import read_posts
from postvigil.sources.schemas import POST_RECORD_SCHEMA
from tests.awkward import TEXTS
from tests.support import (
    BASE_TIMESTAMP,
    at,
    post,
    rows,
    collect_sorted_tuples,
    write_tables,
)


def make_landed_file_rows(*files):
    return [
        dict(file_id=i, file_name=name, landed_at=BASE_TIMESTAMP, body=body)
        for i, (name, body) in enumerate(files)
    ]


@pytest.mark.parametrize(
    "name, body, status, records",
    [
        ("a.CSV", "x\n1", "unsupported", 0),
        ("csv", None, "unsupported", 0),
        ("a.csv.tmp", "x\n1", "unsupported", 0),
        ("a.csv", None, "empty", 0),
        ("a.json", " \r\n", "empty", 0),
        ("a.csv", "x,y", "ok", 0),
        ("a.csv", '\nx,y\r\n\r\n1\r\n"a\n\nb",""""\n\n', "ok", 2),
        ("a.csv", 'x,y\n1,"open', "malformed", 0),
        ("a.csv", 'x,y\n1,"open""\n\n', "malformed", 0),
        ("a.csv", "x,y\n1,2,3", "malformed", 0),
        ("a.json", " [] ", "ok", 0),
        ("a.json", '[{"a": 1}, {}]', "ok", 2),
        ("a.json", '{"a": " "}\r\n\n{"b": null}', "ok", 2),
        ("a.json", '[{"a": 1}', "malformed", 0),
        ("a.json", '[{"a": 1}] []', "malformed", 0),
        ("a.json", '[{"a": 1}, 2]', "malformed", 0),
        ("a.json", '{\n"a": 1}', "malformed", 0),
        ("a.json", '{"a": NaN}', "malformed", 0),
    ],
)
def test_parse_file_status_and_record_count(name, body, status, records):
    actual_status, _, actual_records = parse_file(name, body)
    assert (actual_status, len(actual_records)) == (status, records)


def test_parse_file_handles_large_csv_fields():
    assert parse_file("a.csv", "x\n" + "y" * 500_000)[2] == [{"x": "y" * 500_000}]


def test_post_file_audit(spark, make_tables):
    files = make_landed_file_rows(
        ("a.csv", "title,x\nhi"),
        ("b.json", '{"content": null}\n{}'),
        ("c.json", "["),
        ("d.txt", "title"),
    )
    assert collect_sorted_tuples(
        post_file_audit(spark, make_tables(post_files=files))
    ) == [
        (0, "a.csv", "ok", 1, False, True),
        (1, "b.json", "ok", 2, True, False),
        (2, "c.json", "malformed", 0, None, None),
        (3, "d.txt", "unsupported", 0, None, None),
    ]


def test_load_casts_fields_and_quarantines_malformed_files(
    spark, make_tables, tmp_path
):
    files = make_landed_file_rows(
        (
            "a.csv",
            "likes,flair,post_id,timestamp,title,comments\r\n"
            '99.9,x,NA,2024-11-04 00:00:07," a\\\r\nb ",-3.7\r\n'
            "2147483648,,,2024-02-30 00:00:00,,1e3\r\n"
            "-2147483648\r\n",
        ),
        (
            "b.json",
            '[{"post_id":1.50, "likes":"7", "comments":2.9, "timestamp":"2024-11-4 0:00:00", "title":null}]',
        ),
        ("c.csv", 'post_id\n"cut off'),
    )
    loaded_df = load_post_files(
        spark, make_tables(post_files=files), output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(
        loaded_df,
        "file_id",
        "record_no",
        "post_id",
        "timestamp",
        "title",
        "content",
        "likes",
        "comments",
    ) == [
        (0, 0, "NA", at(seconds=7), " a\\\r\nb ", "", 99, -3),
        (0, 1, None, None, "", "", None, None),
        (0, 2, None, None, "", "", -2147483648, None),
        (1, 0, "1.50", None, "", "", 7, 2),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/unreadable_files.parquet")
    assert collect_sorted_tuples(quarantined_df, "file_id", "reason") == [
        (2, "malformed")
    ]


def write_with_external_tool(directory):
    records = [
        {"content": text or "", "flair": "f", "likes": i, "title": text or ""}
        for i, text in enumerate(TEXTS)
    ]
    directory.mkdir()
    with open(directory / "posts.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)
    (directory / "array.json").write_text(json.dumps(records, indent=4))
    (directory / "lines.json").write_text("\n".join(map(json.dumps, records)))
    return records


@pytest.mark.parametrize("name", ["posts.csv", "array.json", "lines.json"])
def test_external_files_are_read_by_column_name_in_file_order(spark, tmp_path, name):
    records = write_with_external_tool(tmp_path / "in")
    posts_df = read_posts(spark, f"{tmp_path}/in/{name}").orderBy("row_id")
    assert rows(posts_df.fillna("").select(*records[0])) == records
    assert posts_df.columns == ["row_id", *POST_RECORD_SCHEMA.names, "flair"]


@pytest.mark.parametrize("name", ["large.csv", "large.json"])
def test_large_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sizing, "SMALL_SPLIT_BYTES", 1)
    records = [{"row_id": 7 * i, "content": "some words " * 30} for i in range(5000)]
    csv_text = "\n".join(
        [
            "row_id,content",
            *("{row_id},{content}".format(**record) for record in records),
        ]
    )
    (tmp_path / name).write_text(
        csv_text if name.endswith("csv") else json.dumps(records)
    )
    posts_df = read_posts(spark, f"{tmp_path}/{name}")
    assert (
        posts_df.rdd.getNumPartitions()
        >= min(spark.sparkContext.defaultParallelism, 16) / 2
    )
    assert rows(posts_df.select("row_id", "content").orderBy("row_id")) == records


def test_load_reads_files_from_landing_dir(spark, make_tables, tmp_path):
    records = write_with_external_tool(tmp_path / "in")
    loaded_df = load_post_files(spark, make_tables(), landing_dir=f"{tmp_path}/in")
    assert collect_sorted_tuples(loaded_df, "likes", "content") == sorted(
        [(r["likes"], r["content"]) for r in records] * 3
    )


def test_read_posts_rejects_unsupported_extensions(spark):
    with pytest.raises(ValueError, match="must end in"):
        read_posts(spark, "posts.xlsx")


def test_export_is_readable_by_external_tools_and_overwritten_on_rerun(spark, tmp_path):
    posts = [post(i, text) for i, text in enumerate(TEXTS)]
    output_dir = tmp_path / "out"
    export_posts(
        spark, write_tables(tmp_path / "first", posts=posts), output_dir=str(output_dir)
    )
    csv_records, json_records = [], []
    for path in output_dir.glob("*/posts.csv/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            csv_records += csv.DictReader(file, strict=True)
    for path in output_dir.glob("*/posts.json/*.json"):
        json_records += map(json.loads, path.read_bytes().splitlines())
    for records in (csv_records, json_records):
        assert {int(r["row_id"]): r["content"] or "" for r in records} == dict(
            enumerate(t or "" for t in TEXTS)
        )
        assert {r["timestamp"] for r in records} == {"2024-11-04 00:00:00"}

    export_posts(
        spark,
        write_tables(tmp_path / "second", posts=[post(-1)]),
        output_dir=str(output_dir),
    )
    assert collect_sorted_tuples(
        read_export(spark, str(output_dir)), "file_format", "row_id"
    ) == [("csv", -1), ("json", -1)]
