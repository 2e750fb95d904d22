"""Tests for how many times the geolocation job scans its tables. All posts and places are synthetic."""

import pytest

from postvigil.jobs import chain
from postvigil.jobs.geolocate import geolocate_posts, weighted_mentions, write_map
from postvigil.operators.places import MARKED_PLACES
from postvigil.plans.archive import Archive
from postvigil.sources.files import read_files, write_files
from postvigil.sources.schemas import CLASSIFIED_POSTS_SCHEMA
from tests.support import with_read_counter, post, collect_sorted_tuples

OUTPUTS = {
    "heat_points",
    "location_report",
    "map_center",
    "map_markers",
    "top_locations",
}


def gazetteer(*names):
    return [{"alias": name, "kind": "GPE"} for name in names]


def make_geocode(name, degrees=1.0):
    return {
        "location": name,
        "latitude": degrees,
        "longitude": degrees,
        "full_address": "Far away",
    }


def test_mentions_are_scanned_only_for_counts_points_and_center(
    spark, make_tables, tmp_path
):
    archive = Archive(
        spark, make_tables(posts=[post(1, "Zor or Zor"), post(2, "Nowhere")])
    )
    mentions_df = weighted_mentions(archive)
    rows_read = spark.sparkContext.accumulator(0)
    write_map(archive, with_read_counter(mentions_df, rows_read), f"{tmp_path}/out")
    assert {path.stem for path in (tmp_path / "out").iterdir()} == OUTPUTS
    assert rows_read.value == 3 * mentions_df.count()


def test_geocodes_are_scanned_once_for_all_outputs(
    spark, make_tables, tmp_path, monkeypatch
):
    archive = Archive(
        spark,
        make_tables(
            posts=[post(1, "Zor or Zor")],
            geocodes=[make_geocode("Zor"), make_geocode("Yul")],
        ),
    )
    original_read = archive.read
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        archive,
        "read",
        lambda name: (
            with_read_counter(original_read(name), rows_read)
            if name == "geocodes"
            else original_read(name)
        ),
    )
    report_df = write_map(archive, weighted_mentions(archive), f"{tmp_path}/out")
    assert collect_sorted_tuples(report_df, "location", "mentions") == [("Zor", 2)]
    assert rows_read.value == 2


@pytest.mark.parametrize(
    "located, top, left_out",
    [(0, 0, "top_locations"), (MARKED_PLACES, 5, "map_markers")],
)
def test_only_empty_output_is_skipped(
    spark, make_tables, tmp_path, located, top, left_out
):
    names = [f"Town{i}" for i in range(MARKED_PLACES + 1)]
    tables_dir = make_tables(
        posts=[post(1, ", ".join(names))],
        gazetteer=gazetteer(*names),
        geocodes=[make_geocode(names[located])],
    )
    report_df = geolocate_posts(
        spark, tables_dir, output_dir=f"{tmp_path}/out", top=top
    )
    assert collect_sorted_tuples(report_df, "location", "mentions") == [
        (names[located], 1)
    ]
    assert {path.stem for path in (tmp_path / "out").iterdir()} == OUTPUTS - {left_out}


def test_nulls_and_duplicate_rows_propagate_to_map_outputs(
    spark, make_tables, tmp_path
):
    tables_dir = make_tables(
        posts=[
            post(1, "Zor, Yul"),
            post(1, "Zor, Yul"),
            post(2, None, title=None),
            post(3, "Xan"),
        ],
        gazetteer=gazetteer("Zor", "Yul", "Xan", "Wex"),
        geocodes=[
            make_geocode("Zor"),
            make_geocode("Zor"),
            make_geocode("Yul", None),
            make_geocode("Wex"),
            make_geocode(None),
        ],
    )
    report_df = geolocate_posts(spark, tables_dir, output_dir=f"{tmp_path}/out")
    assert collect_sorted_tuples(report_df, "location", "mentions", "latitude") == [
        ("Yul", 2, None),
        ("Zor", 2, 1.0),
        ("Zor", 2, 1.0),
    ]
    assert collect_sorted_tuples(
        spark.read.csv(f"{tmp_path}/out/map_center.csv", header=True)
    ) == [("6", "1.0", "1.0")]


@pytest.mark.parametrize(
    "posts, expected",
    [
        ([], []),
        (
            [
                ("a", "Zor", 20),
                ("b", "Zor", None),
                ("b", "Zor", None),
                ("c", None, 1),
                (None, "Yul", 1),
            ],
            [
                ("", "Yul", 0, 0),
                ("a", "Zor", 1, 2),
                *[("b", "Zor, Zor", 2, 2)] * 2,
                ("c", "", 0, 0),
            ],
        ),
    ],
)
def test_pipeline_parses_classified_posts_once(
    spark, make_tables, tmp_path, monkeypatch, posts, expected
):
    tables_dir = make_tables(
        gazetteer=gazetteer("Zor", "Yul"), geocodes=[make_geocode("Zor")]
    )
    records = [dict(zip(("post_id", "content", "likes"), values)) for values in posts]
    write_files(
        spark.createDataFrame(records, CLASSIFIED_POSTS_SCHEMA),
        f"{tmp_path}/classified_posts.csv",
    )
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        chain,
        "read_files",
        lambda *args: with_read_counter(read_files(*args), rows_read),
    )
    spark.catalog.clearCache()
    chain._geolocate(spark, tables_dir, str(tmp_path), f"{tmp_path}/out")
    mapped_df = spark.read.parquet(f"{tmp_path}/out/mapped_posts.parquet")
    assert (
        collect_sorted_tuples(
            mapped_df, "post_id", "locations", "points", "heat_weight"
        )
        == expected
    )
    assert rows_read.value == len(posts)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
