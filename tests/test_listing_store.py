"""Tests that the listing store matches listings computed from raw records and reads only the files it reports."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postvigil.jobs.shelve import build_listing_store, stored_listing
from postvigil.operators.listings import HORIZONS
from postvigil.sources.listing_store import ListingStore
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.sources.tables import TableReader
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_submission,
    list_scratch_tables,
    collect_sorted_tuples,
)

LISTING_COLUMNS = ("horizon", "subreddit", "rank", "id", "likes")


def test_store_preserves_latest_fetches_and_serves_every_horizon(
    spark, data_dir, tmp_path
):
    reader = TableReader(spark, data_dir)
    store = ListingStore(spark, str(tmp_path)).build(
        reader.read("submissions"), shelf_posts=100
    )
    latest_fetches = run_sql_definition(data_dir, "latest_fetches")
    assert_same_rows(
        store.posts().drop("shelf"),
        [
            {n: row[n] for n in TABLE_SCHEMAS["submissions"].names}
            for row in latest_fetches
        ],
    )
    requested_subreddits = {
        row["subreddit"].lower() for row in latest_fetches if row["is_requested"]
    }
    listings = [
        row
        for row in run_sql_definition(data_dir, "listing_top_posts")
        if row["subreddit"] in requested_subreddits
    ]
    for horizon in HORIZONS:
        expected = [
            row for row in listings if row["horizon"] == horizon and row["rank"] <= 7
        ]
        assert_same_rows(
            store.listing(reader.requested(), horizon, 7).posts.select(
                *LISTING_COLUMNS
            ),
            expected,
        )
    with pytest.raises(ValueError, match="Unknown horizon"):
        store.listing(reader.requested(), "decade")


def test_skewed_subreddit_is_split_and_listing_prunes_unneeded_files(
    spark, make_tables, tmp_path
):
    rng = random.Random(5)
    submissions = [
        make_submission(
            i,
            f"p{i}",
            subreddit=rng.choice(["Busy", f"small{rng.randrange(30)}"]),
            score=rng.randrange(9),
            created_utc=at(days=-rng.uniform(0, 28)).timestamp(),
        )
        for i in range(4000)
    ]
    edge_case_timestamps = [None, -1.0, 253_402_300_799.5, 253_402_300_800.0]
    submissions += [
        make_submission(5000 + i, f"odd{i}", subreddit="SMALL3", created_utc=ts)
        for i, ts in enumerate(edge_case_timestamps)
    ]
    tables_dir = make_tables(submissions=submissions)
    scratch_tables_before = list_scratch_tables(spark)
    catalog_df = build_listing_store(
        spark, tables_dir, output_dir=str(tmp_path), shelf_posts=100
    )
    assert_same_rows(catalog_df, run_sql_definition(tables_dir, "build_listing_store"))
    assert list_scratch_tables(spark) <= scratch_tables_before

    rows_by_file = {
        path: pq.ParquetFile(path).read().to_pylist()
        for path in tmp_path.glob("store/posts/*/*.parquet")
    }
    assert max(map(len, rows_by_file.values())) <= 200 and len(rows_by_file) < 50
    file_sizes = {path: path.stat().st_size for path in rows_by_file}
    cutoff = at(days=-7).timestamp()
    required_files = {
        path
        for path, rows in rows_by_file.items()
        if any(
            row["subreddit"].lower() == "small3" and (row["created_utc"] or 0) >= cutoff
            for row in rows
        )
    }
    for path in rows_by_file.keys() - required_files:
        # Corrupt files that should be pruned so the listing fails if it reads one.
        path.write_bytes(b"not Parquet")

    listing_df = stored_listing(
        spark,
        f"{tmp_path}/store",
        communities=["Small3"],
        output_dir=f"{tmp_path}/small",
    )
    all_listings = run_sql_definition(tables_dir, "listing_top_posts")
    expected = [
        r for r in all_listings if (r["horizon"], r["subreddit"]) == ("week", "small3")
    ]
    assert_same_rows(listing_df.select(*LISTING_COLUMNS), expected)
    assert {"odd2", "odd3"} < {
        post_id for post_id, in collect_sorted_tuples(listing_df, "id")
    }
    [scan_metrics] = csv.DictReader(
        next(Path(tmp_path).glob("small/listing_usage.csv/*.csv"))
        .read_text()
        .splitlines()
    )
    assert {name: int(value) for name, value in scan_metrics.items()} == {
        "files_read": len(required_files),
        "files": len(rows_by_file),
        "bytes_read": sum(file_sizes[path] for path in required_files),
        "bytes": sum(file_sizes.values()),
    }
    assert len(required_files) <= 4
