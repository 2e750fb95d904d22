"""Stored tables give the same result regardless of how batches are split, ordered, replayed or interrupted."""

import os
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postvigil.catalog import get_entry_points
from postvigil.jobs import stores
from postvigil.jobs.maintain import refresh_term_statistics
from postvigil.operators.groups import sum_per_key
from postvigil.sources.folders import get_shared_folder
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.sources.store import MergedTable
from postvigil.sources.tables import TableReader
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_definition,
    post,
    read_table,
    collect_sorted_tuples,
    write_tables,
)


def add_up(rows):
    return sum_per_key(rows, ["id"])


@pytest.mark.parametrize(
    "open_table, source, time, definition",
    [
        (stores.post_store, "submissions", "fetched_at", "upsert_post_store"),
        (
            stores.geocode_cache,
            "geocode_responses",
            "answered_at",
            "merge_geocode_cache",
        ),
        (stores.term_store, "posts", None, "refresh_term_statistics"),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, data_dir, tmp_path, open_table, source, time, definition
):
    tables = TableReader(spark, data_dir)
    source_df = tables.read(source)
    for batch_id in (2, 0, 2, 1, 0):
        table = replace(open_table(tables, str(tmp_path)), compact_after=2)
        table.merge(
            batch_id,
            source_df.filter(
                F.pmod(F.hash(source_df.columns[0]), F.lit(3)) == batch_id
            ),
        )
    assert table.superseded()
    result = stores.with_merge_status(table.read(), time) if time else table.read()
    assert_same_rows(result, run_sql_definition(data_dir, definition))


@pytest.mark.parametrize(
    "name, source",
    [
        ("upsert_post_store", "submissions"),
        ("merge_geocode_cache", "geocode_responses"),
        ("refresh_term_statistics", "posts"),
    ],
)
def test_out_of_order_files_are_ingested_exactly_once(
    spark, data_dir, tmp_path, name, source
):
    input_dir = tmp_path / "in 100% (new)"
    tables = write_tables(
        input_dir,
        **{
            table: read_table(data_dir, table)
            for table in TABLE_SCHEMAS
            if table != source
        },
    )
    source_table = to_arrow_table(source, read_table(data_dir, source)).sort_by(
        TABLE_SCHEMAS[source].names[0]
    )
    (input_dir / f"{source}.parquet").mkdir()
    chunk_size = len(source_table) // 3
    # The files overlap to simulate a collector redelivering rows.
    for file_no, chunk in enumerate(
        [
            source_table[2 * chunk_size :],
            source_table[: chunk_size + 9],
            source_table[chunk_size : 2 * chunk_size + 9],
        ]
    ):
        file = input_dir / f"{source}.parquet/{file_no}.parquet"
        pq.write_table(chunk, file)
        result = get_entry_points()[name](
            spark, tables, output_dir=f"{tmp_path}/store", batches=1
        )
        # Corrupt the file but preserve its size and mtime, so it looks unchanged and any reread fails.
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert_same_rows(result, run_sql_definition(data_dir, name))


def test_interrupted_refresh_does_not_double_count_posts(spark, make_tables, tmp_path):
    tables = make_tables(posts=[post(row_id, "rain") for row_id in range(9)])
    store_dir = tmp_path / "store"
    refresh_term_statistics(spark, tables, output_dir=str(store_dir), batches=3)
    for marker in [
        *store_dir.glob("merged_files/_finished/*"),
        *store_dir.glob("_finished/*from_6*"),
    ]:
        marker.unlink()
    assert collect_sorted_tuples(
        refresh_term_statistics(spark, tables, output_dir=str(store_dir), batches=2),
        "doc_count",
    ) == [(9,)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id long, n long", add_up)
    batch_df = spark.range(2, numPartitions=2).withColumn("n", F.lit(1))
    table.merge("first", batch_df)
    with pytest.raises(PySparkException):
        table.merge(
            "second",
            batch_df.withColumn(
                "n", F.when(F.col("id") == 0, 1).otherwise(F.raise_error("stopped"))
            ),
        )
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1)]
    table.merge("second", batch_df)
    assert collect_sorted_tuples(table.read()) == [(0, 2), (1, 2)]


def test_compaction_skips_large_existing_part(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), "id long, n long", add_up, compact_after=2
    )
    for batch_id, row_count in enumerate([50_000, 1, 2, 1]):
        table.merge(batch_id, spark.range(row_count).withColumn("n", F.lit(1)))
    assert table.superseded() and not any(
        path.endswith("batch-0") for path in table.superseded()
    )
    assert collect_sorted_tuples(table.read().filter("id < 3")) == [
        (0, 4),
        (1, 2),
        (2, 1),
    ]


def test_incremental_refresh_reads_only_new_posts(spark, make_tables, tmp_path):
    store_dir = f"{tmp_path}/store"
    refresh_term_statistics(
        spark,
        make_tables(posts=[post(1, "rain"), post(5, "rain")]),
        output_dir=store_dir,
        batches=2,
    )
    updated_tables = make_tables(
        posts=[post(1, "changed"), post(5, "changed"), post(6, "rain snow")]
    )
    counts = refresh_term_statistics(
        spark, updated_tables, output_dir=store_dir, batches=5
    )
    assert collect_sorted_tuples(counts, "term", "doc_count") == [
        ("rain", 3),
        ("snow", 1),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
