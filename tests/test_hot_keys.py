"""Tests for skew-handling operators, compared against brute-force results."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from postvigil.operators import sizing
from postvigil.operators.groups import (
    count_cooccurrences,
    join_dimension_table,
    get_top_n_per_key,
)
from postvigil.operators.ordered import OrderedGroups, compute_exact_medians
from postvigil.operators.sizing import create_literal_df
from postvigil.session import temporarily
from tests.support import read_table, collect_sorted_tuples


@pytest.fixture
def skewed():
    """Return (key, position, value) rows where about half share one hot key and some values are null."""
    rng = random.Random(3)
    return [
        (rng.choice([50, rng.randrange(99)]), i, rng.choice([None, i % 977]))
        for i in range(6000)
    ]


def test_skewed_group_is_sliced_and_window_results_are_exact(spark, skewed):
    groups = OrderedGroups.of(
        create_literal_df(spark, skewed, "key int, i int, value int"),
        ["key"],
        [F.desc("i")],
    )
    max_slice_size = (
        groups.rows.groupBy("_slice").count().agg(F.max("count")).first()[0]
    )
    assert groups.sliced and max_slice_size < len(skewed) / 4

    expected = []
    for _, group in itertools.groupby(
        sorted(skewed, key=lambda row: (row[0], -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        running_totals = itertools.accumulate(row[1] for row in group)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, values, values[2:], running_totals)
        ]
    value_col = F.col("value")
    result = (
        groups.with_previous("before", value_col)
        .with_next("after", value_col)
        .with_running_total("total", F.col("i"))
    )
    assert collect_sorted_tuples(result.result()) == sorted(expected)


def test_small_groups_are_not_sliced(spark):
    assert not OrderedGroups.of(
        spark.range(5000).withColumn("key", F.col("id") % 100), ["key"], ["id"]
    ).sliced


def test_exact_medians(spark, skewed):
    counts = Counter((key, i // 3) for key, i, _ in skewed)
    histogram_df = create_literal_df(
        spark,
        [(*key_value, n) for key_value, n in counts.items()],
        "key int, value int, count long",
    )
    keys = sorted({key for key, _ in counts})
    expected = [
        (key, statistics.median(i // 3 for row_key, i, _ in skewed if row_key == key))
        for key in keys
    ]
    assert (
        collect_sorted_tuples(compute_exact_medians(histogram_df, ["key"])) == expected
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key(spark, skewed, count):
    top_df = get_top_n_per_key(
        create_literal_df(spark, skewed, "key int, i int, value int"),
        ["key"],
        ["i"],
        count,
    )
    groups = itertools.groupby(sorted(skewed), key=lambda row: row[0])
    assert collect_sorted_tuples(top_df) == [
        (*row, rank)
        for _, group in groups
        for rank, row in enumerate(group, 1)
        if rank <= count
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_dimension_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    fact_df = create_literal_df(spark, skewed, "key int, i int, value int").repartition(
        3
    )
    dimension_df = create_literal_df(
        spark, [(key, str(key)) for key in range(0, 99, 2)], "key int, name string"
    )
    joined_df = join_dimension_table(fact_df, dimension_df, "key", how, ["i"])
    with (
        temporarily(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporarily(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        actual = collect_sorted_tuples(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:-1] for row in actual] == collect_sorted_tuples(
        fact_df.join(dimension_df, "key", how)
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4


def test_count_cooccurrences(spark):
    sets_df = create_literal_df(
        spark,
        zip([["c", "a", "b"], ["b", "c"], ["b", "c"], ["a"], []]),
        "members array<string>",
    )
    assert collect_sorted_tuples(
        count_cooccurrences(sets_df, "members"), "a", "b", "with_a", "with_b", "both"
    ) == [
        ("a", "b", 2, 3, 1),
        ("a", "c", 2, 3, 1),
        ("b", "c", 3, 3, 3),
    ]
