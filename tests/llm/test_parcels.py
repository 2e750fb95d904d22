"""Test that grouping, serialization and shuffle routing do not drop or corrupt records."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postvigil.llm import arrays, parcels
from postvigil.llm.arrays import RowGroups, batch_slices
from postvigil.llm.parcels import PARCEL_COLUMNS, RecordLayout, ShuffleRoute
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("count", [0, 1, 500])
@pytest.mark.parametrize("weak_hash", [False, True])
def test_grouping_is_exact_despite_hash_collisions(monkeypatch, count, weak_hash):
    if weak_hash:
        monkeypatch.setattr(
            arrays, "scramble", lambda a, b: (a % 3).astype(np.uint64) << 60
        )
    a, b = np.random.default_rng(1).integers(-4, 4, (2, count))
    groups, pairs = RowGroups(a, b), list(zip(a, b))
    assert {
        pairs[first_index]: size
        for first_index, size in zip(groups.firsts, groups.sizes)
    } == Counter(pairs)
    assert groups.spread(groups.firsts).tolist() == [
        pairs.index(pair) for pair in pairs
    ]


def test_oversized_element_gets_its_own_batch():
    assert list(batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pack_unpack_round_trip():
    layout = RecordLayout(key="u8", rows="2i8", flag="?", value="f8")
    columns = {
        "key": [2**64 - 1, 0],
        "rows": [[-1, 2**40], [3, 4]],
        "flag": [True, False],
        "value": [0.1, -2.0],
    }
    unpacked = layout.unpack(pa.table({"parcel": [layout.pack(**columns)] * 2}))
    assert {name: values.tolist() for name, values in vars(unpacked).items()} == {
        k: 2 * v for k, v in columns.items()
    }


def test_multi_stage_shuffle_routes_records_to_correct_buckets(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    route = ShuffleRoute(20, value="i8")

    def pack_batches(batches):
        for batch in batches:
            yield from route.send(
                batch["id"].to_numpy() % 20, value=batch["id"].to_numpy()
            ).to_batches()

    def unpack_bucket(key, table):
        values = route.unpack(table).value
        return pa.table(
            {"value": values, "bucket": np.full(len(values), key[0].as_py())}
        )

    packed_df = spark.range(300, numPartitions=5).mapInArrow(
        pack_batches, PARCEL_COLUMNS
    )
    assert packed_df.count() == 5 * 3
    result_df = route.arrivals(packed_df).applyInArrow(
        unpack_bucket, "value long, bucket long"
    )
    assert collect_sorted_tuples(result_df) == [
        (value, value % 20) for value in range(300)
    ]


def test_intermediate_shuffle_stage_limits_batch_size_for_large_task_output(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 100)
    route = ShuffleRoute(9, value="i8")

    def pack_batches(batches):
        for batch in batches:
            for values in np.array_split(batch["id"].to_numpy(), 90):
                yield from route.send(values % 9, value=values).to_batches()

    shuffled_rows = collect_sorted_tuples(
        route.delivered(
            spark.range(9000, numPartitions=1).mapInArrow(pack_batches, PARCEL_COLUMNS)
        )
    )
    unpacked = [
        (bucket, route.unpack(payload).value) for bucket, payload in shuffled_rows
    ]
    assert max(len(values) for _, values in unpacked) <= 100
    records = sorted((value, bucket) for bucket, values in unpacked for value in values)
    assert records == [(value, value % 9) for value in range(9000)]
