"""Long names, near spellings and ambiguous names, against brute force. All places are made up for the tests."""

import csv
import functools
import itertools
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postvigil.jobs.repair import repair_geocodes
from postvigil.operators import sizing
from postvigil.operators.disambiguation import disambiguate_positions
from postvigil.operators.name_trie import NameTrie
from postvigil.operators.sizing import create_literal_df
from postvigil.operators.spelling import fuzzy_join_names
from postvigil.plans.places import address_mentions, location_mentions
from postvigil.streaming.monitors import stream_location_heat
from tests.support import (
    at,
    run_sql_definition,
    post,
    read_table,
    rows,
    list_scratch_tables,
    collect_sorted_tuples,
)


@functools.cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


def is_near(one, other):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (one, other)
    )
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_a - lon_b)
    return cosine >= math.cos(1000 / 6371)


def read_csv(directory):
    return [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 0])
def test_trie_finds_outermost_matches_of_any_length(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(150)]
    names = {tuple(rng.choices("abc", k=rng.randint(2, 9))) for _ in range(60)} | {
        ("c",)
    }
    names |= {
        (*text[3:36], *suffix)
        for text in texts[:20]
        if len(text) > 36
        for suffix in ((), ("d",))
    }
    expected = []
    for row_id, text in enumerate(texts):
        spans = [
            (a, b)
            for a, b in itertools.combinations(range(len(text) + 1), 2)
            if tuple(text[a:b]) in names
        ]
        outermost = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        expected += [(row_id, a, b - a, " ".join(text[a:b])) for a, b in outermost]
    trie = NameTrie(
        create_literal_df(spark, ((" ".join(name),) for name in names), "name string")
    )
    posts = create_literal_df(
        spark,
        [*enumerate(map(",\n".join, texts)), (-1, None)],
        "row_id long, text string",
    )
    assert (
        collect_sorted_tuples(trie.find(posts)) == expected
        and max(word_count for _, _, word_count, _ in expected) == 33
    )


def test_long_alias_matches_without_affecting_other_mentions(
    spark, data_dir, make_tables
):
    town = "Old Upper Zor by the Sea"
    organization = "Friends of the Zor Falls Trail"
    tables = make_tables(
        posts=[
            *read_table(data_dir, "posts"),
            post(-1, f"{town}, {organization} or Old Upper Zor by"),
        ],
        gazetteer=[
            *read_table(data_dir, "gazetteer"),
            {"alias": town, "kind": "GPE"},
            {"alias": organization, "kind": "ORG"},
        ],
        geocodes=[
            {
                "location": town,
                "latitude": 1.0,
                "longitude": 2.0,
                "full_address": "Zorland",
            }
        ],
    )
    baseline = sorted(
        tuple(row.values()) for row in run_sql_definition(data_dir, "location_mentions")
    )
    assert collect_sorted_tuples(location_mentions(spark, tables)) == [
        (-1, 0, town, "GPE"),
        (-1, 14, "Upper Zor", "LOC"),
        *baseline,
    ]
    assert collect_sorted_tuples(
        stream_location_heat(spark, tables), "location", "mentions"
    ) == [(town, 1)]


def test_address_matching_ignores_case_and_postcodes(spark, make_tables, tmp_path):
    addresses = [
        "Zor, Vale, 12345, Zorland",
        "Zor, Vale, Élan",
        "Vale, Zorland",
        "Zorland, Far East",
        "Zor",
    ]
    tables = make_tables(
        posts=[
            post(1, "ZOR (vale) zorland, far east"),
            post(2, "vale, elan", title="Zor"),
            post(3, "Zor"),
        ],
        geocodes=[
            dict(location=f"n{i}", latitude=0.0, longitude=0.0, full_address=a)
            for i, a in enumerate(addresses * 2)
        ],
    )
    assert collect_sorted_tuples(address_mentions(spark, tables)) == [
        (1, 0, 3, "zor vale zorland", 1, addresses[0]),
        (1, 2, 3, "zorland far east", 1, addresses[3]),
        (2, 0, 2, "zor vale", 2, addresses[0]),
    ]
    pq.write_table(
        pa.table({"name": ["Vale - Elan", "vale elan", "", None]}),
        tmp_path / "names.parquet",
    )
    custom_mentions = address_mentions(
        spark, tables, names_path=f"{tmp_path}/names.parquet"
    )
    assert collect_sorted_tuples(custom_mentions) == [
        (2, 1, 2, "vale elan", "Vale - Elan")
    ]


@pytest.mark.parametrize(
    "max_edits, broadcast_bytes", [(2, 32 << 20), (2, 0), (0, 32 << 20), (3, 32 << 20)]
)
def test_fuzzy_join_finds_all_pairs_for_short_and_long_names(
    spark, monkeypatch, max_edits, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, alphabet = random.Random(2), "ab é😔"

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(name) + 1)
            name = (
                name[:offset]
                + rng.choice(["", *alphabet])
                + name[offset + rng.randrange(2) :]
            )
        return name

    known_names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(26), *range(6), *range(6)]
    ]
    query_names = [apply_random_edits(name) for name in known_names * 3]
    expected = {
        (a, b, edits(a, b))
        for a in query_names
        for b in known_names
        if abs(len(a) - len(b)) < 4
    }
    join_inputs = (
        create_literal_df(spark, zip([*names, None]), "name string")
        for names in (query_names, known_names)
    )
    assert collect_sorted_tuples(fuzzy_join_names(*join_inputs, max_edits)) == sorted(
        pair for pair in expected if pair[2] <= max_edits
    )


def resolve_regions(spark, regions, edges, **kwargs):
    """Return the region selected for each name. Regions are far apart; the first candidate is the stored region."""
    candidates = [
        (str(name), i, 0.0, 30.0 * region)
        for name, name_regions in enumerate(regions)
        for i, region in enumerate(name_regions)
    ]
    symmetric_edges = [
        (*map(str, endpoints), post_count)
        for pair, post_count in edges.items()
        for endpoints in (pair, pair[::-1])
    ]
    resolved = disambiguate_positions(
        create_literal_df(
            spark,
            candidates,
            "location string, option int, latitude double, longitude double",
        ),
        create_literal_df(
            spark, symmetric_edges, "location string, other string, posts long"
        ),
        **kwargs,
    )
    return [
        longitude / 30
        for _, longitude in collect_sorted_tuples(
            resolved.selectExpr("int(location)", "longitude")
        )
    ]


def test_propagation_finds_optimal_assignment_on_acyclic_graphs(spark):
    rng, tree_size = random.Random(3), 6
    regions = [rng.sample(range(4), rng.randint(1, 3)) for _ in range(25 * tree_size)]
    edges = {
        (n, n - rng.randint(1, n % tree_size)): rng.randrange(1, 10**6)
        for n in range(len(regions))
        if n % tree_size
    }

    def score_assignment(root, assignment):
        return sum(
            w
            for (a, b), w in edges.items()
            if 0 <= a - root < tree_size
            and assignment[a - root] == assignment[b - root]
        )

    def count_suboptimal_trees(resolved):
        roots = range(0, len(regions), tree_size)
        best_scores = {
            root: max(
                score_assignment(root, c)
                for c in itertools.product(*regions[root : root + tree_size])
            )
            for root in roots
        }
        return sum(
            score_assignment(root, resolved[root : root + tree_size])
            < best_scores[root]
            for root in roots
        )

    assert count_suboptimal_trees(resolve_regions(spark, regions, edges)) == 0
    assert count_suboptimal_trees(resolve_regions(spark, regions, edges, rounds=0)) > 0


def test_repair_corrects_two_mutually_reinforcing_wrong_geocodes(
    spark, make_tables, tmp_path
):
    stored_longitudes = {"Aa": 100.0, "Bb": 101.0, "Cc": 0.0, "AA": 1.0, "Dd": 50.0}
    responses = [("Bb", 0, 77.0), ("Bb", 1, 2.0), ("Dd", 0, 60.0)]
    tables = make_tables(
        posts=[
            post(i, text)
            for i, text in enumerate(["Aa Bb Aa"] * 5 + ["Aa Cc", "Cc Bb"] * 2 + ["Dd"])
        ],
        gazetteer=[{"alias": name, "kind": "GPE"} for name in stored_longitudes],
        geocodes=[
            dict(location=name, latitude=0.0, longitude=x, full_address=f"at {x}")
            for name, x in stored_longitudes.items()
        ],
        geocode_responses=[
            dict(
                response_id=i,
                location=name,
                answered_at=at(hours=hour),
                status="ok",
                answer=(0.0, x, f"at {x}"),
            )
            for i, (name, hour, x) in enumerate(responses)
        ],
    )
    scratch_before = list_scratch_tables(spark)
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        repair_geocodes(spark, tables, output_dir=str(output_dir))
    ) == [
        ("Aa", 2, 5, 0, 1, 7, True),
        ("Bb", 2, 5, 0, 2, 7, True),
        ("Cc", 1, 0, 0, 0, 4, False),
        ("Dd", 2, 0, 0, 50, 0, False),
    ]
    assert [
        (r["location"], r["mentions"], r["full_address"])
        for r in read_csv(output_dir / "location_report.csv")
    ] == [
        ("Aa", "12", "at 1.0"),
        ("Bb", "7", "at 2.0"),
        ("Cc", "4", "at 0.0"),
        ("Dd", "1", "at 50.0"),
    ]
    point_counts = Counter(
        float(row["longitude"]) for row in read_csv(output_dir / "heat_points.csv")
    )
    moves = {
        r["location"]: (r["stored_longitude"], r["longitude"])
        for r in read_csv(output_dir / "moved_locations.csv")
    }
    assert point_counts == {1: 12, 2: 7, 0: 4, 50: 1} and moves == {
        "Aa": ("100.0", "1.0"),
        "Bb": ("101.0", "2.0"),
    }
    assert list_scratch_tables(spark) <= scratch_before


def test_repaired_geocodes_are_locally_optimal(spark, samples):
    sample_dir = str(samples / "sf0.1")
    result = {row["location"]: row for row in rows(repair_geocodes(spark, sample_dir))}
    candidates = defaultdict(set)
    locations_by_post = defaultdict(set)
    cooccurrences = defaultdict(Counter)
    for row in read_table(sample_dir, "geocodes") + run_sql_definition(
        sample_dir, "merge_geocode_cache"
    ):
        candidates[row["location"].lower()].add((row["latitude"], row["longitude"]))
    points = run_sql_definition(sample_dir, "heat_points")
    for point in points:
        locations_by_post[point["row_id"]].add(point["location"])
    for location, neighbor in (
        pair
        for names in locations_by_post.values()
        for pair in itertools.permutations(names, 2)
    ):
        cooccurrences[location][neighbor] += 1
    stored, resolved = (
        {r["location"]: (r["latitude"], r["longitude"]) for r in records}
        for records in (points, result.values())
    )

    def compute_support(name, position, positions):
        return sum(
            post_count
            for neighbor, post_count in cooccurrences[name].items()
            if is_near(position, positions[neighbor])
        )

    assert result.keys() == stored.keys()
    for name, row in result.items():
        support_by_position = {
            position: compute_support(name, position, resolved)
            for position in candidates[name.lower()]
        }
        assert (row["options"], row["stored_support"]) == (
            len(support_by_position),
            compute_support(name, stored[name], stored),
        )
        assert (
            row["support"]
            == support_by_position[resolved[name]]
            == max(support_by_position.values())
        )
        assert (
            row["moved"]
            == (resolved[name] != stored[name])
            == (support_by_position[stored[name]] < row["support"])
        )
    assert sum(row["support"] - row["stored_support"] for row in result.values()) > 0
