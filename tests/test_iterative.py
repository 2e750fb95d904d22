"""Tests for connected components, PageRank and k-means, compared against reference calculations."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postvigil.operators.clusters import fit_spherical_kmeans
from postvigil.operators.graph import connected_components, page_rank
from postvigil.operators.sizing import create_literal_df
from postvigil.plans.authors import subreddit_flow_rank
from postvigil.plans.places import regional_map_centers
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    list_scratch_tables,
    collect_sorted_tuples,
)


def solve_stationary_distribution(nodes, edge_weights, damping=0.85):
    counts = np.array(
        [[edge_weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    counts[counts.sum(axis=1) == 0] = 1
    damped_transitions = damping * counts / counts.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damped_transitions.T, teleport_probs),
        )
    )


def test_connected_components_converges_on_long_chains(spark):
    neighbors_df = spark.range(200).select(
        F.col("id").alias("a"),
        F.explode(F.expr("array(id - 1, id, id + 1)")).alias("b"),
    )
    edges_df = neighbors_df.filter(
        "b BETWEEN 0 AND 199 AND a DIV 199 = b DIV 199 AND a DIV 150 = b DIV 150"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (n, 0 if n < 150 else 150 if n < 199 else 199) for n in range(200)
    ]


@pytest.mark.parametrize(
    "moves",
    [
        {
            ("a", "b"): 3,
            ("a", "c"): 1,
            ("b", "a"): 1,
            ("b", "c"): 1,
            ("c", "c"): 0,
            ("d", "d"): 0,
        },
        {(node, node): 0 for node in "abcd"},
    ],
)
def test_page_rank_matches_reference_and_drops_intermediate_tables(spark, moves):
    scratch_tables_before = list_scratch_tables(spark)
    edges_df = create_literal_df(
        spark,
        [(*pair, n) for pair, n in moves.items()],
        "source string, target string, weight long",
    )
    scores = dict(collect_sorted_tuples(page_rank(edges_df, tolerance=1e-5)))
    assert scores == pytest.approx(
        solve_stationary_distribution("abcd", moves), abs=1e-5
    )
    assert len(list_scratch_tables(spark) - scratch_tables_before) == 1


def test_subreddit_flow_rank_matches_reference(spark, data_dir):
    posts = [
        row
        for row in run_sql_definition(data_dir, "current_posts")
        if row["author"] not in ("[deleted]", "unknown")
    ]
    posts.sort(key=lambda row: (row["author"], row["timestamp"], row["row_id"]))
    transitions = Counter(
        (a["subreddit"], b["subreddit"])
        for a, b in itertools.pairwise(posts)
        if a["author"] == b["author"] and a["subreddit"] != b["subreddit"]
    )
    assert_same_rows(
        subreddit_flow_rank(spark, data_dir),
        [
            {
                "subreddit": name,
                "moves_in": sum(
                    n for (_, target), n in transitions.items() if target == name
                ),
                "moves_out": sum(
                    n for (source, _), n in transitions.items() if source == name
                ),
                "score": score,
            }
            for name, score in solve_stationary_distribution(
                sorted({row["subreddit"] for row in posts}), transitions
            ).items()
        ],
    )


def test_regional_centers_match_reference(spark, data_dir):
    def to_unit_vectors(coords):
        lat, lon = np.radians(coords).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    coords = [
        (row["latitude"], row["longitude"])
        for row in run_sql_definition(data_dir, "heat_points")
    ]
    counts, points, assignments = Counter(coords), to_unit_vectors(coords), None
    centroids = to_unit_vectors(
        sorted(counts, key=lambda coord: (-counts[coord], coord))[:10]
    )
    for _ in range(30):
        previous_assignments, assignments = assignments, (points @ centroids.T).argmax(
            axis=1
        )
        for cluster_id in set(assignments):
            vector_sum = points[assignments == cluster_id].sum(axis=0)
            centroids[cluster_id] = vector_sum / np.linalg.norm(vector_sum)
        if np.array_equal(previous_assignments, assignments):
            break
    assert_same_rows(
        regional_map_centers(spark, data_dir),
        [
            {
                "center_no": i + 1,
                "latitude": round(np.degrees(np.arcsin(z)), 6),
                "longitude": round(np.degrees(np.arctan2(y, x)), 6),
                "points": (assignments == i).sum(),
            }
            for i, (x, y, z) in enumerate(centroids)
        ],
    )


def test_centroid_can_lie_on_antimeridian(spark):
    points_df = create_literal_df(
        spark, [(0.0, 179.0), (0.0, -179.0)], "latitude double, longitude double"
    )
    assert collect_sorted_tuples(fit_spherical_kmeans(points_df, count=1)) == [
        (1, 0.0, -180.0, 2)
    ]


def test_centroid_is_unchanged_for_antipodal_points(spark):
    points_df = create_literal_df(
        spark, [(0.0, 0.0), (0.0, 180.0)], "latitude double, longitude double"
    )
    assert collect_sorted_tuples(fit_spherical_kmeans(points_df, count=1)) == [
        (1, 0.0, 0.0, 2)
    ]
