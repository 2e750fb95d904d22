"""Geospatial clustering: DBSCAN for arbitrarily shaped clusters, and spherical k-means for a fixed cluster count."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array
from postvigil.functions.sphere import EARTH_RADIUS_KM, distance_km, unit_vector
from postvigil.operators.graph import connected_components
from postvigil.operators.sizing import create_literal_df, materialize


def find_neighbours(places: DataFrame, radius_km: float) -> DataFrame:
    """Return all pairs of places within ``radius_km``, including self-pairs, as the structs ``a`` and ``b``.

    Places are bucketed into a 3D grid with the radius as its cell size. A neighbour must be in the same
    or an adjacent cell, which turns the search into an equi-join.
    """
    cell_size = radius_km / EARTH_RADIUS_KM
    cell = [F.floor(axis / cell_size) for axis in unit_vector("latitude", "longitude")]
    cell_offsets = literal_array(itertools.product((-1, 0, 1), repeat=3), "array<int>")
    bucketed = places.select(
        F.struct("*").alias("a"),
        *(index.alias(axis) for axis, index in zip("xyz", cell)),
    )
    replicated = bucketed.withColumn("step", F.explode(cell_offsets)).select(
        F.col("a").alias("b"),
        *((F.col(axis) + F.col("step")[i]).alias(axis) for i, axis in enumerate("xyz")),
    )
    distance = distance_km(
        *(
            F.col(f"{side}.{name}")
            for side in "ab"
            for name in ("latitude", "longitude")
        )
    )
    return (
        bucketed.join(replicated, list("xyz"))
        .filter(distance <= radius_km)
        .select("a", "b")
    )


def cluster_by_density(
    points: DataFrame,
    radius_km: float = 50.0,
    min_mentions: int = 5,
    min_share_denominator: int = 500,
) -> DataFrame:
    """Cluster the mentioned places by density (DBSCAN, weighted by mentions).

    A place is ``core`` if its neighbourhood has at least ``min_mentions`` and at least ``1 / min_share_denominator``
    of all mentions. Each connected component of core places forms a ``cluster``, labelled by its first core place.
    A non-core place takes the lowest cluster label among its core neighbours, if any.
    """
    places = materialize(
        points.groupBy("location", "latitude", "longitude").agg(
            F.count("*").alias("mentions")
        )
    )
    pairs = materialize(
        find_neighbours(places, radius_km).select(
            F.col("a.location").alias("a"),
            F.col("b.location").alias("b"),
            F.col("b.mentions").alias("mentions"),
        )
    )
    nearby_mentions = F.col("nearby")
    total_mentions = places.agg(F.sum("mentions")).scalar()
    core_places = (
        pairs.groupBy("a")
        .agg(F.sum("mentions").alias("nearby"))
        .filter(
            (nearby_mentions >= min_mentions)
            & (nearby_mentions * min_share_denominator >= total_mentions)
        )
        .select("a")
    )
    core_edges = pairs.join(core_places, "a", "left_semi").join(
        core_places.toDF("b"), "b", "left_semi"
    )
    is_self = F.col("a") == F.col("b")
    return (
        pairs.join(connected_components(core_edges).toDF("b", "cluster"), "b", "left")
        .groupBy(F.col("a").alias("location"))
        .agg(
            F.max(F.when(is_self, F.col("mentions"))).alias("mentions"),
            F.bool_or(is_self & F.col("cluster").isNotNull()).alias("core"),
            F.min("cluster").alias("cluster"),
        )
    )


def fit_spherical_kmeans(
    points: DataFrame, count: int = 10, max_iterations: int = 30
) -> DataFrame:
    """Fit spherical k-means with ``count`` clusters, initialised at the most frequent positions.

    Points are pre-aggregated by position. Each iteration is one aggregation that returns a row per centre.
    """
    positions = materialize(
        points.groupBy("latitude", "longitude")
        .agg(F.count("*").alias("points"))
        .withColumns(dict(zip("xyz", unit_vector("latitude", "longitude"))))
    )
    initial_centers = (
        positions.orderBy(F.desc("points"), "latitude", "longitude")
        .select(*"xyz")
        .take(count)
    )
    centers = prev_centers = np.array(initial_centers).reshape(-1, 3)
    weighted_sums = [F.sum(F.col(axis) * F.col("points")).alias(axis) for axis in "xyz"]
    cluster_sizes: dict[int, int] = {}
    for iteration in range(max_iterations):
        clusters = (
            positions.withColumns(
                {
                    "center": _nearest_center_index(centers),
                    "was": _nearest_center_index(prev_centers),
                }
            )
            .groupBy("center")
            .agg(
                *weighted_sums,
                F.sum("points").alias("points"),
                F.bool_or(F.col("center") != F.col("was")).alias("changed"),
            )
            .collect()
        )
        prev_centers, centers = centers, centers.copy()
        cluster_sizes = {cluster.center: cluster.points for cluster in clusters}
        for cluster in clusters:
            direction = np.array([cluster.x, cluster.y, cluster.z])
            # If the vectors cancel out, only rounding error remains, so leave the centre unchanged.
            if np.linalg.norm(direction) > 1e-12 * cluster.points:
                centers[cluster.center] = direction / np.linalg.norm(direction)
        if iteration > 0 and not any(cluster.changed for cluster in clusters):
            break
    rows = [
        (i + 1, *_cartesian_to_lat_lon(*center), cluster_sizes.get(i, 0))
        for i, center in enumerate(centers.tolist())
    ]
    return create_literal_df(
        points.sparkSession,
        rows,
        "center_no int, latitude double, longitude double, points long",
    )


def _nearest_center_index(centers: np.ndarray) -> Column:
    """Return the nearest centre's index, or the lowest on ties. Chord length preserves great-circle distance order."""

    def distance_with_index(center: Column, index: Column) -> Column:
        deltas = [center[i] - F.col(axis) for i, axis in enumerate("xyz")]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("chord"), index.alias("index")
        )

    return F.array_min(
        F.transform(
            literal_array(centers.tolist(), "array<double>"), distance_with_index
        )
    )["index"]


def _cartesian_to_lat_lon(x: float, y: float, z: float) -> tuple[float, float]:
    latitude = round(math.degrees(math.atan2(z, math.hypot(x, y))), 6)
    longitude = round(math.degrees(math.atan2(y, x)), 6)
    return latitude, -180.0 if longitude == 180 else longitude
