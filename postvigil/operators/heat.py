"""Heat map datasets: weighted points, map centre, tiles and kernel density surface.

The functions take geocoded mentions with the ``heat_units`` of their posts. Mentions are pre-aggregated by
coordinates, so the geometry is computed once per location rather than once per mention.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.engagement import heat_weight
from postvigil.functions.sphere import distance_km, latitude_delta, longitude_delta

MAX_ZOOM = 10


def build_weighted_points(points: DataFrame) -> DataFrame:
    """Return one map point per mention, with its post's engagement ``weight``."""
    weight = heat_weight(F.col("heat_units")).alias("weight")
    return points.select("row_id", "pos", "location", "latitude", "longitude", weight)


def center(points: DataFrame) -> DataFrame:
    """Return the point count and unweighted mean coordinates, or no rows if the input is empty."""
    means = [F.avg(name).alias(name) for name in ("latitude", "longitude")]
    return points.agg(F.count("*").alias("points"), *means).filter(F.col("points") > 0)


def aggregate_by_position(points: DataFrame) -> DataFrame:
    """Count ``points`` and sum their ``heat_units`` per coordinate pair."""
    aggregates = F.count("*").alias("points"), F.sum("heat_units").alias("heat_units")
    return points.groupBy("latitude", "longitude").agg(*aggregates)


def aggregate_by_tile(points: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Aggregate point count and weight per Web Mercator tile and zoom level. Polar points are clamped to edge tiles."""
    tiles_per_side = F.pow(2, "zoom")
    x = tiles_per_side * (F.col("longitude") + 180) / 360
    y = tiles_per_side * (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2

    def to_tile_index(position: Column) -> Column:
        return F.greatest(
            F.lit(0), F.least(F.floor(position), tiles_per_side - 1)
        ).cast("int")

    return (
        aggregate_by_position(points)
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom", to_tile_index(x).alias("tile_x"), to_tile_index(y).alias("tile_y")
        )
        .agg(
            F.sum("points").alias("points"),
            heat_weight(F.sum("heat_units")).alias("heat_weight"),
        )
    )


def density(
    points: DataFrame, radius_km: float = 100.0, cells_per_degree: int = 2
) -> DataFrame:
    """Spread each point's weight over the grid cells within ``radius_km`` with a quartic kernel.

    Each position is expanded only to the cells in its bounding box, which widens toward the poles and wraps at
    the antimeridian.
    """
    num_rows = 180 * cells_per_degree
    num_cols = 360 * cells_per_degree
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    dlat = latitude_delta(radius_km)
    dlon = longitude_delta(latitude, radius_km)

    def to_cell(degrees: Column) -> Column:
        return F.floor(degrees * cells_per_degree).cast("int")

    def cell_center(index_column: str, origin: int) -> Column:
        return (F.col(index_column) + 0.5) / cells_per_degree + origin

    row_range = F.sequence(
        F.greatest(to_cell(latitude + 90 - dlat), F.lit(0)),
        F.least(to_cell(latitude + 90 + dlat), F.lit(num_rows - 1)),
    )
    first_col = to_cell(longitude + 180 - dlon)
    col_range = F.sequence(
        first_col, F.least(to_cell(longitude + 180 + dlon), first_col + num_cols - 1)
    )
    distance = distance_km(
        latitude, longitude, cell_center("grid_row", -90), cell_center("grid_col", -180)
    )
    kernel = F.pow(1 - F.pow(F.col("km") / radius_km, 2), 2)
    return (
        aggregate_by_position(points)
        .withColumn("grid_row", F.explode(row_range))
        .withColumn("grid_col", F.explode(col_range))
        .withColumn("grid_col", F.pmod("grid_col", F.lit(num_cols)))
        .withColumn("km", distance)
        .filter(F.col("km") < radius_km)
        .groupBy("grid_row", "grid_col")
        .agg(
            F.sum("points").alias("points"),
            F.sum(heat_weight(F.col("heat_units")) * kernel).alias("density"),
        )
    )
