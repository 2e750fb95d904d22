"""Geometry on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def unit_vector(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a point to (x, y, z) on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def latitude_delta(radius_km: float) -> float:
    """Return the maximum latitude offset, in degrees, within the given radius."""
    return math.degrees(radius_km / EARTH_RADIUS_KM)


def longitude_delta(latitude: Column, radius_km: float) -> Column:
    """Return the maximum longitude offset, in degrees, within the given radius, or 180 if it covers a pole."""
    sin_delta = math.sin(radius_km / EARTH_RADIUS_KM) / F.cos(F.radians(latitude))
    return F.when(sin_delta < 1, F.degrees(F.asin(sin_delta))).otherwise(180.0)
