"""Great-circle distances and spatial grid indexing on a spherical Earth."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    xxhash64,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are non-null and in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the haversine distance between two points, in kilometres."""
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def grid_cell(lat: Column, lon: Column, radius_km: float) -> Column:
    """Return a point's cell id in a grid sized for searches within ``radius_km``.

    Cells are 3D cubes, so the poles and the antimeridian need no special handling.
    """
    return xxhash64(*(floor(coord) for coord in _grid_position(lat, lon, radius_km)))


def nearby_cells(lat: Column, lon: Column, radius_km: float) -> Column:
    """Return the ids of the eight cells that cover all points within ``radius_km``."""
    min_corner = [floor(coord - 0.5) for coord in _grid_position(lat, lon, radius_km)]
    return array(
        *(xxhash64(*cell) for cell in product(*((low, low + 1) for low in min_corner)))
    )


def _grid_position(lat: Column, lon: Column, radius_km: float) -> list[Column]:
    """Return Cartesian coordinates in cell units. Cell width is just over twice ``radius_km``."""
    earth_radius_cells = EARTH_RADIUS_KM / (2.001 * radius_km)
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = earth_radius_cells * cos(lat_rad)
    return [
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        earth_radius_cells * sin(lat_rad),
    ]
