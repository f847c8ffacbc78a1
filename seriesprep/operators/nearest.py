"""Find the nearest station to each location with a grid-based spatial join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, zeroifnull

from seriesprep.functions.geo import (
    great_circle_km,
    grid_cell,
    is_valid_coordinate,
    nearby_cells,
)
from seriesprep.functions.statistics import rounded
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import GroupSizes
from seriesprep.session import materialize
from seriesprep.weather import STATION

# A station only matches a location within this distance and altitude difference.
MAX_DISTANCE_KM = 35.0
MAX_HEIGHT_DIFFERENCE_M = 350.0

_LOCATION_COLUMNS = ("lat", "lon", "alt")
_DENSE_CELL_THRESHOLD = 256
_MIN_RADIUS_KM = 0.001


def find_nearest_stations(
    requests_df: DataFrame,
    stations_df: DataFrame,
    radius_km: float = MAX_DISTANCE_KM,
    max_height_diff_m: float = MAX_HEIGHT_DIFFERENCE_M,
) -> DataFrame:
    """Add the ``station_id`` and ``distance_km`` of each request's nearest eligible station.

    Both inputs need ``lat``, ``lon`` and ``alt``; a null altitude matches any altitude. Ties go to
    the lowest station ID. Each distinct location is compared only with the distinct station sites
    in nearby grid cells. When stations are dense, smaller radii are searched first: the nearest
    station within a small radius is also the nearest within any larger one.
    """
    has_valid_coords = is_valid_coordinate(col("lat"), col("lon"))
    sites_df = (
        stations_df.where(has_valid_coords)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min(STATION).alias(STATION))
    )
    sites_df = materialize(
        sites_df.withColumnsRenamed(
            {name: f"_site_{name}" for name in _LOCATION_COLUMNS}
        )
    )
    unmatched_df = (
        requests_df.where(has_valid_coords).select(*_LOCATION_COLUMNS).distinct()
    )
    matched_dfs = []
    for radius in _compute_search_radii(sites_df, radius_km):
        matched_dfs.append(
            materialize(
                _find_nearest_within_radius(
                    unmatched_df, sites_df, radius, max_height_diff_m
                )
            )
        )
        unmatched_df = join_on(unmatched_df, matched_dfs[-1], _LOCATION_COLUMNS, "anti")
    return Lookup.of(
        reduce(DataFrame.unionByName, matched_dfs), _LOCATION_COLUMNS
    ).attach(requests_df)


def _site_coordinates() -> tuple[Column, Column]:
    return col("_site_lat"), col("_site_lon")


def _with_grid_cell(sites_df: DataFrame, radius_km: float) -> DataFrame:
    return sites_df.withColumn("_cell", grid_cell(*_site_coordinates(), radius_km))


def _compute_search_radii(sites_df: DataFrame, radius_km: float) -> list[float]:
    """Return increasing radii up to ``radius_km``, starting where no grid cell is too dense."""
    radii = [radius_km]
    while radii[0] > _MIN_RADIUS_KM:
        if (
            GroupSizes.measure(_with_grid_cell(sites_df, radii[0]), ["_cell"]).largest
            <= _DENSE_CELL_THRESHOLD
        ):
            break
        radii.insert(0, radii[0] / 4)
    return radii


def _find_nearest_within_radius(
    locations_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    max_height_diff_m: float,
) -> DataFrame:
    lat = col("lat")
    lon = col("lon")
    distance = col("distance_km")
    search_cells_df = locations_df.withColumn(
        "_cell", explode(nearby_cells(lat, lon, radius_km))
    )
    candidates_df = (
        Lookup.of(_with_grid_cell(sites_df, radius_km), ["_cell"])
        .attach(search_cells_df, "inner")
        .where(zeroifnull(F.abs(col("alt") - col("_site_alt"))) <= max_height_diff_m)
        .withColumn("distance_km", great_circle_km(lat, lon, *_site_coordinates()))
        .where(distance <= radius_km)
    )
    best_match = F.min(struct(rounded(distance), STATION, distance)).alias("_best")
    nearest_df = candidates_df.groupBy(*_LOCATION_COLUMNS).agg(best_match)
    return nearest_df.select(
        *_LOCATION_COLUMNS, f"_best.{STATION}", "_best.distance_km"
    )
