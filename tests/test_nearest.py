"""Test the grid-based nearest-station search against a brute-force search."""

import numpy as np
import pandas as pd
import pytest

from seriesprep.operators.nearest import find_nearest_stations


def make_random_locations(rng, n, lat, lon, stddev_deg):
    return pd.DataFrame(
        {
            "lat": np.clip(lat + rng.normal(0, stddev_deg, n), -90, 90),
            "lon": (lon + rng.normal(0, stddev_deg, n) / np.cos(np.radians(lat)) + 180)
            % 360
            - 180,
            "alt": rng.uniform(0, 1500, n),
        }
    )


def to_unit_vectors(locations):
    lat = np.radians(locations.lat)
    lon = np.radians(locations.lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@pytest.mark.parametrize(
    ("lat", "lon", "n_stations", "degrees"),
    [(10, 180, 60, 0.5), (89.5, 0, 60, 0.15), (-45, 20, 1500, 0.03)],
    ids=["longitude 180", "pole", "crowded"],
)
def test_nearest_station_matches_brute_force(spark, lat, lon, n_stations, degrees):
    rng = np.random.default_rng(1)
    stations = make_random_locations(rng, n_stations, lat, lon, degrees)
    stations_with_duplicates = pd.concat([stations, stations[:20]], ignore_index=True)
    stations = stations_with_duplicates.reset_index(names="station_id")
    requests = make_random_locations(rng, 200, lat, lon, 0.4).reset_index(
        names="request_id"
    )
    actual = find_nearest_stations(
        spark.createDataFrame(requests), spark.createDataFrame(stations)
    )

    chords = np.linalg.norm(
        to_unit_vectors(requests)[:, None] - to_unit_vectors(stations), axis=2
    )
    distances = 2 * 6371 * np.arcsin(chords / 2)
    altitude_diffs = np.abs(requests.alt.to_numpy()[:, None] - stations.alt.to_numpy())
    distances[(distances > 35) | (altitude_diffs > 350)] = np.inf
    expected = [
        (
            (row.argmin(), pytest.approx(row.min()))
            if np.isfinite(row.min())
            else (None, None)
        )
        for row in distances
    ]
    assert (
        actual.orderBy("request_id").select("station_id", "distance_km").collect()
        == expected
    )
    assert 0 < expected.count((None, None)) < len(expected)
