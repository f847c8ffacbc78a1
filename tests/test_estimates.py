"""Test that estimates stay within their error bounds and the accompanying counts are exact."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from seriesprep.operators import sketches
from seriesprep.plans import estimates
from seriesprep.weather import REPAIRED_MEASUREMENTS
from tests.support import as_pandas, read_pandas_table


def is_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def read_observations_with_regions(data_dir):
    regions = read_pandas_table(data_dir, "stations")[["station_id", "region_code"]]
    return (
        read_pandas_table(data_dir)
        .merge(regions, how="left")
        .fillna({"region_code": "none"})
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_values(spark):
    return spark.range(300_000).selectExpr(
        "id % 20 AS year", "hash(id) / 1e6 + id % 20 * 50 AS x"
    )


def test_approx_describe(spark, data_dir):
    archive = read_pandas_table(data_dir)
    rows = estimates.approx_describe(spark, data_dir).collect()
    assert len(rows) == 13
    for row in rows:
        x = archive[row.column_name].dropna()
        exact_stats = (
            row.n_values,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        )
        assert exact_stats == pytest.approx(
            (len(x), x.mean(), x.std(), x.min(), x.max())
        )
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert is_within_rank_error(estimate, x, quantile, 0.001)


def test_approx_outlier_fences(spark, data_dir):
    stations = read_pandas_table(data_dir).groupby("station_id")
    rows = estimates.approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == (stations[list(REPAIRED_MEASUREMENTS)].count() > 0).sum().sum()
    for row in rows:
        x = stations.get_group(row.station_id)[row.column_name].dropna()
        assert is_within_rank_error(row.q1, x, 0.25, 0.005) and is_within_rank_error(
            row.q3, x, 0.75, 0.005
        )
        assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))
        assert row.n_outliers == ((x < row.lower_fence) | (x > row.upper_fence)).sum()


def test_approx_regional_rain_fences(spark, data_dir):
    rain = read_observations_with_regions(data_dir).dropna(subset="prcp")
    groups = rain.prcp.clip(lower=0).groupby([rain.region_code, rain.obs_time.dt.month])
    rows = estimates.approx_regional_rain_fences(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        x = groups.get_group((row.region_code or "none", row.month))
        assert is_within_rank_error(row.q1, x, 0.25, 0.001) and is_within_rank_error(
            row.q3, x, 0.75, 0.001
        )
        assert row.fence == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))
        assert (row.n_values, row.n_extreme) == (len(x), (x > row.fence).sum())


def test_approx_rain_thresholds(spark, data_dir):
    stations = read_pandas_table(data_dir).dropna(subset="prcp").groupby("station_id")
    rows = estimates.approx_rain_thresholds(spark, data_dir).collect()
    assert len(rows) == stations.ngroups
    for row in rows:
        group = stations.get_group(row.station_id)
        assert (row.n_years, row.n_values) == (
            group.obs_time.dt.year.nunique(),
            len(group),
        )
        assert is_within_rank_error(row.threshold, group.prcp, 0.95, 0.02)


def test_approx_network_coverage(spark, data_dir):
    archive = read_observations_with_regions(data_dir).assign(
        day=lambda pdf: pdf.obs_time.dt.date
    )
    groups = archive.groupby([archive.region_code, archive.obs_time.dt.year])
    rows = estimates.approx_network_coverage(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group((row.region_code or "none", row.year))
        exact_counts = (
            group.station_id.nunique(),
            len(group.drop_duplicates(["station_id", "day"])),
        )
        assert row.n_rows == len(group)
        assert (row.n_stations, row.n_station_days) == pytest.approx(
            exact_counts, rel=0.05
        )


@pytest.mark.parametrize(
    ("size", "error"), [(sketches.FINE, 0.001), (sketches.MEDIUM, 0.005)]
)
def test_quartiles_stay_within_rank_error_beyond_sketch_capacity(
    many_values, size, error
):
    row = sketches.describe_approximately(many_values, ["x"], size=size).first()
    x = as_pandas(many_values).x
    assert is_within_rank_error(row.q1, x, 0.25, error) and is_within_rank_error(
        row.q3, x, 0.75, error
    )


def test_sketches_stay_small_and_merge_within_rank_error(many_values):
    sketches_df = sketches.build_quantile_sketches(many_values, ["year"], "x")
    merged_df = sketches_df.agg(
        sketches.estimate_merged_quantile(0.95), F.max(length("sketch"))
    )
    estimate, max_sketch_bytes = merged_df.first()
    assert is_within_rank_error(estimate, as_pandas(many_values).x, 0.95, 0.02)
    assert max_sketch_bytes < 16_000


def test_duplicates_do_not_change_distinct_estimate(many_values):
    duplicated_df = many_values.union(many_values.where("year < 7")).repartition(3)
    estimate = sketches.estimate_distinct("x")
    baseline, with_duplicates = (
        df.agg(estimate).first()[0] for df in (many_values, duplicated_df)
    )
    assert baseline == with_duplicates == pytest.approx(300_000, rel=0.05)
