"""Test regressions against NumPy, forecast accuracy on held-out data, and cluster convergence."""

import numpy as np
import pytest

from seriesprep.models.clusters import cluster
from seriesprep.models.forecast import RainModel, fit_ranges, with_signals
from seriesprep.models.least_squares import fit_per_group
from seriesprep.plans import forecasting, rainfall
from seriesprep.sources.tables import read_archive
from seriesprep.weather import ARCHIVE_SERIES, KEY_FEATURES
from tests import odd_tables
from tests.comparison import assert_same_rows
from tests.support import (
    as_pandas,
    make_station_observations,
    collect_sorted_rows,
    read_pandas_table,
    values,
)

COLUMNS = list(KEY_FEATURES)


def with_next_rain(data_dir, table="observations", id_col="obs_id"):
    pdf = read_pandas_table(data_dir, table).dropna(
        subset=["station_id", "obs_time", *COLUMNS]
    )
    pdf = pdf.drop_duplicates(id_col).sort_values(["obs_time", id_col])
    by_station = pdf.groupby("station_id")
    pdf = pdf.assign(
        next_prcp=by_station.prcp.shift(-1), n_before=by_station.cumcount()
    )
    return pdf.set_index(id_col).sort_index()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_regression_rmse_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    by_station = (
        with_next_rain(data_dir).dropna(subset="next_prcp").groupby("station_id")
    )
    fits = forecasting.next_rain_regression(spark, data_dir).collect()
    expected_counts = by_station.size().loc[lambda n: n >= 30]
    assert {fit.station_id: fit.n_pairs for fit in fits} == expected_counts.to_dict()
    for fit in fits:
        pairs = by_station.get_group(fit.station_id)
        features = np.column_stack([np.ones(len(pairs)), pairs[COLUMNS]])
        target = pairs.next_prcp
        for weights in (
            np.linalg.lstsq(features, target)[0],
            [fit.intercept, *fit.coefficients],
        ):
            residuals = features @ weights - target
            assert fit.rmse == pytest.approx(np.sqrt((residuals**2).mean()), abs=1e-9)
        assert (
            fit.rmse <= fit.baseline_rmse == pytest.approx(target.std(ddof=0), abs=1e-9)
        )


def test_exact_fit_with_constant_and_collinear_features_has_zero_rmse(spark):
    df = spark.range(50).selectExpr(
        "1 AS key", "760 + id / 10 AS a", "2 * a AS b", "0.1D AS c", "3 * a - 2000 AS y"
    )
    assert fit_per_group(df, ["key"], ["a", "b", "c"], "y").first().rmse < 1e-10


def test_rain_classifier_beats_base_rate_on_held_out_data(spark, medium_dir):
    actual = as_pandas(forecasting.next_wet_classifier(spark, medium_dir))
    actual = actual.set_index("message_id").sort_index()
    holdout = with_next_rain(medium_dir, "live_readings", "message_id")
    labels = holdout.next_prcp.dropna() > 0
    base_rate = (with_next_rain(medium_dir).next_prcp.dropna() > 0).mean()
    assert (
        actual.index.equals(holdout.index)
        and actual.wet_probability.between(0, 1).all()
    )
    assert actual.next_is_wet.dropna().to_dict() == labels.to_dict()
    model_brier, baseline_brier = (
        ((p - labels) ** 2).mean() for p in (actual.wet_probability, base_rate)
    )
    assert model_brier <= 0.9 * baseline_brier


def test_rain_forecast_beats_mean_and_persistence_baselines_on_held_out_data(
    spark, medium_dir
):
    actual = as_pandas(forecasting.sequence_rain_forecast(spark, medium_dir))
    actual = actual.set_index("message_id").sort_index()
    holdout = with_next_rain(medium_dir, "live_readings", "message_id").query(
        "n_before >= 13"
    )
    train_mean = with_next_rain(medium_dir).query("n_before >= 13").next_prcp.mean()

    def compute_mse(forecast):
        return ((forecast - holdout.next_prcp) ** 2).mean()

    assert (
        actual.next_prcp.equals(holdout.next_prcp) and (actual.forecast_prcp >= 0).all()
    )
    assert compute_mse(actual.forecast_prcp) <= min(
        0.95 * compute_mse(train_mean), compute_mse(holdout.prcp)
    )


def test_extreme_rainfall_is_not_clipped_in_training_or_prediction(spark):
    df = make_station_observations(
        spark, **dict.fromkeys(COLUMNS, [1.0] * 5) | {"prcp": [350.0] * 5}
    )
    train_df = with_signals(df, ARCHIVE_SERIES, fit_ranges(df))
    model = RainModel.fit_amount(train_df, {})
    assert values(train_df, model.prediction()) == pytest.approx([350] * 5)


def test_fitted_ranges_adapt_to_units_and_clip_sentinel_values(spark):
    pressure_hpa = {"p": [1010.0, 1012, 1014, 1016, 9999.9]}
    df = make_station_observations(
        spark, **dict.fromkeys(COLUMNS, [1.0] * 5) | pressure_hpa
    )
    assert fit_ranges(df) == {"p": [1000, 1028]}
    features_df = with_signals(df, ARCHIVE_SERIES, fit_ranges(df))
    assert values(features_df, "signals.pressure") == [1010, 1012, 1014, 1016, 1028]


def test_features_do_not_leak_future_data(spark, odd_dir):
    def build_features(df):
        return with_signals(df, ARCHIVE_SERIES, {}).select(
            "obs_id", "obs_time", "signals.*"
        )

    archive = read_archive(spark, odd_dir, COLUMNS).dropna()
    before_cutoff = "to_date(obs_time) < '2023-11-01'"
    assert_same_rows(
        build_features(archive).where(before_cutoff),
        build_features(archive.where(before_cutoff)),
    )


@pytest.mark.parametrize("fit", [RainModel.fit_chance, RainModel.fit_amount])
def test_model_trained_on_dry_station_round_trips_and_predicts_no_rain(
    spark, odd_dir, output, fit
):
    dry_df = (
        read_archive(spark, odd_dir, COLUMNS)
        .dropna()
        .where(f"station_id = {odd_tables.DRY}")
    )
    train_df = with_signals(dry_df, ARCHIVE_SERIES, {})
    model = fit(train_df, {})
    model.save(output)
    assert RainModel.load(output) == model
    assert max(values(train_df, model.prediction())) < 1e-6


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_rain_regime_clusters_converge_and_are_numbered_by_min_station_id(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = as_pandas(rainfall.rain_regime_clusters(spark, data_dir)).sort_values(
        "station_id"
    )
    rain = (
        read_pandas_table(data_dir)
        .dropna(subset="prcp")
        .assign(prcp=lambda pdf: pdf.prcp.clip(lower=0))
    )
    monthly_means = rain.pivot_table(
        "prcp", rain.obs_time.dt.month, "station_id"
    ).reindex(range(1, 13))
    profiles = np.stack(actual.profile)
    centroids = np.stack(
        [profiles[actual.cluster_id == k].mean(axis=0) for k in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    station_means = rain.groupby("station_id").prcp.mean()
    assert profiles == pytest.approx(monthly_means.fillna(station_means).T.to_numpy())
    assert list(actual.cluster_id.unique()) == list(range(6))
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.cluster_id]
    )
    assert (actual.distance <= 1.01 * distances.min(axis=1) + 1e-9).all()


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    points = spark.range(9).selectExpr("id", "array(double(id % 3), 0.1D) AS point")
    actual = cluster(points, "id", "point", k=6)
    assert values(actual, "cluster_id", "id") == [0, 1, 2] * 3
    assert values(actual, "distance", "id") == pytest.approx([0] * 9)


def test_clusters_are_independent_of_partitioning(spark):
    points = spark.range(120).selectExpr(
        "id", "array(hash(id) / 1e9, hash(id, 1) / 1e9) AS point"
    )
    single_partition_df, multi_partition_df = (
        cluster(points.repartition(n), "id", "point", k=4) for n in (1, 7)
    )
    assert collect_sorted_rows(
        single_partition_df, "id", "cluster_id"
    ) == collect_sorted_rows(multi_partition_df, "id", "cluster_id")
