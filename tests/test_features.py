"""Test feature groups against hand-computed values and the full table against a row-by-row reference."""

import statistics

import numpy as np
import pytest

from seriesprep.operators import features, scaling, sequences
from seriesprep.operators.cleaning import clean
from seriesprep.operators.features import FeatureSettings, build_features
from seriesprep.weather import ARCHIVE_SERIES, KEY_FEATURES
from tests.comparison import assert_same_rows
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    make_station_observations,
    get_physical_plan,
    collect_sorted_rows,
    values,
)


def make_random_weather(n_rows, columns=KEY_FEATURES):
    rng = np.random.default_rng(3)
    readings = {name: rng.normal(50, 10, n_rows).round(1) for name in columns}
    return readings | {
        "prcp": (rng.exponential(20, n_rows) * (rng.random(n_rows) < 0.4)).round(1)
    }


def test_null_rain_is_not_counted_as_rain_day(spark):
    df = make_station_observations(spark, prcp=[1, 0, None, 2, 0, 0, 3, 0])
    features_df = features.add_extreme_features(df, ARCHIVE_SERIES)
    assert values(features_df, "rain_days") == [None] * 6 + [3, 2]
    assert values(features_df, "extreme_rain_days") == [None] * 6 + [1, 1]


def test_unchanged_value_counts_as_decrease(spark):
    df = make_station_observations(spark, t=[0] * 4, p=[1, 2, 2, 1], u=[5, 6, 7, 6])
    features_df = features.add_pattern_features(df, ARCHIVE_SERIES)
    assert values(features_df, "weather_change_pattern") == [-2, 2, 0, -2]


def test_scaling_inverse_scaling_and_mean_imputation(spark):
    df = make_station_observations(spark, t=[2, 4, None, 10], u=[7] * 4, p=[None] * 4)
    scalers = scaling.fit_scalers(df, ARCHIVE_SERIES, ["t", "u", "p"])
    fitted_df = scalers.attach(df)
    imputed_df = scaling.fill_with_means(df, scalers, ["t", "p"])
    assert values(fitted_df, scaling.scale_value("t")) == [0, 0.25, None, 1]
    assert values(fitted_df, scaling.scale_value("u")) == [0] * 4
    assert values(fitted_df, scaling.inverse_scale("t", scaling.scale_value("t"))) == [
        2,
        4,
        None,
        10,
    ]
    assert values(imputed_df, "t") == [2, 4, pytest.approx(16 / 3), 10]
    assert values(imputed_df, "n_filled") == [0, 0, 1, 0]


def test_feature_table_matches_row_by_row_reference(spark):
    readings = make_random_weather(400)
    rows = (
        build_features(make_station_observations(spark, **readings), ARCHIVE_SERIES)
        .orderBy("obs_id")
        .collect()
    )
    scaled = {name: (x - x.min()) / (x.max() - x.min()) for name, x in readings.items()}
    t, u, p, wind, rain = (scaled[name] for name in KEY_FEATURES)
    is_extreme = rain > np.quantile(rain, 0.95)
    assert [row.obs_id for row in rows] == list(range(27, 400))
    for row in rows:
        i, end = row.obs_id, row.obs_id + 1
        day_of_year_mean = rain[i % 365 : end : 365].mean()
        expected = {
            "is_extreme_rain": int(is_extreme[i]),
            "rain_days": (rain[end - 7 : end] > 0).sum(),
            "extreme_rain_days": is_extreme[end - 7 : end].sum(),
            "prcp_historical_mean_7": day_of_year_mean,
            "prcp_historical_diff_3": rain[i] - day_of_year_mean,
            "temp_humidity_index": 0.8 * t[i] + u[i] / 100 * (t[i] - 14.4) + 46.4,
            "pressure_trend": p[i] - p[i - 1],
            "humidity_change": u[i] - u[i - 1],
            "temp_pressure_index": t[i] * p[i],
            "temp_humidity_comb": t[i] * u[i],
            "pressure_wind_comb": p[i] * wind[i],
        }
        for name, x in scaled.items():
            expected[name] = x[i]
            if name != "prcp":
                expected[f"{name}_weighted"] = x[i] * abs(np.corrcoef(x, rain)[0, 1])
            for size in (3, 7, 14):
                frame = x[end - size : end]
                expected[f"{name}_rolling_mean_{size}"] = frame.mean()
                expected[f"{name}_rolling_std_{size}"] = frame.std(ddof=1)
                expected[f"{name}_trend_{size}"] = (
                    frame.mean() - x[end - 2 * size : end].mean()
                )
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-12
        )


def test_feature_table_is_unchanged_by_block_partitioning(spark):
    df = make_station_observations(spark, **make_random_weather(150))
    expected = build_features(df, ARCHIVE_SERIES).toArrow()
    with configured(spark, LARGE_DATA_CONFIG):
        assert_same_rows(build_features(df.repartition(5), ARCHIVE_SERIES), expected)


def test_schema_without_wind_preserves_input_column_case(spark):
    columns = ["T", "Po", "P", "U", "tavg", "tmin", "tmax", "prcp", "wspd"]
    cleaned_df = clean(
        make_station_observations(spark, **make_random_weather(30, columns)),
        ARCHIVE_SERIES,
    )
    features_df = build_features(cleaned_df, ARCHIVE_SERIES).drop(
        "obs_id", "station_id"
    )
    step_columns = sequences.get_step_columns(features_df)
    assert (len(features_df.columns), len(step_columns)) == (79, 41)
    assert step_columns[:7] == [
        "T",
        "U",
        "P",
        "prcp",
        "T_rolling_mean_3",
        "T_rolling_std_3",
        "T_trend_3",
    ]
    assert step_columns[-2:] == ["prcp_trend_14", "pressure_trend"]
    assert features_df.columns[-4:] == [
        "T_weighted",
        "U_weighted",
        "P_weighted",
        "temp_humidity_comb",
    ]


def test_builds_features_from_rain_only_input(spark):
    features_df = build_features(
        make_station_observations(spark, **make_random_weather(30, [])), ARCHIVE_SERIES
    )
    assert features_df.count() == 3
    assert "pressure_trend" not in features_df.columns


def test_rows_with_null_in_window_frame_are_dropped(spark):
    readings = make_random_weather(70, ["t"])
    readings["t"] = [
        None if day == 30 else value for day, value in enumerate(readings["t"])
    ]
    features_df = build_features(
        make_station_observations(spark, **readings), ARCHIVE_SERIES
    )
    assert values(features_df.dropna(), "obs_id") == [27, 28, 29, *range(58, 70)]
    assert features_df.count() == 15


def test_constant_column_gets_zero_weight_and_drops_no_rows(spark):
    df = make_station_observations(spark, **make_random_weather(30) | {"u": [55] * 30})
    assert values(build_features(df, ARCHIVE_SERIES), "u_weighted") == [0, 0, 0]


@pytest.mark.parametrize(("physical_units", "label"), [(False, "小雨"), (True, "暴雨")])
def test_physical_units_setting_classifies_rain_in_millimetres(
    spark, physical_units, label
):
    df = make_station_observations(spark, prcp=[0] * 27 + [80])
    features_df = build_features(
        df, ARCHIVE_SERIES, FeatureSettings(physical_units=physical_units)
    )
    assert values(features_df, "rain_intensity") == [label]


def test_fit_on_training_period_prevents_data_leakage(spark):
    df = make_station_observations(spark, **make_random_weather(60))
    train_df = df.where("obs_id < 40")
    fit = features.fit_features(train_df, ARCHIVE_SERIES, KEY_FEATURES)
    features_df = build_features(df, ARCHIVE_SERIES, fit=fit)
    assert_same_rows(
        features_df.where("obs_id < 40"), build_features(train_df, ARCHIVE_SERIES)
    )


def test_all_feature_windows_share_one_shuffle(spark):
    df = make_station_observations(spark, **make_random_weather(30))
    fit = features.fit_features(df, ARCHIVE_SERIES, KEY_FEATURES).materialized()
    assert (
        get_physical_plan(build_features(df, ARCHIVE_SERIES, fit=fit)).count(
            "Exchange hash"
        )
        == 1
    )


def test_sequence_label_comes_from_next_row(spark):
    df = make_station_observations(spark, prcp=[1, None, 3, 4, None, 6]).where(
        "obs_id != 5"
    )
    sequences_df = sequences.build_sequences(df, ARCHIVE_SERIES, ["prcp"], length=3)
    assert collect_sorted_rows(
        sequences_df, "label_obs_id", "sequence", "label", "is_daily"
    ) == [
        (3, [[1], [None], [3]], 4, True),
        (4, [[None], [3], [4]], None, True),
    ]


def test_scalar_sequence_preserves_nulls(spark):
    df = make_station_observations(spark, prcp=[1, None, 3])
    sequences_df = sequences.build_sequences(df, ARCHIVE_SERIES, "prcp", length=2)
    assert collect_sorted_rows(sequences_df, "sequence", "label") == [([1, None], 3)]


@pytest.mark.parametrize(
    ("n_rows", "labelled", "newest"), [(40, 0, 0), (41, 0, 1), (42, 1, 1)]
)
def test_minimum_series_length_for_sequences(spark, n_rows, labelled, newest):
    df = make_station_observations(spark, **make_random_weather(n_rows))
    assert sequences.build_training_sequences(df, ARCHIVE_SERIES).count() == labelled
    assert sequences.build_inference_sequences(df, ARCHIVE_SERIES).count() == newest


def test_training_sequences_match_sequences_built_from_feature_table(spark):
    df = make_station_observations(spark, **make_random_weather(50))
    features_df = build_features(df, ARCHIVE_SERIES)
    expected_df = sequences.build_sequences(
        features_df, ARCHIVE_SERIES, sequences.get_step_columns(features_df)
    )
    actual_df = sequences.build_training_sequences(df, ARCHIVE_SERIES)
    assert_same_rows(actual_df, expected_df.drop("is_daily"))
    assert (
        actual_df.schema["sequence"].metadata == expected_df.schema["sequence"].metadata
    )
