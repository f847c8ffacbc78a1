"""Test outliers, rainfall extremes, percentile bins and streaks against hand-computed values."""

import pytest

from seriesprep import Series
from seriesprep.operators import climate, outliers, profile, streaks
from seriesprep.operators.cleaning import Limits, clean, count_violations
from seriesprep.sources.tables import read_archive
from seriesprep.weather import ARCHIVE_SERIES
from tests.comparison import assert_same_rows
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    make_station_observations,
    collect_sorted_rows,
    values,
)

VALUES_WITH_OUTLIERS = [10, 11, None, 100, 12, 13, 11, 12, 10, -50]
RAIN_VALUES = [0, 2, 3, None, 1, 0, 0, -1, 0, 5]


def test_outliers_are_replaced_with_rolling_median_of_original_values(spark):
    repaired_df = outliers.repair_outliers(
        make_station_observations(spark, t=VALUES_WITH_OUTLIERS), ARCHIVE_SERIES, ["t"]
    )
    assert values(repaired_df, "t") == [10, 11, None, 12.5, 12, 13, 11, 12, 10, 10]
    assert values(repaired_df, "n_outliers") == [0, 0, 0, 1, 0, 0, 0, 0, 0, 1]


def test_audit_lists_fences_and_repairs(spark):
    audit_df = outliers.audit_repairs(
        make_station_observations(spark, t=VALUES_WITH_OUTLIERS), ARCHIVE_SERIES, ["t"]
    )
    actual = collect_sorted_rows(
        audit_df, "original_value", "lower_fence", "upper_fence", "repaired_value"
    )
    assert actual == [(-50, 7, 15, 10), (100, 7, 15, 12.5)]


def test_iterative_repair_fixes_outliers_remaining_after_one_pass(spark):
    df = make_station_observations(spark, t=[90, 70, *[10, 11, 12] * 5])
    assert values(outliers.repair_outliers(df, ARCHIVE_SERIES, ["t"]), "t")[:2] == [
        70,
        40.5,
    ]
    converged_df = outliers.repair_outliers_iteratively(df, ARCHIVE_SERIES, ["t"])
    assert values(converged_df, "still_outlier") == [False, False]
    assert min(values(converged_df, "n_changes")) > 1


def test_extreme_rain_is_flagged_and_negative_rain_is_kept(spark):
    rain = [-1, 0, 1, 2, 30, None]
    df = make_station_observations(spark, prcp=rain)
    cleaned_df = clean(df, ARCHIVE_SERIES)
    assert set(values(climate.flag_extremes(df, ARCHIVE_SERIES), "fence")) == {8}
    assert values(cleaned_df, "is_extreme_rainfall") == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert values(cleaned_df, "prcp") == rain


@pytest.mark.parametrize(
    ("rain", "bins"),
    [
        ([-1, 0, 1, 2, 30, None], [0, 24, 49, 74, 99, None]),
        ([0, 0, 0, 1, 10], [0, 0, 0, 24, 49]),
        ([0, 0, 0], [None, None, None]),
    ],
)
def test_percentile_bins_count_distinct_edges(spark, rain, bins):
    cleaned_df = clean(make_station_observations(spark, prcp=rain), ARCHIVE_SERIES)
    assert values(cleaned_df, "rainfall_percentile") == bins


def test_null_and_negative_rain_do_not_reset_streaks(spark):
    streaks_df = streaks.with_streaks(
        make_station_observations(spark, prcp=RAIN_VALUES), ARCHIVE_SERIES
    )
    assert values(streaks_df, "continuous_rain_days") == [0, 1, 2, 2, 3, 0, 0, 0, 0, 1]
    assert values(streaks_df, "continuous_dry_days") == [1, 0, 0, 0, 0, 1, 2, 2, 3, 0]


def test_spells_alternate_and_last_spell_is_open(spark):
    spells_df = streaks.find_spells(
        make_station_observations(spark, prcp=RAIN_VALUES), ARCHIVE_SERIES
    )
    assert collect_sorted_rows(
        spells_df, "first_obs_id", "spell_kind", "n_rows", "prcp_total", "is_open"
    ) == [
        (0, "dry", 1, 0, False),
        (1, "wet", 3, 6, False),
        (5, "dry", 3, 0, False),
        (9, "wet", 1, 5, True),
    ]


def test_fitted_limits_apply_to_new_data(spark):
    limits = Limits.fit(
        make_station_observations(spark, t=VALUES_WITH_OUTLIERS, prcp=RAIN_VALUES),
        ARCHIVE_SERIES,
    )
    new_df = make_station_observations(
        spark, t=[7, 15, 15.1, None], prcp=[-0.1, 8, 8.1, 9]
    )
    counts_df = count_violations(new_df, ARCHIVE_SERIES, limits).drop("station_id")
    assert collect_sorted_rows(counts_df) == [("prcp", 4, 1, 2), ("t", 3, 0, 1)]


def test_cleaning_keyless_series_is_unchanged_by_block_partitioning(spark, odd_dir):
    df = read_archive(spark, odd_dir, ["t", "prcp"])
    series = Series((), "obs_time", ("obs_id",))
    df = df.drop("station_id")
    expected = clean(df, series).toArrow()
    with configured(spark, LARGE_DATA_CONFIG):
        assert_same_rows(clean(df, series), expected)


@pytest.mark.parametrize("column", ["obs_time", "prcp"])
def test_cleaning_raises_on_missing_required_column(spark, column):
    with pytest.raises(ValueError, match=column):
        clean(
            make_station_observations(spark, t=[1], prcp=[0]).drop(column),
            ARCHIVE_SERIES,
        )


@pytest.mark.parametrize(
    ("percent", "kept"), [(40, ["three", "four"]), (30, ["three"])]
)
def test_column_exactly_at_sparsity_threshold_is_kept(spark, percent, kept):
    null_counts = {"three": 3, "four": 4, "five": 5}
    df = make_station_observations(
        spark, **{name: [None] * n + [1] * (10 - n) for name, n in null_counts.items()}
    )
    assert profile.drop_sparse_columns(df, percent).columns[3:] == kept
