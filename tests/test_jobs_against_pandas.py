"""Test report jobs on the edge-case tables against pandas reference implementations."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from seriesprep.plans import merging
from seriesprep.plans.catalog import JOBS
from seriesprep.sources.csv_files import WRITE_OPTIONS
from seriesprep.sources.snapshots import Snapshot
from seriesprep.sources.tables import read_raw_table
from seriesprep.weather import DAILY_MEASUREMENTS, KEY_FEATURES
from tests.support import as_pandas, real_time, collect_sorted_rows, read_pandas_table

SEASONS = {1: "冬季", 2: "春季", 3: "夏季", 4: "秋季"}
JOIN_KEYS = ["station_id", "obs_time"]


@pytest.fixture
def result(spark, odd_dir):
    def run_job(job, *keys):
        result_pdf = as_pandas(JOBS[job].run(spark, odd_dir)).fillna(
            {"region_code": "none"}
        )
        return result_pdf.set_index(list(keys)).sort_index()

    return run_job


@pytest.fixture
def archive(odd_dir):
    regions = read_pandas_table(odd_dir, "stations")[["station_id", "region_code"]]
    pdf = (
        read_pandas_table(odd_dir)
        .merge(regions, how="left")
        .fillna({"region_code": "none"})
    )
    obs_dt = pdf.obs_time.dt
    pdf = pdf.assign(year=obs_dt.year, month=obs_dt.month, obs_day=obs_dt.date)
    pdf = pdf.assign(season=obs_dt.quarter.map(SEASONS), rain=pdf.prcp.clip(lower=0))
    return pdf.sort_values(["obs_time", "obs_id"])


@pytest.fixture
def sources(odd_dir):
    tables = [
        read_pandas_table(odd_dir, table).rename(columns={date_col: "text"})
        for table, date_col in merging.DATE_TEXT_COLUMNS.items()
    ]
    return [pdf.assign(obs_time=pdf.text.map(real_time)) for pdf in tables]


@pytest.fixture
def source_files(spark, odd_dir, tmp_path):
    for table in merging.DATE_TEXT_COLUMNS:
        read_raw_table(spark, odd_dir, table).write.options(**WRITE_OPTIONS).csv(
            f"{tmp_path}/{table}"
        )
    return [f"{tmp_path}/{table}" for table in merging.DATE_TEXT_COLUMNS]


def reference_source_join(reports, summaries):
    return reports.dropna(subset=JOIN_KEYS).merge(summaries, on=JOIN_KEYS)


def assert_columns_match(actual, **expected):
    for name, column in expected.items():
        assert actual[name].to_dict() == pytest.approx(
            column.to_dict(), nan_ok=True
        ), name


def test_merge_source_files(spark, source_files, sources):
    actual, expected = as_pandas(
        merging.merge_source_files(spark, *source_files)
    ), reference_source_join(*sources)
    columns = [*JOIN_KEYS, "remark", "t", "prcp", "received_at_x", "received_at_y"]
    actual, expected = (
        pdf[columns].astype(object).where(pdf.notna(), "") for pdf in (actual, expected)
    )
    assert Counter(actual.itertuples(index=False)) == Counter(
        expected.itertuples(index=False)
    )


def test_date_recovery_adds_rows_to_strict_join_result(
    spark, source_files, sources, output
):
    recovered = merging.recover_source_dates(spark, *source_files, output.path)
    reparsed = [
        s.assign(obs_time=s.text.str.replace("/", "-").map(real_time)) for s in sources
    ]
    n_strict = len(reference_source_join(*sources))
    n_all = len(reference_source_join(*reparsed))
    assert recovered.count() == n_all - n_strict > 0
    assert Snapshot(output, "merged").read().count() == n_all
    counts = Snapshot(output, "date_layouts").read().where("source = 'report'")
    assert (
        dict(collect_sorted_rows(counts, "layout", "n_rows")).items()
        >= {None: 7, "yyyy/MM/dd": 1}.items()
    )


def test_merge_loss_audit(result, sources):
    actual = result("merge_loss_audit", "station_id").loc[lambda pdf: pdf.index.notna()]
    reports = sources[0]
    joined = reference_source_join(*sources)
    is_matched = reports.set_index(JOIN_KEYS).index.isin(
        joined.set_index(JOIN_KEYS).index
    )
    is_unmatched = reports.obs_time.notna() & ~is_matched
    assert_columns_match(
        actual,
        n_reports_invalid=reports.obs_time.isna().groupby(reports.station_id).sum(),
        n_reports_unmatched=is_unmatched.groupby(reports.station_id).sum(),
        n_summaries=sources[1].groupby("station_id").size(),
        n_matched_times=joined.groupby("station_id").obs_time.nunique(),
        n_merged=joined.groupby("station_id").size(),
    )


def test_source_date_rejects(result):
    actual = result("source_date_rejects", "source_table").loc["station_reports"]
    malformed = ("2023-02-30", "2023-11-01 24:00:00", "2023/11/01", "2023-1-1", "n/a")
    reasons = dict.fromkeys((None, "", "  "), "missing") | dict.fromkeys(
        malformed, "malformed"
    )
    assert dict(zip(actual.raw_text, actual.reason)) == reasons and set(
        actual.n_rows
    ) == {1}


def test_fill_from_summaries(result, archive, sources):
    summaries = (
        sources[1].dropna(subset=JOIN_KEYS).sort_values(["received_at", "summary_id"])
    )
    summaries = summaries.assign(obs_day=summaries.obs_time.dt.date)
    day_keys = ["station_id", "obs_day"]
    latest_summaries = summaries.drop_duplicates(day_keys, keep="last")
    fill_values = (
        archive[["obs_id", *day_keys]]
        .merge(latest_summaries, how="left")
        .set_index("obs_id")
    )
    observed = archive.set_index("obs_id")[list(DAILY_MEASUREMENTS)]
    filled = observed.fillna(fill_values[observed.columns])
    n_filled = filled.count(axis=1) - observed.count(axis=1)
    assert n_filled.any()
    assert_columns_match(
        result("fill_from_summaries", "obs_id"), **filled, n_filled=n_filled
    )


def test_csv_schema_profile(result):
    actual = result("csv_schema_profile", "file_id", "column_no").loc[7]
    assert actual[
        ["column_name", "inferred_type", "n_rows", "n_missing"]
    ].values.tolist() == [
        ["", "integer", 5, 0],
        ["date", "string", 5, 1],
        ["U", "string", 5, 2],
        ["snow", "double", 5, 3],
    ]


def test_series_gaps(result, archive):
    expected = {}
    for station, days in archive.groupby("station_id").obs_day.unique().items():
        run_length = 1
        for prev_day, next_day in zip(days, days[1:]):
            if gap_days := (next_day - prev_day).days - 1:
                expected[station, prev_day + timedelta(1)] = [
                    next_day - timedelta(1),
                    gap_days,
                    run_length,
                ]
            run_length = 1 if gap_days else run_length + 1
    actual = result("series_gaps", "station_id", "gap_start")
    assert dict(zip(actual.index, actual.values.tolist())) == expected


def test_key_feature_availability(result, archive):
    actual = result("key_feature_availability", "station_id")
    for station, pdf in archive.groupby("station_id"):
        available = [name for name in KEY_FEATURES if pdf[name].isna().mean() <= 0.4]
        assert list(actual.key_features[station]) == available
        assert actual.step_width[station] == 10 * len(available) + (
            set("tup") <= set(available)
        )
        assert actual.n_complete_rows[station] == len(pdf.dropna(subset=available))


def test_monthly_rain_anomalies(result, archive):
    pdf = archive.dropna(subset="rain")
    normals = pdf.groupby(["station_id", "month"]).rain
    pdf = pdf.assign(
        anomaly=pdf.rain - normals.transform("mean"), sd=normals.transform("std")
    )
    by_month = pdf.groupby(["station_id", "year", "month"])
    anomaly = by_month.anomaly.mean()
    stddev = by_month.sd.mean()
    assert_columns_match(
        result("monthly_rain_anomalies", "station_id", "year", "month"),
        n_values=by_month.size(),
        anomaly=anomaly,
        anomaly_score=anomaly / stddev.where(stddev >= 1e-9),
    )


def test_yearly_rain_indices(result, archive):
    rain, station = archive.prcp, archive.station_id
    rain_by_station = rain.groupby(station)
    pdf = archive.assign(
        is_extreme=rain > rain_by_station.transform("quantile", 0.95).round(9),
        week=rain_by_station.transform(lambda values: values.rolling(7).sum()),
        streak=(rain > 0)
        .groupby([station, (rain == 0).groupby(station).cumsum()])
        .cumsum(),
    )
    by_year = pdf.groupby(["station_id", "year"])
    assert_columns_match(
        result("yearly_rain_indices", "station_id", "year"),
        prcp_total=by_year.rain.sum(),
        n_extreme=by_year.is_extreme.sum(),
        max_sum_7=by_year.week.max(),
        max_wet_streak=by_year.streak.max(),
    )


def test_regional_extreme_days(spark, medium_dir):
    pdf = (
        read_pandas_table(medium_dir)
        .dropna(subset="prcp")
        .merge(read_pandas_table(medium_dir, "stations"))
    )
    rain_by_month = pdf.prcp.clip(lower=0).groupby(
        [pdf.station_id, pdf.obs_time.dt.month]
    )
    q1, q3 = (rain_by_month.transform("quantile", level) for level in (0.25, 0.75))
    pdf["hit"] = pdf.station_id.where(pdf.prcp > (q3 + 3 * (q3 - q1)).round(9))
    daily_stats = pdf.groupby(["region_code", pdf.obs_time.dt.date]).agg(
        n_reporting=("station_id", "nunique"),
        n_extreme=("hit", "nunique"),
        prcp_max=("prcp", "max"),
    )
    actual = as_pandas(JOBS["regional_extreme_days"].run(spark, medium_dir))
    assert len(actual)
    assert_columns_match(
        actual.set_index(["region_code", "obs_day"]),
        **daily_stats[daily_stats.n_extreme >= 2],
    )


def test_rain_intensity_by_region_and_season(result, archive):
    labels = ["无降水", "小雨", "中雨", "大雨", "暴雨"]
    intensity = pd.cut(archive.prcp, [-np.inf, 0, 10, 25, 50, np.inf], labels=labels)
    grouped = archive.groupby(["region_code", "season", intensity], observed=True)
    assert_columns_match(
        result("regional_season_intensity", "region_code", "season", "rain_intensity"),
        n_stations=grouped.station_id.nunique(),
        row_share=grouped.size()
        / grouped.size().groupby(level=[0, 1]).transform("sum"),
    )


def test_pattern_rain_odds(result, archive):
    keys = ["region_code", "season", "weather_change_pattern"]
    by_station = archive.groupby("station_id")
    pattern = sum(np.where(by_station[name].diff() > 0, 1, -1) for name in "pu")
    pdf = archive.assign(
        weather_change_pattern=pattern, following=by_station.rain.shift(-1)
    )
    next_rain = pdf.dropna(subset="following").groupby(keys).following
    assert_columns_match(
        result("pattern_rain_odds", *keys),
        wet_share=next_rain.agg(lambda rain: (rain > 0).mean()),
        next_prcp_mean=next_rain.mean(),
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_lagged_correlations(result, archive):
    actual = result("target_correlations", "station_id", "feature", "lag_rows")
    stations = dict(list(archive.groupby("station_id")))
    expected = [
        stations[s][c].corr(stations[s].prcp.shift(-lag)) for s, c, lag in actual.index
    ]
    assert len(actual) == 60 * len(stations)
    assert_columns_match(actual, correlation=pd.Series(expected, actual.index))
