"""Test column expressions against hand-computed expected values."""

import csv
import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from seriesprep.functions import csv_text, geo, statistics, times, weather
from tests.support import make_station_observations, values


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"obs_id int, x {data_type}")
    return values(df, function(col("x")))


def test_parse_time_accepts_valid_timestamps_including_dst_gaps(spark):
    inputs = ["2020-02-29", " 2021-03-04 05:06:07  ", "2018-11-04 00:30:00"]
    expected = [
        datetime(2020, 2, 29),
        datetime(2021, 3, 4, 5, 6, 7),
        datetime(2018, 11, 4, 0, 30),
    ]
    assert evaluate_column_function(spark, times.parse_time, inputs) == expected


def test_parse_time_returns_null_for_unsupported_formats_and_invalid_timestamps(spark):
    inputs = [
        None,
        "",
        "2021-02-29",
        "2021-1-1",
        "2021-01-01T00:00:00",
        "2021-01-01 24:00:00",
    ]
    inputs += ["2021-01-01 00:00:60", "2021-01-01 00:00", "0000-01-01"]
    inputs += ["2021-01-01\n", "\t2021-01-01"]
    assert evaluate_column_function(spark, times.parse_time, inputs) == [None] * len(
        inputs
    )


def test_strict_parsing_allows_blanks_and_raises_on_malformed_dates(spark):
    parsed = evaluate_column_function(
        spark, times.parse_time_strictly, [" ", None, "2021-01-01T01:02:03.5"]
    )
    assert parsed == [None, None, datetime(2021, 1, 1, 1, 2, 3, 500000)]
    with pytest.raises(PySparkException, match="malformed date: 2021-02-30"):
        evaluate_column_function(spark, times.parse_time_strictly, ["2021-02-30"])


def test_strict_parsing_with_custom_format(spark):
    parsed = evaluate_column_function(
        spark, lambda x: times.parse_time_strictly(x, "dd.MM.yyyy"), ["03.02.2021"]
    )
    assert parsed == [datetime(2021, 2, 3)]


def test_weeks_start_on_monday(spark):
    timestamps = [datetime(2024, 1, 7, 23, 59), datetime(2024, 1, 8)]
    week_starts = evaluate_column_function(
        spark, lambda x: times.period_start(x, "week"), timestamps, "timestamp_ntz"
    )
    assert week_starts == [date(2024, 1, 1), date(2024, 1, 8)]


def test_rain_intensity_upper_bounds_are_inclusive(spark):
    rain = [-1.0, 0.0, 0.1, 10.0, 25.0, 50.0, 50.1, None]
    expected = ["无降水", "无降水", "小雨", "小雨", "中雨", "大雨", "暴雨", None]
    assert (
        evaluate_column_function(spark, weather.rain_intensity, rain, "double")
        == expected
    )


def test_seasons_follow_calendar_quarters(spark):
    dates = [date(2021, month, 1) for month in (3, 4, 9, 12)]
    assert evaluate_column_function(spark, weather.season, dates, "date") == [
        "冬季",
        "春季",
        "夏季",
        "秋季",
    ]


def test_cyclical_day_encoding_uses_365_day_period_in_leap_years(spark):
    df = make_station_observations(spark, [datetime(2020, 12, 31)])
    row = df.withColumns(weather.calendar_columns(col("obs_time"))).first()
    assert (row.day_of_year, row.month_cos) == (366, 1)
    assert row.day_sin == pytest.approx(math.sin(math.tau / 365))


def test_temp_humidity_index(spark):
    index = weather.temp_humidity_index(col("t"), col("u"))
    df = make_station_observations(spark, t=[30, None], u=[50, 50])
    assert values(df, index) == [pytest.approx(78.2), None]


def test_clamp_negative_preserves_nulls(spark):
    assert evaluate_column_function(
        spark, weather.clamp_negative, [-1.0, None, 2.0], "double"
    ) == [0, None, 2]


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    df = make_station_observations(
        spark, a=[1, 2, 3, 50], b=[6, 4, 2, None], c=[0.1, 0.1, 0.1, 9]
    )
    actual = df.agg(
        *(statistics.correlation(col(name), col("b")) for name in "ac")
    ).first()
    assert tuple(actual) == (pytest.approx(-1), None)


def test_split_fields_matches_csv_module(spark):
    lines = [
        "a,b",
        ",,",
        ' a , "b, c" ,d',
        '"x ""y""",""',
        'in"side,b',
        '"open, end',
        '"a"b,c',
    ]
    lines.append('"' + 'long, ""text"" ' * 2000 + '",end')
    records = (next(csv.reader([line], skipinitialspace=True)) for line in lines)
    expected = [[field.strip() for field in record] for record in records]
    assert evaluate_column_function(spark, csv_text.split_fields, lines) == expected


def test_to_number_parses_only_decimal_literals(spark):
    fields = [
        "1",
        "-1.5",
        "+.5",
        "3.",
        "1e-2",
        "NaN",
        "Infinity",
        "0x1F",
        "1d",
        "1,5",
        ".",
        "",
    ]
    assert (
        evaluate_column_function(spark, csv_text.to_number, fields)
        == [1, -1.5, 0.5, 3, 0.01] + [None] * 7
    )


def test_non_empty_lines_strips_bom_and_line_endings(spark):
    inputs = ["\ufeffa\r\n\r\n \nb\n", "", None]
    assert evaluate_column_function(spark, csv_text.non_empty_lines, inputs) == [
        ["a", " ", "b"],
        [],
        None,
    ]


def test_great_circle_distance_across_antimeridian(spark):
    distance = geo.great_circle_km(*map(lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
