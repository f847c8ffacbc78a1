"""Test batch file preparation against a pandas reference that processes each file separately."""

import csv
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from seriesprep.cli import main
from seriesprep.plans.per_file import NULL_MARKERS, prepare_delivered_files
from seriesprep.sources.snapshots import Snapshot
from seriesprep.weather import KEY_FEATURES
from tests.support import real_time, collect_sorted_rows, read_pandas_table

DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def loaded_alone(text):
    lines = [line for line in re.split("\r?\n", (text or "").removeprefix("﻿")) if line]
    lines = [[field.strip(" ") for field in next(csv.reader([line]))] for line in lines]
    if len(lines) < 2 or max(map(len, lines)) > len(lines[0]):
        return None
    pdf = pd.DataFrame(lines).set_axis([name.lower() for name in lines[0]], axis=1)[1:]
    pdf = pdf.loc[:, ~pdf.columns.duplicated()].mask(
        lambda cells: cells.isin(NULL_MARKERS)
    )
    pdf = pdf.loc[:, 100 * pdf.isna().sum() <= 40 * len(pdf)]
    if (
        not {"date", "prcp"} <= set(pdf)
        or pdf.date.dropna().map(real_time).isna().any()
    ):
        return None
    numeric_cols = [
        name for name in pdf if pdf[name].dropna().str.fullmatch(DECIMAL).all()
    ]
    if set(pdf) & set(KEY_FEATURES) - set(numeric_cols):
        return None
    return pdf.astype(dict.fromkeys(numeric_cols, float)).assign(
        date=pdf.date.map(real_time)
    )


def reference_file_sequences(pdf):
    pdf = pdf.dropna(subset="date").sort_values("date", kind="stable")
    for name, values in pdf.select_dtypes(float).items():
        q1, q3 = values.quantile([0.25, 0.75])
        iqr_margin = 1.5 * (q3 - q1)
        is_outlier = (values < round(q1 - iqr_margin, 9)) | (
            values > round(q3 + iqr_margin, 9)
        )
        medians = values.rolling(5, center=True, min_periods=1).median()
        values = values.mask(is_outlier & (name != "prcp"), medians)
        pdf[name] = values.fillna(values.mean())
    features = pdf[[name for name in KEY_FEATURES if name in pdf]]
    value_range = features.max() - features.min()
    scaled = (features - features.min()) / value_range.where(
        value_range >= 1e-9, np.inf
    )
    scaled = scaled.loc[pdf[27:].dropna().index]
    for row_no, last_step in scaled.shift()[14:].iterrows():
        yield row_no, pdf.date[row_no], [*last_step, scaled.prcp[row_no]]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_batch_preparation_matches_per_file_reference(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    files = read_pandas_table(data_dir, "csv_uploads")
    parsed_files = dict(zip(files.file_id, map(loaded_alone, files.csv_text)))
    expected = {
        (file_id, row_no, timestamp): pytest.approx(values, abs=1e-9)
        for file_id, pdf in parsed_files.items()
        for row_no, timestamp, values in (
            reference_file_sequences(pdf) if pdf is not None else ()
        )
    }
    actual = prepare_delivered_files(spark, data_dir, output.path).collect()
    assert {row[:3]: [*row.last_step, row.label] for row in actual} == expected
    rejected = collect_sorted_rows(
        Snapshot(output / "reports", "rejected_files").read(), "file_id"
    )
    assert rejected == sorted(
        (file_id,) for file_id, pdf in parsed_files.items() if pdf is None
    )


def test_prepare_each_handles_files_with_different_schemas(spark, tmp_path, output):
    # Synthetic input files.
    dates_pdf = pd.DataFrame(
        {"date": pd.date_range("2021-01-01", periods=45).strftime("%Y-%m-%d")}
    )
    narrow_pdf = dates_pdf.assign(
        P=range(45), note=["ok"] * 30 + ["N/A"] + ["ok"] * 14, prcp=[0] * 44 + [9]
    )
    input_files = {
        "narrow": narrow_pdf.assign(snow="null"),
        "wide": narrow_pdf.drop(columns="note").assign(T=1, U=range(45), ff10=2),
        "wordy": narrow_pdf.assign(T="warm"),
        "dry": dates_pdf,
    }
    for name, pdf in input_files.items():
        pdf.to_csv(tmp_path / f"{name}.csv", index=False)
    main(["prepare-each", str(tmp_path), output.path], spark)

    def read_output(name):
        return (
            Snapshot(output, name)
            .read()
            .join(Snapshot(output, "file_names").read(), "file_id")
        )

    rejected = collect_sorted_rows(
        read_output("reports/rejected_files"), "file_name", "reason"
    )
    assert rejected == [("dry.csv", "no_rain"), ("wordy.csv", "bad_number")]
    assert collect_sorted_rows(
        read_output("reports/dropped_columns"), "column_name"
    ) == [("snow",)]
    assert (
        collect_sorted_rows(read_output("reports/wettest_extremes"), "date")
        == [(datetime(2021, 2, 14),)] * 2
    )
    pressure_stats = read_output("reports/loaded_values").where("column_name = 'p'")
    assert collect_sorted_rows(pressure_stats, "median_value") == [(22,)] * 2
    summary_cols = (
        "file_name",
        "n_feature_rows",
        "n_sequences",
        "step_width",
        "n_extreme",
    )
    summary = collect_sorted_rows(read_output("reports/summary"), *summary_cols)
    assert summary == [("narrow.csv", 17, 3, 20, 1), ("wide.csv", 18, 4, 51, 1)]
    shapes = {
        (np.shape(r.sequence), len(r.feature_names))
        for r in read_output("sequences").collect()
    }
    assert shapes == {((14, 20), 20), ((14, 51), 51)}
    row = read_output("features").where("file_name = 'narrow.csv'").first()
    assert {"p_trend_7", "p_weighted", "rain_days", "day_sin"} <= set(row.numbers)
    assert not {"t", "pressure_trend", "pressure_wind_comb", "snow"} & set(row.numbers)
    assert None not in row.numbers.values() and set(row.texts) >= {"note", "season"}
