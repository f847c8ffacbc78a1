"""Test the CLI on single-station files with no key column."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from seriesprep.cli import main
from seriesprep.sources.changing_tables import AppendTable
from seriesprep.sources.snapshots import Snapshot
from tests.odd_tables import write_table
from tests.support import collect_sorted_rows

N_DAYS = 60


@pytest.fixture
def merged_csv(spark, tmp_path):
    """Merge two synthetic sources, each with one unmatched date, via the CLI and return the output path."""
    rng = np.random.default_rng(0)
    days = list(pd.date_range("2021-01-01", periods=N_DAYS).strftime("%Y-%m-%d"))

    def make_source(time_column, extra_day, columns):
        readings = {name: rng.integers(0, 40, N_DAYS + 1) for name in columns}
        return pd.DataFrame({time_column: [*days, extra_day]} | readings)

    left = make_source("date", "unknown", ["T", "Po", "P", "U"]).assign(
        DD="calm,\nthen north"
    )
    right = make_source(
        "time", "2020-01-01", ["tavg", "tmin", "tmax", "prcp", "wspd"]
    ).assign(snow=None)
    right.loc[[3, 50], "prcp"] = None
    left.to_csv(tmp_path / "left.csv", index=False)
    right.to_csv(tmp_path / "right.csv", index=False)
    main(
        [
            "merge",
            str(tmp_path / "left.csv"),
            str(tmp_path / "right.csv"),
            str(tmp_path),
        ],
        spark,
    )
    return str(tmp_path / "merged")


def test_prepare_builds_sequences_with_41_features(spark, merged_csv, output):
    main(["prepare", merged_csv, output.path, "--steps", "5"], spark)
    sequences_pdf = pd.read_parquet(Path(output.path, "sequences"))
    tensor = np.array([np.stack(sequence) for sequence in sequences_pdf.sequence])
    assert tensor.shape == (N_DAYS - 41, 14, 41)
    assert np.isfinite(tensor).all() and sequences_pdf.label.between(0, 1).all()
    assert ("gaps", "none") in collect_sorted_rows(
        Snapshot(output, "report").read(), "section", "item"
    )


def test_stages_run_individually(spark, merged_csv, output):
    options = ["--imputer", "mean", "--format", "csv"]
    main(["prepare", merged_csv, output.path, "--until", "loaded", *options], spark)
    assert not Snapshot(output, "cleaned").is_finished
    for stage in ("cleaned", "imputed", "featured"):
        main(["stage", stage, output.path, *options], spark)
    features_df = Snapshot(output, "featured").read()
    assert collect_sorted_rows(features_df, "DD") == [("calm,\nthen north",)] * (
        N_DAYS - 27
    )
    assert "snow" not in features_df.columns


def test_null_markers_are_imputed_or_dropped_and_diagnostics_are_written(
    spark, tmp_path, output
):
    pdf = pd.DataFrame({"date": pd.date_range("2021-01-01", periods=31), "DD": "north"})
    pdf = pdf.assign(T=range(31), wspd=range(31), prcp=[0] * 30 + [50]).astype(str)
    pdf.loc[28, ["T", "wspd"]], pdf.loc[29, ["wspd", "DD"]] = ["null", "N/A"], [
        "nan",
        "n/a",
    ]
    pdf.to_csv(tmp_path / "input.csv", index=False)
    options = [
        "--imputer",
        "mean",
        "--drop-gaps",
        "--diagnostics",
        "--until",
        "featured",
    ]
    main(["prepare", str(tmp_path / "input.csv"), output.path, *options], spark)
    features_df = Snapshot(output, "featured").read()
    assert collect_sorted_rows(features_df, "wspd") == [
        (pytest.approx((465 - 28 - 29) / 29),),
        (27,),
        (30,),
    ]
    stats_df = Snapshot(output / "reports", "loaded_values").read()
    assert collect_sorted_rows(stats_df, "column_name", "n_values") == [
        ("T", 30),
        ("prcp", 31),
        ("wspd", 29),
    ]
    assert collect_sorted_rows(
        Snapshot(output / "reports", "wettest_extremes").read(), "prcp"
    ) == [(50,)]


def test_merge_supports_per_source_date_formats(spark, tmp_path, output):
    (tmp_path / "left.csv").write_text(
        "date,T\n2021/1/2,1\n2021/01/03,2\n2021/02/30,3\n"
    )
    (tmp_path / "right.csv").write_text("time,prcp\n02.01.2021,4\n2021-01-03,5\n")
    command = [
        "merge",
        str(tmp_path / "left.csv"),
        str(tmp_path / "right.csv"),
        output.path,
    ]
    with pytest.raises(ValueError, match="no date fits the layouts of the left source"):
        main(command, spark)
    format_options = [
        "--left-layouts",
        "yyyy/M/d",
        "--right-layouts",
        "dd.MM.yyyy",
        "yyyy-MM-dd",
    ]
    main([*command, *format_options], spark)
    expected = [(datetime(2021, 1, 2), 1, 4), (datetime(2021, 1, 3), 2, 5)]
    assert collect_sorted_rows(Snapshot(output, "merged").read()) == expected
    counts_df = Snapshot(output, "date_layouts").read().where("source = 'left'")
    assert collect_sorted_rows(counts_df, "layout", "n_rows") == [
        (None, 1),
        ("yyyy/M/d", 2),
    ]


def test_profile_prints_statistics_and_drops_sparse_columns(
    spark, merged_csv, output, capsys
):
    main(["profile", merged_csv, output.path], spark)
    assert "median_value" in capsys.readouterr().out
    dropped_df = Snapshot(output, "missing_report").read().where("dropped")
    assert collect_sorted_rows(dropped_df, "column_name") == [("snow",)]


def test_load_ingests_csv_directory(spark, tmp_path, output):
    (tmp_path / "20240101T000000.000000_1_7.csv").write_text("date,T\n2023-01-01,4\n")
    main(["load", str(tmp_path), output.path], spark)
    loaded_df = Snapshot(output, "loaded").read()
    assert collect_sorted_rows(loaded_df, "station_id", "obs_time", "t") == [
        (7, datetime(2023, 1, 1), 4)
    ]


def test_job_saves_result(spark, odd_dir, output):
    main(["job", "date_coverage", odd_dir, output.path], spark)
    assert Snapshot(output, "result").read().count() == 10


def test_stream_processes_available_files(spark, tmp_path, output):
    message = {"message_id": 1, "received_at": datetime(2024, 1, 1)}
    write_table(tmp_path / "live_readings", "live_readings", [message])
    main(["stream", "ingest_readings", str(tmp_path), output.path], spark)
    assert collect_sorted_rows(AppendTable(output, "quarantine").read(), "status") == [
        ("no_station",)
    ]
