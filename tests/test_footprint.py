"""Test that the pipeline keeps storage and shuffle volume low without changing results."""

import gzip
import re
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rand
from seriesprep.operators import sequences
from seriesprep.operators.cleaning import Limits
from seriesprep.operators.features import build_features, fit_features
from seriesprep.operators.skew import TASK_ROWS_SETTING
from seriesprep.plans.per_file import prepare_files
from seriesprep.session import get_checkpoint_dir
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import Snapshot, save
from seriesprep.weather import ARCHIVE_SERIES, KEY_FEATURES
from tests.comparison import assert_same_rows
from tests.support import NO_BROADCAST_CONFIG, configured, get_physical_plan


def readings(spark, n_rows, station_expr="1"):
    """Generate synthetic daily readings; ``station_expr`` is a SQL expression over the row's ``id``."""
    return spark.range(0, n_rows, 1, 1).select(
        col("id").alias("obs_id"),
        expr(station_expr).cast("long").alias("station_id"),
        expr("cast(date_add('2001-01-01', int(id)) AS timestamp_ntz) AS obs_time"),
        *(
            F.round(rand(seed) * 30, 1).alias(name)
            for seed, name in enumerate(KEY_FEATURES)
        ),
    )


def list_data_files(folder):
    return sorted(Path(folder.path).glob("part-*"))


def get_data_size_bytes(folder):
    return sum(file.stat().st_size for file in list_data_files(folder))


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to ``Snapshot.write``, keyed by snapshot name."""
    captured_dfs, original_write = {}, Snapshot.write

    def capture_and_write(snapshot, df, *args, **options):
        captured_dfs[snapshot.folder.name] = df
        return original_write(snapshot, df, *args, **options)

    monkeypatch.setattr(Snapshot, "write", capture_and_write)
    return captured_dfs


def test_saved_sequences_are_lossless_and_smaller_than_with_default_page_size(
    spark, output
):
    sequences_df = sequences.build_training_sequences(
        readings(spark, 3000), ARCHIVE_SERIES
    )
    baseline_options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    sequences_df.write.options(**baseline_options).parquet((output / "usual").path)
    assert save(sequences_df, output, "saved").collect() == sequences_df.collect()
    assert get_data_size_bytes(output / "saved") < 0.9 * get_data_size_bytes(
        output / "usual"
    )


def assert_sequences_match_features(run):
    features_df = run.read("featured")
    expected_df = sequences.build_sequences(
        features_df, ARCHIVE_SERIES, sequences.get_step_columns(features_df)
    )
    actual = sorted(run.read("sequences").collect())
    assert actual and actual == sorted(expected_df.collect())


def test_skewed_key_does_not_reshuffle_other_series(spark, output):
    df = readings(spark, 12_000, "if(id % 5 = 0, NULL, id % 73)")
    fit = fit_features(df, ARCHIVE_SERIES, KEY_FEATURES).materialized()
    with configured(spark, {TASK_ROWS_SETTING: "2000"}):
        features_df = build_features(df, ARCHIVE_SERIES, fit=fit)
        assert (
            12_000
            < count_shuffled_rows(spark, lambda: save(features_df, output, "saved"))
            < 16_000
        )
    assert_same_rows(
        Snapshot(output, "saved").read(), build_features(df, ARCHIVE_SERIES)
    )


def test_saved_features_are_smaller_than_default_parquet(spark, output):
    saved_df = save(
        build_features(readings(spark, 20_000), ARCHIVE_SERIES), output, "saved"
    )
    saved_df.write.parquet((output / "usual").path)
    assert get_data_size_bytes(output / "saved") < 0.9 * get_data_size_bytes(
        output / "usual"
    )


def test_fitting_limits_shuffles_each_row_once(spark):
    df = readings(spark, 1000, "id % 4")
    assert (
        1000
        <= count_shuffled_rows(spark, lambda: Limits.fit(df, ARCHIVE_SERIES))
        < 1100
    )


def test_fitting_features_shuffles_no_measurement_except_prcp(spark):
    fit = fit_features(readings(spark, 100, "id % 4"), ARCHIVE_SERIES, KEY_FEATURES)
    assert set.union(*get_shuffled_columns(fit.table)) & set(KEY_FEATURES) == {"prcp"}


def test_prepare_files_avoids_rejoining_cells_and_shuffling_feature_names(
    spark, output, written
):
    # Synthetic CSV upload.
    csv_text = "date,t,prcp\n" + "".join(
        f"{1950 + n}-01-01,{n % 9 or ''},{n}\n" for n in range(45)
    )
    files_df = spark.createDataFrame([(1, csv_text)], "file_id long, csv_text string")
    with configured(spark, NO_BROADCAST_CONFIG):
        rows = prepare_files(files_df, output).collect()
    assert [(len(row.sequence[0]), len(row.feature_names)) for row in rows] == [
        (20, 20)
    ] * 4
    assert "feature_names" not in set.union(*get_shuffled_columns(written["sequences"]))
    assert "Join" not in get_physical_plan(written["loaded_values"])
    assert not Folder(spark, get_checkpoint_dir(spark)).contains("cells-*")
