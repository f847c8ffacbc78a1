"""Test CSV I/O, snapshots, and table recovery from interrupted writes."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from seriesprep.operators.skew import get_latest_rows
from seriesprep.session import CHECKPOINT_SETTING
from seriesprep.sources.changing_tables import AppendTable, SnapshotVersions
from seriesprep.sources.csv_files import read_csv
from seriesprep.sources.folders import Folder, CreatedPathTracker
from seriesprep.sources.keyed_tables import RETAINED_VERSIONS, KeyedTable
from seriesprep.sources.snapshots import save
from tests.support import configured, get_file_mtimes, collect_sorted_rows


def inject_failure(df):
    return df.withColumn(
        "value", when(col("value") < 0, 0).otherwise(raise_error("stop"))
    )


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value int")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").cast("int").alias("value"))


def make_keyed_table(output, combine=add_up):
    return KeyedTable(output / "table", ["key"], floor(col("key") / 10), combine)


@pytest.fixture
def table(spark, output):
    keyed_table = make_keyed_table(output)
    keyed_table.create(make_key_value_df(spark, (1, 1), (2, 1), (11, 1)))
    return keyed_table


def test_csv_snapshot_round_trip_preserves_values(spark, output):
    # Synthetic edge-case strings.
    strings = [
        None,
        "",
        " a ",
        'q"q',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\\",
        "#x",
        "\ufeff雨",
    ]
    strings += ["NA", "null", "\n", "\r", "\t", "x" * 20_000]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123456)
    rows = [
        (i, text, timestamp, 0.1 + i * 1e-17, i % 2 == 0)
        for i, text in enumerate(strings)
    ]
    df = spark.createDataFrame(
        rows, "i long, s string, t timestamp_ntz, x double, b boolean"
    )
    assert (
        collect_sorted_rows(
            save(df.coalesce(1), output, "texts", "csv", free_text=True)
        )
        == rows
    )


def test_read_csv_infers_types_and_converts_missing_values_to_null(spark, tmp_path):
    content = b"date,U,wind.max\r\n2021-01-01,5,NaN\r\n2021-01-02,NA,1.5\r\n"
    (tmp_path / "a.csv").write_bytes(content)
    df = read_csv(
        spark, str(tmp_path / "a.csv"), text_columns=("DATE",), free_text=True
    )
    assert df.dtypes == [("date", "string"), ("U", "int"), ("wind_max", "double")]
    assert collect_sorted_rows(df) == [
        ("2021-01-01", 5, None),
        ("2021-01-02", None, 1.5),
    ]


def test_read_csv_splits_file_unless_it_has_multiline_values(spark, tmp_path):
    for remark, is_split in (('"a ""b"""', True), ('"a\nb"', False)):
        path = tmp_path / f"{is_split}.csv"
        path.write_text("remark,n\n" + "calm,1\n" * 500 + f"{remark},2\n")
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
            df = read_csv(spark, str(path), free_text=None)
            partition_ids = df.select(spark_partition_id()).collect()
        assert len(partition_ids) == 501 and (len(set(partition_ids)) > 1) == is_split


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("u,t\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path / "a.csv"), StructType.fromDDL("t int, u int")
        ).collect()


def test_save_does_not_overwrite_non_snapshot_folder(spark, output):
    (output / "rows").write_text("notes.txt", "mine")
    with pytest.raises(FileExistsError):
        save(make_key_value_df(spark, (1, 1)), output, "rows")
    assert Path(output.path, "rows", "notes.txt").read_text() == "mine"


def test_rerun_overwrites_only_its_own_snapshot(spark, output):
    output.write_text("notes.txt", "mine")
    save(make_key_value_df(spark, (1, 1)), output, "rows")
    assert collect_sorted_rows(
        save(make_key_value_df(spark, (2, 2)), output, "rows")
    ) == [(2, 2)]
    assert Path(output.path, "notes.txt").read_text() == "mine"


def test_outputs_default_to_unique_folders_under_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            first, second = (Folder.for_output(spark, None, "job") for _ in range(2))
    assert Path(first.path).parent == tmp_path
    assert first != second


def test_merge_writes_only_affected_partitions(spark, output, table):
    before = get_file_mtimes(output.path)
    table.merge(make_key_value_df(spark, (2, 4), (21, 1)))
    after = get_file_mtimes(output.path)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 5), (11, 1), (21, 1)]
    assert before.items() <= after.items()
    new_files = after.keys() - before.keys()
    written_partitions = {
        path.parent.name for path in new_files if path.suffix == ".parquet"
    }
    assert written_partitions == {"part=0", "part=2"}


def test_single_row_merge_writes_one_row(spark, output):
    table = make_keyed_table(output)
    table.create(make_key_value_df(spark, *((key, 1) for key in range(10))))
    before = get_file_mtimes(output.path)
    table.merge(make_key_value_df(spark, (2, 4)))
    new_files = get_file_mtimes(output.path).keys() - before.keys()
    assert (
        sum(pq.read_metadata(f).num_rows for f in new_files if f.suffix == ".parquet")
        == 1
    )
    assert collect_sorted_rows(table.read()) == [
        (key, 5 if key == 2 else 1) for key in range(10)
    ]


def test_retention_limits_layers_and_versions_but_keeps_previous_run_files(
    spark, output, table
):
    previous_run_mtimes = get_file_mtimes(output.path)
    reopened_table = make_keyed_table(output)
    for batch_id in range(16):
        reopened_table.merge(make_key_value_df(spark, (batch_id % 2 + 1, 1)), batch_id)
    assert collect_sorted_rows(reopened_table.read()) == [(1, 9), (2, 9), (11, 1)]
    assert len(list(Path(output.path).glob("table/version-*"))) == RETAINED_VERSIONS + 1
    assert len(list(Path(output.path).glob("table/layer-*"))) <= RETAINED_VERSIONS + 3
    assert previous_run_mtimes.items() <= get_file_mtimes(output.path).items()
    assert (output / "table/version-0000000001.json").path in reopened_table.leftovers()


def test_failed_merge_leaves_table_unchanged_and_retry_succeeds(spark, output, table):
    changes = make_key_value_df(spark, (2, 4))
    with pytest.raises(PySparkException, match="stop"):
        make_keyed_table(output, lambda rows: inject_failure(add_up(rows))).merge(
            changes
        )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 1), (11, 1)]
    table.merge(changes)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 5), (11, 1)]


def test_noop_upsert_does_not_create_new_version(spark, output, table):
    max_value_table = make_keyed_table(
        output, lambda rows: get_latest_rows(rows, ["key"], ["value"])
    )
    for _ in range(2):
        max_value_table.upsert(
            make_key_value_df(spark, (1, 0), (2, 5), (2, 3), (11, 1))
        )
        assert (
            max_value_table.version,
            collect_sorted_rows(max_value_table.read()),
        ) == (2, [(1, 1), (2, 5), (11, 1)])


def test_merge_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.merge(make_key_value_df(spark, (30, 10**batch_id)), batch_id)
    assert collect_sorted_rows(table.read().where("key = 30")) == [(30, 11)]


def test_superseded_snapshots_from_current_run_are_deleted(spark, output):
    SnapshotVersions(output, "state", keep=2).write_once(
        make_key_value_df(spark, (0, 0)), 0
    )
    reopened_state = SnapshotVersions(output, "state", keep=2)
    for version in range(5):
        reopened_state.write_once(make_key_value_df(spark, (version, 0)), version)
    assert list(map(int, reopened_state.folder.file_names("[0-9]*"))) == [0, 3, 4]
    assert collect_sorted_rows(SnapshotVersions(output, "state").current().read()) == [
        (4, 0)
    ]


def test_path_tracker_does_not_delete_preexisting_folder(output):
    (output / "theirs").write_text("notes.txt", "mine")
    tracker = CreatedPathTracker()
    tracker.discard(tracker.reserve(output / "theirs"))
    assert Path(output.path, "theirs", "notes.txt").exists()


def test_append_new_deduplicates_keys_and_replayed_batches(spark, output):
    def make_timestamped_df(*keys):
        rows = [(key, datetime(2024, 1, key)) for key in keys]
        return spark.createDataFrame(rows, "key int, at timestamp_ntz")

    table = AppendTable(output, "table")
    table.append_new(make_timestamped_df(1, 2, 2), ["key"], "at", batch_id=0)
    table.append_new(make_timestamped_df(5), ["key"], "at", batch_id=1)
    for _ in range(2):
        appended_df = table.append_new(
            make_timestamped_df(2, 3, 5), ["key"], "at", batch_id=2
        )
        assert collect_sorted_rows(appended_df, "key") == [(3,)]
    assert collect_sorted_rows(table.read(), "key") == [(1,), (2,), (3,), (5,)]
