"""Test the side outputs that jobs write and their behavior on reruns."""

from collections import Counter
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id

from seriesprep.operators.merge import merge_on, with_parsed_time
from seriesprep.plans import deliveries, extracts, maintenance, profiling
from seriesprep.plans.catalog import JOBS
from seriesprep.sources.changing_tables import AppendTable
from seriesprep.sources.snapshots import Snapshot
from seriesprep.sources.tables import read_archive, read_table
from seriesprep.sources.uploads import parse_lines
from seriesprep.weather import CORE_MEASUREMENTS
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables, write_table
from tests.support import (
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    read_pandas_table,
)

DAY = datetime(2023, 1, 1)


def test_merge_requires_equal_timestamps_and_fans_out_duplicates(spark):
    def make_source(*time_strings):
        df = spark.createDataFrame(
            [(text, 1) for text in time_strings], "text string, x int"
        )
        return with_parsed_time(df, "text")

    left = make_source("2021-01-01", "2021-01-02", "2021-01-02", "bad")
    merged = merge_on(
        left, make_source("2021-01-01 08:00:00", "2021-01-02", "bad"), ["obs_time"]
    )
    assert merged.columns == ["obs_time", "x_x", "x_y"]
    assert collect_sorted_rows(merged, "obs_time") == [(datetime(2021, 1, 2),)] * 2


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_huge):
    def make_source(n_duplicates):
        return spark.range(0, n_duplicates + 3, 1, 1).selectExpr(
            f"greatest(id - {n_duplicates}, 0) key"
        )

    merged = merge_on(make_source(59), make_source(39), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    row_counts = Counter(map(tuple, merged.collect()))
    hot_key_counts = [n_rows for (key, _), n_rows in row_counts.items() if key == 0]
    assert row_counts.total() == 60 * 40 + 2
    assert len(hot_key_counts) > 4 and max(hot_key_counts) < 60 * 40 / 3


def test_load_stage_reports_rejected_files_and_dropped_columns(spark, odd_dir, output):
    loaded = deliveries.load_stage(spark, odd_dir, output.path)

    def read_report(name):
        return Snapshot(output / "reports", name).read()

    rejected = read_report("rejected_files").where("file_id < 12")
    missing_counts = read_report("column_gaps").where(
        "file_id = 11 AND column_name IN ('t', 'u')"
    )
    assert collect_sorted_rows(rejected) == [(8, "too_many_fields"), (9, "bad_date")]
    assert collect_sorted_rows(
        missing_counts, "column_name", "n_missing", "dropped"
    ) == [("t", 2, False), ("u", 3, True)]
    assert collect_sorted_rows(
        read_report("loaded_shape").select("n_rows").distinct()
    ) == [(loaded.count(),)]
    assert (
        read_report("loaded_values").where("column_name = 't'").first().min_value == -20
    )


def test_every_line_is_either_valid_or_quarantined(spark, odd_dir, output):
    quarantined = deliveries.csv_line_quarantine(spark, odd_dir, output.path)
    combined = quarantined.unionByName(
        Snapshot(output, "good_lines").read(), allowMissingColumns=True
    )
    lines = parse_lines(read_table(spark, odd_dir, "csv_uploads"))
    assert collect_sorted_rows(combined, "file_id", "row_no") == collect_sorted_rows(
        lines, "file_id", "row_no"
    )


def test_pruning_preserves_rows_and_column_order(spark, odd_dir, output):
    profiling.prune_sparse_columns(spark, odd_dir, output.path)
    assert_same_rows(
        Snapshot(output, "pruned").read(), read_archive(spark, odd_dir).drop("snow")
    )


def test_union_of_complete_and_incomplete_rows_equals_archive(spark, odd_dir, output):
    profiling.missing_mask_split(spark, odd_dir, output.path)
    complete, incomplete = (
        Snapshot(output, name).read() for name in ("complete", "incomplete")
    )
    missing_mask = read_pandas_table(odd_dir)[list(CORE_MEASUREMENTS)].isna()
    assert_same_rows(complete.union(incomplete), read_archive(spark, odd_dir))
    assert incomplete.count() == missing_mask.any(axis=1).sum()
    assert collect_sorted_rows(Snapshot(output, "missing_total").read()) == [
        (missing_mask.sum().sum(),)
    ]


def test_site_extracts_match_summary_after_rerun(spark, odd_dir, output):
    for _ in range(2):
        summary = extracts.fetch_site_history(spark, odd_dir, output.path).where(
            "n_rows > 0"
        )
    counts = Snapshot(output, "extract").read().groupBy("request_id").count()
    prcp_stats = Snapshot(output, "description").read().where("column_name = 'prcp'")
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        summary, "request_id", "n_rows"
    )
    assert collect_sorted_rows(
        prcp_stats, "request_id", "max_value"
    ) == collect_sorted_rows(summary, "request_id", "prcp_max")


def test_range_scan_prunes_year_partitions(spark, odd_dir, output):
    extract = extracts.archive_range_scan(spark, odd_dir, output.path)
    archive = Snapshot(output, "archive").read()
    plan = get_physical_plan(
        extracts.read_period(archive, date(2022, 7, 1), date(2023, 9, 30)), "formatted"
    )
    assert_same_rows(Snapshot(output, "extract").read(), extract)
    assert archive.count() == len(read_pandas_table(odd_dir))
    assert ">= 2022" in plan.partition("PartitionFilters")[2].partition("\n")[0]
    assert "LessThan(obs_time" in plan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "job",
    [
        "upsert_daily_summaries",
        "apply_revisions",
        "refresh_monthly_stats",
        "append_rolling_features",
    ],
)
def test_rerun_is_idempotent_and_does_not_rewrite_data_files(
    spark, odd_dir, output, job
):
    first_result = JOBS[job].run(spark, odd_dir, output.path).toArrow()
    mtimes_before = get_file_mtimes(output.path)
    parquet_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if path.suffix == ".parquet"
    }
    assert_same_rows(JOBS[job].run(spark, odd_dir, output.path), first_result)
    assert parquet_mtimes.items() <= get_file_mtimes(output.path).items()
    new_paths = get_file_mtimes(output.path).keys() - mtimes_before.keys()
    assert all({"quarantine", "change_counts"} & set(path.parts) for path in new_paths)


def test_incremental_run_computes_features_without_archive(
    spark, odd_dir, tmp_path, output
):
    messages = make_edge_case_tables()["live_readings"]
    initial_messages = [
        row for row in messages if row["received_at"] < datetime(2024, 11, 12)
    ]
    write_table(
        tmp_path / "first", "observations", make_edge_case_tables()["observations"]
    )
    write_table(tmp_path / "first", "live_readings", initial_messages)
    write_table(tmp_path / "second", "live_readings", messages)
    for dir_name in ("first", "second"):
        incremental = maintenance.append_rolling_features(
            spark, str(tmp_path / dir_name), output.path
        )
    rebuilt = maintenance.append_rolling_features(spark, odd_dir)
    is_new = ~col("message_id").isin([row["message_id"] for row in initial_messages])
    assert incremental.count() == rebuilt.count()
    assert_same_rows(incremental.where(is_new), rebuilt.where(is_new))


def test_apply_revisions_counts_changes_and_quarantines_null_keys(
    spark, tmp_path, output
):
    archive = [
        {"obs_id": i, "station_id": s, "obs_time": DAY}
        for i, s in enumerate((1, 1, 2, 3))
    ]
    withdrawn_by_station = {1: None, 2: True, 4: False, 5: True, None: True}
    revisions = [
        dict(
            revision_id=i,
            station_id=station,
            obs_time=DAY,
            revised_at=DAY,
            withdrawn=flag,
        )
        for i, (station, flag) in enumerate(withdrawn_by_station.items())
    ]
    write_table(tmp_path, "observations", archive)
    write_table(tmp_path, "obs_revisions", revisions)
    for expected_counts in [(1, 1, 2), (0, 0, 0)]:
        revised = maintenance.apply_revisions(spark, str(tmp_path), output.path)
        assert collect_sorted_rows(revised, "station_id", "obs_id") == [
            (1, None),
            (3, 3),
            (4, None),
        ]
        assert collect_sorted_rows(Snapshot(output, "change_counts").read()) == [
            expected_counts
        ]
        assert collect_sorted_rows(
            AppendTable(output, "quarantine").read(), "revision_id"
        ) == [(4,)]


@pytest.mark.parametrize("arrivals", list(permutations([1, 2])))
def test_withdrawal_supersedes_older_correction_in_any_order(
    spark, tmp_path, output, arrivals
):
    for revision_id in arrivals:
        data_dir = tmp_path / str(revision_id)
        key = {"station_id": 1, "obs_time": DAY}
        revision = {
            "revision_id": revision_id,
            "revised_at": datetime(2024, 1, revision_id),
        }
        write_table(data_dir, "observations", [key | {"obs_id": 1}])
        write_table(
            data_dir,
            "obs_revisions",
            [key | revision | {"withdrawn": revision_id == 2}],
        )
        revised = maintenance.apply_revisions(spark, str(data_dir), output.path)
    assert revised.isEmpty()


def test_summaries_without_a_station_or_day_are_quarantined(spark, odd_dir, output):
    maintenance.upsert_daily_summaries(spark, odd_dir, output.path)
    quarantined = AppendTable(output, "quarantine").read()
    counts_by_reason = quarantined.groupBy(
        isnull("station_id").alias("lacks_station")
    ).count()
    assert collect_sorted_rows(counts_by_reason) == [(False, 8), (True, 6)]
