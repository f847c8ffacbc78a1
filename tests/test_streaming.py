"""Test that streaming jobs match batch operators across micro-batches, replays and restarts."""

from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from seriesprep.operators import outliers, scaling, sequences, streaks
from seriesprep.operators.cleaning import Limits, list_violations
from seriesprep.operators.climate import monthly_statistics
from seriesprep.operators.merge import with_parsed_day
from seriesprep.plans.merging import join_sources
from seriesprep.sources.changing_tables import SnapshotVersions
from seriesprep.sources.folders import Folder
from seriesprep.sources.tables import read_archive, read_messages, read_table
from seriesprep.streaming.catalog import STREAMS
from seriesprep.weather import ARCHIVE_SERIES, KEY_FEATURES, LIVE_SERIES, PREDICTORS
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables, write_table
from tests.support import as_pandas, collect_sorted_rows, values

N_DELIVERIES = 3


@pytest.fixture
def landing(spark, tmp_path):
    return Folder(spark, str(tmp_path / "landing"))


@pytest.fixture
def replay(output, landing, odd_dir):
    """Stream tables in arrival order, failing the second batch before commit to force a replay."""

    def run(stream_name, *tables):
        for batch_index in range(N_DELIVERIES):
            for table in tables or ["live_readings"]:
                rows = sorted(
                    make_edge_case_tables()[table], key=itemgetter("received_at")
                )
                batch_size = len(rows) // N_DELIVERIES + 1
                batch_rows = rows[
                    batch_index * batch_size : (batch_index + 1) * batch_size
                ]
                late_duplicates = (
                    rows[:5] if batch_index and table == "live_readings" else []
                )
                write_to_landing(
                    landing, table, batch_rows + late_duplicates, batch_index
                )
            if batch_index == 1:
                assert_fails_before_commit(
                    *STREAMS[stream_name].build(output, landing, odd_dir)
                )
            job, stream = STREAMS[stream_name].build(output, landing, odd_dir)
            job.catch_up(stream)
        return job

    return run


@pytest.fixture
def timely(spark, odd_dir):
    readings = read_table(spark, odd_dir, "live_readings").distinct()
    on_time = readings.where("received_at <= obs_time + INTERVAL 72 HOURS")
    return on_time.dropna(subset="station_id").drop("received_at")


def write_to_landing(landing, table, rows, part_number):
    write_table(Path(landing.path, table), table, rows, f"part{part_number}")


def assert_fails_before_commit(job, stream):
    original_process = job.process

    def process_and_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("stop")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="RuntimeError: stop"):
        job.catch_up(stream)


def test_ingests_each_message_exactly_once_with_status(replay):
    job = replay("ingest_readings")
    messages = {
        row["message_id"]: row for row in make_edge_case_tables()["live_readings"]
    }
    status_counts = dict(
        collect_sorted_rows(job.quarantine.read().groupBy("status").count())
    )
    keyed_rows = [
        row for row in messages.values() if row["station_id"] and row["obs_time"]
    ]
    n_future = sum(row["obs_time"] > row["received_at"] for row in keyed_rows)
    assert values(job.result(), "message_id", "message_id") == sorted(messages)
    assert status_counts == {"no_station": 1, "no_time": 1, "future": n_future}
    assert job.result().where("prcp < 0 OR isnan(t)").isEmpty()


def test_alerts_are_raised_once(spark, odd_dir, replay):
    limits = Limits.fit(read_archive(spark, odd_dir, KEY_FEATURES), ARCHIVE_SERIES)
    expected = list_violations(read_messages(spark, odd_dir), LIVE_SERIES, limits)
    assert_same_rows(replay("extreme_alerts").result(), expected)


def test_daily_rollup_includes_late_reports(spark, odd_dir, replay):
    reports = with_parsed_day(
        read_table(spark, odd_dir, "station_reports"), "date_text"
    )
    by_day = reports.dropna(subset=["station_id", "obs_day"]).groupBy(
        "station_id", "obs_day"
    )
    expected = by_day.agg(
        count("*"), avg("t"), F.min("t"), F.max("t"), avg("p"), avg("u"), F.max("ff10")
    )
    actual = replay("daily_rollup", "station_reports").result()
    assert_same_rows(actual, expected.toDF(*actual.columns))


def test_weekly_missing_counts_include_each_message_once(spark, odd_dir, replay):
    messages = as_pandas(read_messages(spark, odd_dir))
    week_starts = messages.obs_time.dt.to_period("W").dt.start_time.dt.date
    by_week = messages.groupby(["station_id", week_starts])
    expected = [(*key, len(rows), rows.u.isna().sum()) for key, rows in by_week]
    actual = replay("missing_monitor").result().where("column_name = 'u'")
    assert (
        collect_sorted_rows(actual, "station_id", "week_start", "n_rows", "n_missing")
        == expected
    )


def test_monthly_rain_stats_match_batch_recomputation(spark, odd_dir, replay):
    messages = read_messages(spark, odd_dir)
    combined = read_archive(spark, odd_dir).unionByName(
        messages, allowMissingColumns=True
    )
    actual = replay("monthly_rain_stats").result()
    assert_same_rows(
        actual.drop("n_live"), monthly_statistics(combined, LIVE_SERIES).drop("n_rows")
    )
    assert (
        actual.agg(F.sum("n_live")).first()[0] == messages.dropna(subset="prcp").count()
    )


def test_streaks_span_batches_with_bounded_state(timely, replay, output):
    job = replay("rain_streaks")
    assert_same_rows(
        job.result(), streaks.with_streaks(timely.drop(*PREDICTORS), LIVE_SERIES)
    )
    assert (
        SnapshotVersions(output, "open").current().read().count() < timely.count() / 10
    )
    reasons = {row.reason for row in job.set_aside.read().collect()}
    assert {"late", "no_station", "no_time"} <= reasons


def test_streaks_for_skewed_station_are_computed_in_blocks(timely, replay, as_if_huge):
    expected = streaks.with_streaks(timely.drop(*PREDICTORS), LIVE_SERIES)
    assert_same_rows(replay("rain_streaks").result(), expected)


def test_outlier_repair_waits_for_subsequent_messages(spark, odd_dir, timely, replay):
    fences = outliers.fit_fences(
        read_archive(spark, odd_dir), ARCHIVE_SERIES, PREDICTORS
    )
    expected = outliers.repair_outliers(
        timely.drop("prcp"), LIVE_SERIES, PREDICTORS, fences
    )
    assert_same_rows(replay("outlier_repair").result(), expected)


def test_sequences_span_batches(spark, odd_dir, timely, replay):
    scalers = scaling.fit_scalers(
        read_archive(spark, odd_dir), ARCHIVE_SERIES, KEY_FEATURES
    )
    scale_exprs = {
        name: scaling.scale_value(name, scaling.coalesce_with_mean(name))
        for name in KEY_FEATURES
    }
    scaled = scalers.attach(timely).withColumns(scale_exprs)
    expected = sequences.build_sequences(scaled.dropna(), LIVE_SERIES, KEY_FEATURES)
    assert_same_rows(replay("sequences").result(), expected.drop("is_daily"))


def test_message_exactly_72_hours_late_is_processed_in_order(output, landing):
    obs_time = datetime(2024, 1, 1)
    delay = timedelta(hours=72)
    for message_id, prcp in ((2, 1.0), (1, 0.0)):
        message = {
            "message_id": message_id,
            "station_id": 1,
            "obs_time": obs_time,
            "prcp": prcp,
        }
        write_to_landing(
            landing,
            "live_readings",
            [message | {"received_at": obs_time + delay}],
            message_id,
        )
        job, stream = STREAMS["rain_streaks"].build(output, landing)
        job.catch_up(stream)
    actual = collect_sorted_rows(
        job.result(), "message_id", "continuous_rain_days", "continuous_dry_days"
    )
    assert actual == [(1, 0, 1), (2, 1, 0)]


def test_messages_behind_watermark_are_quarantined_unless_duplicates(output, landing):
    def make_message(message_id, day):
        time = datetime(2024, 1, day)
        return {
            "message_id": message_id,
            "station_id": 1,
            "obs_time": time,
            "received_at": time,
        }

    batches = [
        [make_message(1, 1)],
        [make_message(2, 20)],
        [make_message(1, 1), make_message(3, 2)],
    ]
    for batch_index, rows in enumerate(batches):
        write_to_landing(landing, "live_readings", rows, batch_index)
        job, stream = STREAMS["rain_streaks"].build(output, landing)
        job.catch_up(stream)
    assert collect_sorted_rows(job.result(), "message_id") == [(1,), (2,)]
    assert collect_sorted_rows(job.set_aside.read(), "message_id", "reason") == [
        (3, "behind_horizon")
    ]


def test_report_arriving_after_join_state_expires_is_counted_as_dropped(
    output, landing
):
    def make_row(day):
        time = datetime(2024, 1, day)
        text_fields = {"date_text": str(time), "time_text": str(time)}
        return text_fields | {"summary_id": day, "station_id": 1, "received_at": time}

    write_to_landing(landing, "daily_summaries", [make_row(1), make_row(20)], 0)
    for day in (20, 1):
        write_to_landing(landing, "station_reports", [make_row(day)], day)
        job, stream = STREAMS["merge_sources"].build(output, landing)
        job.catch_up(stream)
    assert collect_sorted_rows(job.result(), "summary_id") == [(20,)]
    assert collect_sorted_rows(job.set_aside.read()) == [
        ("station_reports", "behind_horizon", 1)
    ]


def test_sources_join_regardless_of_arrival_order(spark, odd_dir, replay, output):
    tables = ("station_reports", "daily_summaries")
    job = replay("merge_sources", *tables)
    joined = join_sources(*(read_table(spark, odd_dir, table) for table in tables))
    on_time = joined.where(
        "greatest(received_at_x, received_at_y) <= obs_time + INTERVAL 168 HOURS"
    )
    invalid_counts = (
        job.set_aside.read()
        .where("reason = 'invalid_time'")
        .groupBy("source")
        .sum("n_rows")
    )
    assert_same_rows(job.result(), on_time.select(*job.result().columns))
    assert collect_sorted_rows(invalid_counts) == [
        ("daily_summaries", 8),
        ("station_reports", 8),
    ]
    assert SnapshotVersions(output, "waiting").current().read().count() < 20


def test_csv_uploads_keep_latest_record_regardless_of_file_order(output, landing):
    # Synthetic uploads; the older file arrives last.
    uploads = {
        "20240102T000000.000000_2_7.csv": "date,T,U\n2023-01-01,1,1\n2023-01-01,2,wet\nnever,3,3\n",
        "20240101T000000.000000_3_.csv": "date,T\n2023-01-01,4\n",
        "20240101T000000.000000_9_7.csv": "\ufeffU,DATE\r\n5,2023-01-01\r\n6,2023-01-02\r\n",
    }
    for filename, content in uploads.items():
        (landing / "csv_uploads").write_text(filename, content)
        assert_fails_before_commit(*STREAMS["csv_uploads"].build(output, landing))
        job, stream = STREAMS["csv_uploads"].build(output, landing)
        job.catch_up(stream)
    latest_rows = collect_sorted_rows(job.result(), "station_id", "file_id", "t", "u")
    quarantined_rows = collect_sorted_rows(job.quarantine.read(), "file_id", "reason")
    assert latest_rows == [(7, 2, 2, None), (7, 9, None, 6)]
    assert quarantined_rows == [(2, "bad_date"), (3, "no_station")]
