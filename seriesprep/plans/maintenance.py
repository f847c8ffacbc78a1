"""Incremental table maintenance for new downloads, corrections and readings.

Each job creates its table on the first run and updates it on later runs. Jobs are idempotent for
the same input and output folder. An update writes little more than the changed rows, and tables
are compacted one ``period`` at a time; see ``sources.keyed_tables``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, lit, struct, xxhash64

from seriesprep.functions.missing import is_complete
from seriesprep.functions.times import period_start, time_literal
from seriesprep.operators import merge, revisions, rolling
from seriesprep.operators.climate import monthly_statistics
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.merge import STATION_DAY_KEYS
from seriesprep.operators.profile import split_by_completeness
from seriesprep.operators.skew import get_latest_rows, get_top_n_rows
from seriesprep.series import Series
from seriesprep.session import materialize
from seriesprep.sources.changing_tables import AppendTable
from seriesprep.sources.folders import Folder
from seriesprep.sources.keyed_tables import KeyedTable
from seriesprep.sources.snapshots import Snapshot
from seriesprep.sources.tables import read_archive, read_messages, read_table
from seriesprep.weather import (
    ARCHIVE_SERIES,
    KEY_FEATURES,
    LIVE_SERIES,
    RAIN,
    STATION,
    SUMMARY_MEASUREMENTS,
)

_STATION_MONTH_KEYS = (STATION, "month")


def upsert_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = date(2023, 12, 1),
    period: str = "year",
) -> DataFrame:
    """Maintain one current summary per station and day in ``current_summaries``.

    Rows received before ``first_load_before`` form the initial load, and the rest are upserted.
    Loads are idempotent and may arrive in any order. Rows without a station or a valid day go to
    ``quarantine``.
    """
    output = Folder.for_output(spark, output_dir, "upsert_daily_summaries")
    summaries = merge.with_parsed_day(
        read_table(spark, data_dir, "daily_summaries"), "time_text"
    )
    valid_rows, invalid_rows = split_by_completeness(summaries, STATION_DAY_KEYS)
    AppendTable(output, "quarantine").append_new(
        invalid_rows, ["summary_id"], "received_at"
    )

    rows = valid_rows.select(
        *STATION_DAY_KEYS, "summary_id", *SUMMARY_MEASUREMENTS, "received_at"
    )
    in_first_load = col("received_at") < time_literal(str(first_load_before))
    partition_expr = period_start(col("obs_day"), period)
    table = KeyedTable(
        output / "current_summaries",
        STATION_DAY_KEYS,
        partition_expr,
        merge.current_summaries,
    )
    table.create(merge.current_summaries(rows.where(in_first_load)))
    table.upsert(rows.where(~in_first_load))
    return table.read()


def apply_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Apply corrections, backfills and withdrawals to ``archive`` and return its active rows.

    Revisions without a station or a time go to ``quarantine``, and ``change_counts`` records how
    many rows this run inserted, updated and deleted.
    """
    output = Folder.for_output(spark, output_dir, "apply_revisions")
    partition_expr = period_start(col("obs_time"), period)
    table = KeyedTable(
        output / "archive",
        revisions.OBSERVATION_KEYS,
        partition_expr,
        revisions.latest_versions,
    )
    table.create(revisions.init_revisable_archive(read_archive(spark, data_dir)))

    raw_revisions = read_table(spark, data_dir, "obs_revisions")
    invalid_rows = raw_revisions.where(~is_complete(revisions.OBSERVATION_KEYS))
    AppendTable(output, "quarantine").append_new(
        invalid_rows, ["revision_id"], "revised_at"
    )

    affected_rows = table.read(touched_by=raw_revisions)
    pending = materialize(
        revisions.get_pending_revisions(
            revisions.get_latest_revisions(raw_revisions), affected_rows
        )
    )
    Snapshot(output, "change_counts").write(
        revisions.count_changes(affected_rows, pending), "csv"
    )
    table.merge(pending)
    archive = revisions.get_active_rows(table.read())
    leading_columns = [*revisions.OBSERVATION_KEYS, "obs_id", "revision_id"]
    return archive.select(*leading_columns, *archive.drop(*leading_columns).columns)


def refresh_monthly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly rain statistics in ``monthly_stats`` after revisions.

    Only station-months affected by revisions are recomputed; they are marked ``refreshed``, or
    deleted if no rows remain. Each stores a digest of its applied revisions and is skipped until
    that digest changes.
    """
    output = Folder.for_output(spark, output_dir, "refresh_monthly_stats")
    archive = read_archive(spark, data_dir, [RAIN])
    month = F.month("obs_time")

    def compute_stats(rows: DataFrame) -> DataFrame:
        return monthly_statistics(rows, ARCHIVE_SERIES).drop("n_values")

    def get_latest_stats(rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, _STATION_MONTH_KEYS, ["refresh_no"])

    table = KeyedTable(
        output / "monthly_stats", _STATION_MONTH_KEYS, col("month"), get_latest_stats
    )
    initial_metadata = {
        "revisions_digest": lit(None).cast("long"),
        "refresh_no": lit(0),
    }
    table.create(compute_stats(archive).withColumns(initial_metadata))

    raw_revisions = read_table(spark, data_dir, "obs_revisions")
    latest_revisions = materialize(revisions.get_latest_revisions(raw_revisions))
    digest = bit_xor(xxhash64("revision_id")).alias("revisions_digest")
    month_digests = latest_revisions.groupBy(STATION, month.alias("month")).agg(digest)
    stale_months = materialize(
        month_digests.join(table.read(), month_digests.columns, "anti")
    )
    if not stale_months.isEmpty():
        month_lookup = Lookup.of(
            stale_months.select(*_STATION_MONTH_KEYS), _STATION_MONTH_KEYS
        )
        rows, changes = (
            month_lookup.attach(df, "semi", month=month)
            for df in (archive, latest_revisions)
        )
        revised = revisions.get_active_rows(
            revisions.revise(revisions.init_revisable_archive(rows), changes)
        )
        refreshed_stats = stale_months.join(
            compute_stats(revised), list(_STATION_MONTH_KEYS), "left"
        )
        table.merge(refreshed_stats.withColumn("refresh_no", lit(table.version)))
    current_stats = table.read().dropna(subset="n_rows")
    return current_stats.withColumn("refreshed", col("refresh_no") > 0).drop(
        *initial_metadata
    )


def append_rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rolling features for live messages, continuing each station's archived series.

    The first run stores each station's last 27 archived rows as ``archive_tails``, and later runs
    never read the archive. Only messages missing from ``live_features`` are computed and appended.
    """
    output = Folder.for_output(spark, output_dir, "append_rolling_features")
    archive_tails = Snapshot(output, "archive_tails")
    table = AppendTable(output, "live_features")
    if not archive_tails.is_finished:
        warm_up_rows = _get_warm_up_rows(
            read_archive(spark, data_dir, KEY_FEATURES), ARCHIVE_SERIES
        )
        # Omit the timestamp so that archived rows get a null and sort before every message.
        archive_tails.write(
            warm_up_rows.select(
                STATION, (-col("_age")).alias("message_id"), *KEY_FEATURES
            )
        )

    messages = read_messages(spark, data_dir)
    rows = messages.unionByName(archive_tails.read(), allowMissingColumns=True)
    if table.exists:
        rows = _get_rows_for_recompute(
            messages.join(table.read(), "message_id", "anti"), rows
        )
    rows = materialize(rows)
    if not (table.exists and rows.isEmpty()):
        features = rolling.add_rolling(rows, LIVE_SERIES, KEY_FEATURES).dropna(
            subset="obs_time"
        )
        table.append_new(features.drop(*KEY_FEATURES), ["message_id"], "obs_time")
    return table.read()


def _get_rows_for_recompute(new_messages: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each station's rows from its first new message onward, plus window warm-up rows."""
    sort_key = struct(*LIVE_SERIES.order)
    first_new_keys = materialize(
        new_messages.groupBy(STATION).agg(F.min(sort_key).alias("_first"))
    )
    rows = Lookup.of(first_new_keys, [STATION]).attach(rows, "inner")
    warm_up_rows = _get_warm_up_rows(
        rows.where(sort_key < col("_first")), LIVE_SERIES
    ).drop("_age")
    return (
        rows.where(sort_key >= col("_first")).unionByName(warm_up_rows).drop("_first")
    )


def _get_warm_up_rows(rows: DataFrame, series: Series) -> DataFrame:
    newest_first = [desc(name) for name in series.order]
    return get_top_n_rows(
        rows, series.keys, newest_first, rolling.warm_up_rows(), "_age"
    )
