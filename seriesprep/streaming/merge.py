"""Stream-stream join of station reports and daily summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from seriesprep.functions.statistics import is_above
from seriesprep.functions.times import is_late, time_literal
from seriesprep.operators.merge import merge_on, with_parsed_time
from seriesprep.session import materialize
from seriesprep.sources.changing_tables import AppendTable, SnapshotVersions
from seriesprep.sources.folders import Folder
from seriesprep.streaming.job import RETAINED_STATE_VERSIONS, StreamJob
from seriesprep.weather import DAILY_MEASUREMENTS, REPORT_MEASUREMENTS, STATION

MAX_DELAY = timedelta(days=7)

_REPORTS = "station_reports"
_SUMMARIES = "daily_summaries"
_ADDRESS = (STATION, "obs_time")
_VALUE_COLUMNS_BY_SOURCE = {
    _REPORTS: REPORT_MEASUREMENTS,
    _SUMMARIES: ("summary_id", *DAILY_MEASUREMENTS),
}


def union_sources(reports_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Union both streams into the input for ``SourceMerge``, tagging each row with its ``source``."""

    def tag_source(df: DataFrame, source: str, time_col: str) -> DataFrame:
        columns = (*_ADDRESS, "received_at", *_VALUE_COLUMNS_BY_SOURCE[source])
        return with_parsed_time(df, time_col).select(
            lit(source).alias("source"), *columns
        )

    return tag_source(reports_df, _REPORTS, "date_text").unionByName(
        tag_source(summaries_df, _SUMMARIES, "time_text"), allowMissingColumns=True
    )


class SourceMerge(StreamJob):
    """Joins reports to summaries on station and time, appending each match to ``merged`` once.

    Each source must arrive in ``received_at`` order. A row is buffered in the ``waiting`` state
    table until the other source's ``received_at`` is more than ``MAX_DELAY`` past its event time.
    Spark's built-in stream-stream join would need an event-time watermark, which a single
    future-dated row would advance too far. Rejected rows are counted in ``set_aside``. They include,
    as ``behind_horizon``, rows that are within the allowed delay but arrive so far out of
    ``received_at`` order that their matches have already been evicted from state.
    """

    def __init__(self, output: Folder):
        super().__init__(output)
        self.merged = AppendTable(output, "merged")
        self.set_aside = AppendTable(output, "set_aside")
        self._waiting = SnapshotVersions(
            output, "waiting", keep=RETAINED_STATE_VERSIONS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_state = self._waiting.latest(before=batch_id)
        prev_watermarks = prev_state.notes if prev_state else {}
        checked_df = materialize(
            batch_df.withColumn("reason", _rejection_reason(prev_watermarks))
        )
        rejected_counts_df = (
            checked_df.dropna(subset="reason").groupBy("source", "reason").count()
        )
        self.set_aside.append(
            rejected_counts_df.withColumnRenamed("count", "n_rows"), batch_id
        )

        new_df = checked_df.where(isnull("reason")).drop("reason")
        buffered_df = prev_state.read() if prev_state else new_df.limit(0)
        combined_df = buffered_df.unionByName(new_df)
        self.merged.append(
            _join_reports_and_summaries(new_df, combined_df).unionByName(
                _join_reports_and_summaries(buffered_df, new_df)
            ),
            batch_id,
        )

        watermarks = _compute_watermarks(checked_df, prev_watermarks)
        is_report = col("source") == _REPORTS
        other_watermark = when(is_report, time_literal(watermarks[_SUMMARIES]))
        other_watermark = other_watermark.otherwise(time_literal(watermarks[_REPORTS]))
        retained_df = combined_df.where(~is_above(other_watermark, col("obs_time")))
        self._waiting.write_once(retained_df, batch_id, watermarks)

    def result(self) -> DataFrame:
        return self.merged.read()


def _rejection_reason(watermarks: dict[str, str | None]) -> Column:
    report_watermark, summary_watermark = (
        time_literal(watermarks.get(source)) for source in _VALUE_COLUMNS_BY_SOURCE
    )
    source_watermark = when(col("source") == _REPORTS, report_watermark).otherwise(
        summary_watermark
    )
    return (
        when(isnull("obs_time"), "invalid_time")
        .when(isnull(STATION), "no_station")
        .when(is_late(col("obs_time"), col("received_at"), MAX_DELAY), "late")
        .when(col("obs_time") < source_watermark, "behind_horizon")
    )


def _join_reports_and_summaries(
    report_side_df: DataFrame, summary_side_df: DataFrame
) -> DataFrame:
    reports_df, summaries_df = (
        df.where(col("source") == source).select(
            *_ADDRESS, *_VALUE_COLUMNS_BY_SOURCE[source]
        )
        for source, df in ((_REPORTS, report_side_df), (_SUMMARIES, summary_side_df))
    )
    joined_df = merge_on(reports_df, summaries_df, _ADDRESS)
    return joined_df.select(
        *_ADDRESS, "summary_id", *REPORT_MEASUREMENTS, *DAILY_MEASUREMENTS
    )


def _compute_watermarks(
    batch_df: DataFrame, prev_watermarks: dict[str, str | None]
) -> dict[str, str | None]:
    """Return each source's watermark: the event time before which no more valid rows can arrive."""

    def watermark_expr(source: str) -> Column:
        max_received_at = F.max(when(col("source") == source, col("received_at")))
        watermark = greatest(
            time_literal(prev_watermarks.get(source)), max_received_at - lit(MAX_DELAY)
        )
        return watermark.cast("string").alias(source)

    return batch_df.agg(*map(watermark_expr, _VALUE_COLUMNS_BY_SOURCE)).first().asDict()
