"""Registry of streaming jobs and their input streams.

A landing folder has one subfolder per table for incoming Parquet files, plus a ``csv_uploads``
subfolder for uploaded CSV files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seriesprep.sources.folders import Folder
from seriesprep.sources.tables import read_archive, stream_table
from seriesprep.sources.uploads import read_delivery_folder
from seriesprep.streaming import ingest, merge, ordered, totals
from seriesprep.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's type, its source reader, and whether it requires the archive."""

    job_type: Callable[..., StreamJob]
    read: Callable[[Folder], DataFrame]
    uses_archive: bool = False

    def build(
        self, output: Folder, landing: Folder, data_dir: str | None = None
    ) -> tuple[StreamJob, DataFrame]:
        """Create the job that writes to ``output`` and return it with its input stream."""
        if self.uses_archive and data_dir is None:
            raise ValueError(
                "this stream needs the folder of tables that holds the archive"
            )
        archive_args = (
            [read_archive(output.spark, data_dir)] if self.uses_archive else []
        )
        return self.job_type(output, *archive_args), self.read(landing)


def _stream_readings(landing: Folder) -> DataFrame:
    return stream_table(landing, "live_readings")


def _stream_reports(landing: Folder) -> DataFrame:
    return stream_table(landing, "station_reports")


def _stream_merge_sources(landing: Folder) -> DataFrame:
    return merge.union_sources(
        _stream_reports(landing), stream_table(landing, "daily_summaries")
    )


def _stream_uploads(landing: Folder) -> DataFrame:
    return read_delivery_folder(
        landing.spark, (landing / "csv_uploads").path, streaming=True
    )


STREAMS = {
    "ingest_readings": StreamSpec(ingest.ReadingIngest, _stream_readings),
    "csv_uploads": StreamSpec(ingest.UploadInbox, _stream_uploads),
    "extreme_alerts": StreamSpec(
        ingest.ExtremeAlerts, _stream_readings, uses_archive=True
    ),
    "merge_sources": StreamSpec(merge.SourceMerge, _stream_merge_sources),
    "daily_rollup": StreamSpec(totals.DailyRollup, _stream_reports),
    "missing_monitor": StreamSpec(totals.MissingMonitor, _stream_readings),
    "monthly_rain_stats": StreamSpec(
        totals.MonthlyRain, _stream_readings, uses_archive=True
    ),
    "rain_streaks": StreamSpec(ordered.RainStreaks, _stream_readings),
    "outlier_repair": StreamSpec(
        ordered.OutlierRepair, _stream_readings, uses_archive=True
    ),
    "sequences": StreamSpec(ordered.LiveSequences, _stream_readings, uses_archive=True),
}
