"""Streaming ingestion of live readings and CSV uploads, and alerting on extreme values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, when

from seriesprep.functions.missing import count_missing
from seriesprep.functions.times import period_start
from seriesprep.functions.weather import clamp_negative
from seriesprep.operators.cleaning import Limits, list_violations
from seriesprep.operators.climate import fit_climate
from seriesprep.operators.outliers import fit_fences
from seriesprep.operators.skew import get_latest_rows
from seriesprep.session import materialize
from seriesprep.sources.changing_tables import AppendTable
from seriesprep.sources.folders import Folder
from seriesprep.sources.keyed_tables import KeyedTable
from seriesprep.sources.snapshots import load_or_fit_lookup
from seriesprep.sources.uploads import parse_lines
from seriesprep.streaming.job import StreamJob
from seriesprep.weather import (
    ARCHIVE_SERIES,
    CORE_MEASUREMENTS,
    KEY_FEATURES,
    LIVE_SERIES,
    PREDICTORS,
    RAIN,
    STATION,
)


class ReadingIngest(StreamJob):
    """Writes each live message and its status exactly once, to ``accepted`` or ``quarantine``."""

    def __init__(self, output: Folder):
        super().__init__(output)
        self.accepted = AppendTable(output, "accepted")
        self.quarantine = AppendTable(output, "quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        status = (
            when(isnull(STATION), "no_station")
            .when(isnull("obs_time"), "no_time")
            .when(col("obs_time") > col("received_at"), "future")
            .otherwise("accepted")
        )
        validated = batch.withColumn(RAIN, clamp_negative(col(RAIN))).select(
            *LIVE_SERIES.identity,
            "received_at",
            *KEY_FEATURES,
            count_missing(KEY_FEATURES).alias("n_missing"),
            status.alias("status"),
        )
        is_accepted = col("status") == "accepted"
        for table, condition in (
            (self.accepted, is_accepted),
            (self.quarantine, ~is_accepted),
        ):
            table.append_new(
                validated.where(condition), ["message_id"], "received_at", batch_id
            )

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class UploadInbox(StreamJob):
    """Upserts the latest uploaded row per station and observation time into ``readings``.

    Consumes the stream from ``read_delivery_folder``. Invalid lines are written to ``quarantine``.
    """

    _ADDRESS, _VERSION = (STATION, "obs_time"), ("received_at", "file_id", "row_no")

    def __init__(self, output: Folder, period: str = "year"):
        super().__init__(output)
        partition = period_start(col("obs_time"), period)
        self.readings = KeyedTable(
            output / "readings", self._ADDRESS, partition, self._newest
        )
        self.quarantine = AppendTable(output, "quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # An unparseable number becomes null but does not invalidate the line.
        reason = nullif("reason", lit("bad_number"))
        reason = when(isnull(STATION), "no_station").otherwise(reason)
        lines = materialize(parse_lines(batch).withColumn("reason", reason))
        invalid = lines.dropna(subset="reason").select(
            "file_id", "row_no", "reason", "raw_line"
        )
        self.quarantine.append(invalid, batch_id)

        columns = (*self._ADDRESS, *self._VERSION, *CORE_MEASUREMENTS)
        valid = lines.where(isnull("reason")).select(*columns)
        self.readings.merge(self._newest(valid), batch_id)

    def _newest(self, lines: DataFrame) -> DataFrame:
        return get_latest_rows(lines, self._ADDRESS, self._VERSION)

    def result(self) -> DataFrame:
        return self.readings.read().drop("received_at", "row_no")


class ExtremeAlerts(StreamJob):
    """Appends each live value outside its station's outlier bounds to ``alerts`` exactly once.

    The bounds are fitted on the archive during the first run and persisted, so restarts reuse them.
    """

    def __init__(self, output: Folder, archive: DataFrame):
        super().__init__(output)
        self.alerts = AppendTable(output, "alerts")
        self._limits = Limits(
            PREDICTORS,
            load_or_fit_lookup(
                lambda: fit_fences(archive, ARCHIVE_SERIES, PREDICTORS),
                output,
                "fences",
            ),
            load_or_fit_lookup(
                lambda: fit_climate(archive, ARCHIVE_SERIES, "fence"),
                output,
                "rain_fences",
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_readings = batch.dropna(subset=[STATION, "obs_time"])
        violations = list_violations(valid_readings, LIVE_SERIES, self._limits)
        self.alerts.append_new(
            violations, ["message_id", "column_name"], "received_at", batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_at")
