"""Row-based window operators over a stream of out-of-order messages.

The stream must arrive in ``received_at`` order, and a message may be at most ``MAX_DELAY`` late.
The *watermark* (stored as ``horizon``), the latest ``received_at`` minus that delay, is therefore a
lower bound on the event time of future messages. Rows whose window frames end before it are
finalized (``settled``) and emitted exactly once. The rest stay in state (``open``), along with the
few finalized rows that their frames cover, and are recomputed in each batch. State size therefore
depends on the delay, not on the full history.

The watermark cannot be derived from the observation time, since one future-dated message would
advance it past all the others.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lead, lit, struct, when

from seriesprep.functions.frames import MEDIAN_HALF_WIDTH
from seriesprep.functions.statistics import is_above
from seriesprep.functions.times import is_late, time_literal
from seriesprep.operators import outliers, scaling, sequences, streaks
from seriesprep.operators.blocks import Blocks, RunningTotal
from seriesprep.session import run_concurrently, materialize
from seriesprep.sources.changing_tables import AppendTable, SnapshotVersions
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import Snapshot, load_or_fit_lookup
from seriesprep.streaming.job import RETAINED_STATE_VERSIONS, StreamJob
from seriesprep.weather import (
    ARCHIVE_SERIES,
    KEY_FEATURES,
    LIVE_SERIES,
    PREDICTORS,
    RAIN,
    SEQUENCE_LENGTH,
    STATION,
)

MAX_DELAY = timedelta(hours=72)


class OrderedFeedJob(StreamJob):
    """A job whose window frame spans ``back`` preceding and ``ahead`` following messages.

    It writes the tables ``settled``, ``open`` and ``set_aside``. The IDs in ``accepted`` distinguish
    a late duplicate, which is ignored, from a first delivery behind the watermark.
    """

    back = 0
    ahead = 0

    def __init__(self, output: Folder):
        super().__init__(output)
        self.settled = AppendTable(output, "settled")
        self.set_aside = AppendTable(output, "set_aside")
        self._accepted = AppendTable(output, "accepted")
        self._open = SnapshotVersions(output, "open", keep=RETAINED_STATE_VERSIONS)

    @abstractmethod
    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Return the identity columns of each new message and the columns to keep in state."""

    @abstractmethod
    def compute(self, df: DataFrame, blocks: Blocks) -> DataFrame:
        """Add result columns over ``blocks.window``. Rows marked ``_published`` are context only."""

    @abstractmethod
    def publish(self, df: DataFrame) -> DataFrame:
        """Project computed rows to the output schema."""

    def result(self) -> DataFrame:
        """Return the finalized rows, plus provisional results for the rows still pending."""
        provisional_df = self._open.current().read().where(~col("_published"))
        finalized_df = self.settled.read(before=self._open.next_number())
        return finalized_df.unionByName(self.publish(provisional_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_state = self._open.latest(before=batch_id)
        prev_watermark = time_literal(
            prev_state.notes["horizon"] if prev_state else None
        )
        checked_df = batch_df.withColumn("reason", _rejection_reason(prev_watermark))
        rejected_df, valid_df = checked_df.dropna(subset="reason"), checked_df.where(
            isnull("reason")
        )
        time_aggs = (
            greatest(prev_watermark, F.max("received_at") - lit(MAX_DELAY)),
            F.max("received_at"),
            F.min(when(col("reason") == "behind_horizon", col("received_at"))),
        )
        watermark, max_received_at, min_stale_received_at = checked_df.agg(
            *(t.cast("string") for t in time_aggs)
        ).first()

        rejected_df = self._accepted.unseen(
            rejected_df, ["message_id"], min_stale_received_at, before=batch_id
        )
        run_concurrently(
            self.output.spark,
            lambda: self._advance(valid_df, prev_state, watermark, batch_id),
            lambda: self.set_aside.append_new(
                rejected_df, ["message_id"], "received_at", batch_id
            ),
            lambda: self._accepted.append(
                valid_df.select("message_id"), batch_id, max_received_at
            ),
        )

    def _advance(
        self,
        messages_df: DataFrame,
        prev_state: Snapshot | None,
        watermark: str | None,
        batch_id: int,
    ) -> None:
        """Emit the rows finalized by the new watermark and save the rows still needed to state."""
        df = self.prepare(messages_df).withColumn("_published", lit(False))
        if prev_state:
            df = df.unionByName(prev_state.read().select(*df.columns))
        computed_df = self._compute_once(
            df.dropDuplicates(["message_id"]), time_literal(watermark)
        )
        newly_finalized_df = computed_df.where(col("_settled") & ~col("_published"))
        self.settled.append(self.publish(newly_finalized_df), batch_id)
        retained_df = computed_df.where(~col("_spent")).withColumn(
            "_published", col("_settled")
        )
        self._open.write_once(retained_df, batch_id, {"horizon": watermark})

    def _compute_once(self, df: DataFrame, watermark: Column) -> DataFrame:
        """Materialize the results, flagging rows as final (``_settled``) and evictable (``_spent``)."""
        blocks = Blocks(df, LIVE_SERIES, self.back, self.ahead + self.back)

        def is_final(offset: int) -> Column:
            return is_above(watermark, lead("obs_time", offset).over(blocks.window))

        state_flags = {
            "_settled": is_final(self.ahead),
            "_spent": is_final(self.ahead + self.back),
        }
        computed_df = self.compute(blocks.rows.withColumns(state_flags), blocks)
        return materialize(blocks.gather(computed_df))


def _rejection_reason(watermark: Column) -> Column:
    """Return the reason a message is rejected, or null if it is valid.

    ``behind_horizon`` covers late duplicates and messages that arrive out of ``received_at`` order.
    """
    obs_time = col("obs_time")
    return (
        when(isnull(STATION), "no_station")
        .when(obs_time.isNull(), "no_time")
        .when(is_late(obs_time, col("received_at"), MAX_DELAY), "late")
        .when(obs_time < watermark, "behind_horizon")
    )


class RainStreaks(OrderedFeedJob):
    """Computes each message's wet and dry streak, resuming from the station's last finalized row."""

    back = 1

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        null_streak_cols = (
            lit(None).cast("long").alias(name) for name in streaks.streak_totals()
        )
        return messages_df.select(*LIVE_SERIES.identity, RAIN, *null_streak_cols)

    def compute(self, df: DataFrame, blocks: Blocks) -> DataFrame:
        is_context = col("_published")
        running_totals = {
            name: RunningTotal(
                when(is_context, col(name)).otherwise(total.step),
                total.reset & ~is_context,
            )
            for name, total in streaks.streak_totals().items()
        }
        return blocks.with_totals(df, running_totals)

    def publish(self, df: DataFrame) -> DataFrame:
        return df.select(
            *LIVE_SERIES.identity, RAIN, streaks.WET_STREAK, streaks.DRY_STREAK
        )


class OutlierRepair(OrderedFeedJob):
    """Replaces outliers with the centred rolling median, using fences fitted on the archive."""

    back = ahead = MEDIAN_HALF_WIDTH

    def __init__(self, output: Folder, archive: DataFrame):
        super().__init__(output)
        self._fences = load_or_fit_lookup(
            lambda: outliers.fit_fences(archive, ARCHIVE_SERIES, PREDICTORS),
            output,
            "fences",
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        readings_df = messages_df.select(*LIVE_SERIES.identity, *PREDICTORS)
        flagged_df = outliers.with_outlier_flags(
            self._fences.attach(readings_df), PREDICTORS
        )
        original_struct = struct(*flagged_df.drop(*LIVE_SERIES.identity).columns)
        return flagged_df.select(
            *LIVE_SERIES.identity, original_struct.alias("_original")
        )

    def compute(self, df: DataFrame, blocks: Blocks) -> DataFrame:
        return outliers.replace_outliers_with_median(
            df.select("*", "_original.*"), blocks.window, PREDICTORS
        )

    def publish(self, df: DataFrame) -> DataFrame:
        return df.select(*LIVE_SERIES.identity, *PREDICTORS, "n_outliers")


class LiveSequences(OrderedFeedJob):
    """Emits a labelled sequence for each message that completes one, using the archive's scalers."""

    back = SEQUENCE_LENGTH

    def __init__(self, output: Folder, archive: DataFrame):
        super().__init__(output)
        self._scalers = load_or_fit_lookup(
            lambda: scaling.fit_scalers(archive, ARCHIVE_SERIES, KEY_FEATURES),
            output,
            "scalers",
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        with_scalers_df = self._scalers.where(scaling.is_fitted(KEY_FEATURES)).attach(
            messages_df, "inner"
        )
        scaled_cols = (
            scaling.scale_value(name, scaling.coalesce_with_mean(name)).alias(name)
            for name in KEY_FEATURES
        )
        return with_scalers_df.select(*LIVE_SERIES.identity, *scaled_cols)

    def compute(self, df: DataFrame, blocks: Blocks) -> DataFrame:
        return sequences.with_sequences(df, blocks.window, LIVE_SERIES, KEY_FEATURES)

    def publish(self, df: DataFrame) -> DataFrame:
        return sequences.select_sequences(df, LIVE_SERIES)
