"""Incremental aggregations that stay exact regardless of how late data arrives.

Each batch is reduced to partial aggregates, and only those are written. They are merged with the
stored aggregates on read, or when one of the table's partitions is compacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    month,
    sqrt,
    try_divide,
    var_pop,
)

from seriesprep.functions.missing import is_sparse
from seriesprep.functions.times import period_start
from seriesprep.operators.merge import STATION_DAY_KEYS, with_parsed_day
from seriesprep.operators.profile import count_missing_values
from seriesprep.sources.changing_tables import AppendTable
from seriesprep.sources.folders import Folder
from seriesprep.sources.keyed_tables import KeyedTable
from seriesprep.streaming.job import StreamJob
from seriesprep.weather import KEY_FEATURES, LOAD_SPARSE_PERCENT, RAIN, STATION


class DailyRollup(StreamJob):
    """Maintains daily aggregates per station in ``days`` from the stream of station reports."""

    # Column name -> (SQL aggregate over reports, function that merges partial aggregates).
    _TOTALS = {
        "n_reports": ("count(*)", F.sum),
        "t_min": ("min(t)", F.min),
        "t_max": ("max(t)", F.max),
        "ff10_max": ("max(ff10)", F.max),
        **{
            f"{c}_{agg_name}": (f"{agg_name}({c})", F.sum)
            for c in "tpu"
            for agg_name in ("sum", "count")
        },
    }

    def __init__(self, output: Folder, period: str = "year"):
        super().__init__(output)
        partition = period_start(col("obs_day"), period)
        self.days = KeyedTable(
            output / "days", STATION_DAY_KEYS, partition, self._combine
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = with_parsed_day(batch_df, "date_text").dropna(
            subset=STATION_DAY_KEYS
        )
        agg_exprs = (expr(sql).alias(name) for name, (sql, _) in self._TOTALS.items())
        self.days.merge(reports_df.groupBy(*STATION_DAY_KEYS).agg(*agg_exprs), batch_id)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            merge_fn(name).alias(name) for name, (_, merge_fn) in self._TOTALS.items()
        )
        return partials_df.groupBy(*STATION_DAY_KEYS).agg(*agg_exprs)

    def result(self) -> DataFrame:
        def mean(name: str) -> Column:
            return try_divide(f"{name}_sum", f"{name}_count").alias(f"{name}_mean")

        return self.days.read().select(
            *STATION_DAY_KEYS,
            "n_reports",
            mean("t"),
            "t_min",
            "t_max",
            mean("p"),
            mean("u"),
            "ff10_max",
        )


class _MessageAggregationJob(StreamJob):
    """A job that deduplicates messages across batches using the ``counted_messages`` table."""

    def __init__(self, output: Folder):
        super().__init__(output)
        self._ledger = AppendTable(output, "counted_messages")

    def _first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the batch's unseen messages that have a non-null station and time."""
        valid_df = batch_df.dropna(subset=[STATION, "obs_time"])
        return self._ledger.append_new(
            valid_df, ["message_id"], "received_at", batch_id
        )


class MissingMonitor(_MessageAggregationJob):
    """Tracks the missing-value ratio per station, week and key feature to detect failing sensors."""

    _KEYS = (STATION, "week_start", "column_name")

    def __init__(self, output: Folder, period: str = "month"):
        super().__init__(output)
        partition = period_start(col("week_start"), period)
        self.weeks = KeyedTable(output / "weeks", self._KEYS, partition, self._combine)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = self._first_deliveries(batch_df, batch_id)
        with_week_df = messages_df.withColumn(
            "week_start", period_start(col("obs_time"), "week")
        )
        counts_df = count_missing_values(
            with_week_df, KEY_FEATURES, [STATION, "week_start"]
        )
        self.weeks.merge(counts_df, batch_id)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (F.sum(name).alias(name) for name in ("n_rows", "n_missing"))
        return partials_df.groupBy(*self._KEYS).agg(*agg_exprs)

    def result(self) -> DataFrame:
        n_missing = col("n_missing")
        n_rows = col("n_rows")
        sparse_flag = is_sparse(n_missing, n_rows, LOAD_SPARSE_PERCENT)
        return self.weeks.read().withColumns(
            {"missing_ratio": n_missing / n_rows, "is_sparse": sparse_flag}
        )


class MonthlyRain(_MessageAggregationJob):
    """Merges the live stream into the archive's monthly rain statistics, stored in ``months``.

    Each month is stored as its count, mean and sum of squared deviations, which can be merged
    without the precision loss of raw sums of squares.
    """

    _KEYS = (STATION, "month")

    def __init__(self, output: Folder, archive: DataFrame):
        super().__init__(output)
        self.months = KeyedTable(
            output / "months", self._KEYS, col("month"), self._combine
        )
        self.months.create(self._moments(archive, is_live=False))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = self._first_deliveries(batch_df, batch_id)
        self.months.merge(self._moments(messages_df, is_live=True), batch_id)

    @staticmethod
    def _moments(df: DataFrame, is_live: bool) -> DataFrame:
        return df.groupBy(STATION, month("obs_time").alias("month")).agg(
            count(RAIN).alias("n_values"),
            (count(RAIN) * int(is_live)).alias("n_live"),
            avg(RAIN).alias("mean"),
            (var_pop(RAIN) * count(RAIN)).alias("squares"),
            count_if(col(RAIN) > 0).alias("n_wet"),
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        n_values = col("n_values")
        mean = col("mean")
        window = Window.partitionBy(*self._KEYS)
        pooled_mean = try_divide(
            F.sum(n_values * mean).over(window), F.sum(n_values).over(window)
        )
        partials_df = partials_df.withColumn("_pooled", pooled_mean)
        return partials_df.groupBy(*self._KEYS).agg(
            F.sum(n_values).alias("n_values"),
            F.sum("n_live").alias("n_live"),
            F.max("_pooled").alias("mean"),
            F.sum(col("squares") + n_values * (mean - col("_pooled")) ** 2).alias(
                "squares"
            ),
            F.sum("n_wet").alias("n_wet"),
        )

    def result(self) -> DataFrame:
        stddev = sqrt(try_divide("squares", col("n_values") - 1))
        return self.months.read().select(
            *self._KEYS,
            "n_values",
            "n_live",
            col("mean").alias("monthly_rain_mean"),
            stddev.alias("monthly_rain_std"),
            col("n_wet").alias("monthly_rain_days"),
        )
