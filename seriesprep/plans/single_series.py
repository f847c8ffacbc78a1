"""Jobs for one very long time series with no partition key: ``value`` in the ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, xxhash64

from seriesprep.functions.frames import lag_diff
from seriesprep.operators import outliers, rolling, scaling, sequences
from seriesprep.operators.blocks import Blocks
from seriesprep.operators.columns import nan_to_null
from seriesprep.series import Series
from seriesprep.sources.tables import read_raw_table

EVENT_SERIES = Series((), "ts", ("event_id", "value", "_stored_at"))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events with a non-null timestamp.

    ``_stored_at``, a hash of the file path and row index, breaks ties between identical rows so
    that even a large group of duplicates can be split across tasks.
    """
    events = read_raw_table(spark, data_dir, "events").where(isnotnull("ts"))
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    return nan_to_null(events.withColumn("_stored_at", position_hash))


def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, standard deviations and trends, plus the first difference."""
    blocks = Blocks(
        _read_events(spark, data_dir), EVENT_SERIES, back=rolling.warm_up_rows()
    )
    rolling_df = rolling.with_rolling(blocks.rows, blocks.window, ["value"])
    unprefixed = rolling_df.toDF(
        *(name.removeprefix("value_") for name in rolling_df.columns)
    )
    features = unprefixed.withColumn(
        "value_change", lag_diff(col("value"), blocks.window)
    )
    return blocks.gather(features).drop("_stored_at")


def single_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its outlier flag and repaired value."""
    events = _read_events(spark, data_dir).withColumn("repaired_value", col("value"))
    repaired = outliers.repair_outliers(events, EVENT_SERIES, ["repaired_value"])
    is_outlier = (col("n_outliers") > 0).alias("is_outlier")
    return repaired.select("event_id", "ts", "value", is_outlier, "repaired_value")


def single_series_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the series and build sequences of 14 values, each labelled with the next value."""
    events = _read_events(spark, data_dir).dropna(subset="value")
    series = EVENT_SERIES.measured(events)
    with_scaler = scaling.fit_scalers(events, series, ["value"]).attach(events)
    scaled = with_scaler.select(
        *events.columns, scaling.scale_value("value").alias("scaled")
    )
    sequences_df = sequences.build_sequences(
        scaled, series, step="scaled", label="scaled"
    )
    time_cols = ("start_time", "end_time", "label_time")
    return sequences_df.select("label_event_id", *time_cols, "sequence", "label")
