"""Build fixed-length sliding-window input sequences for a forecasting model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    datediff,
    desc,
    flatten,
    lag,
    row_number,
    to_date,
)

from seriesprep.functions.frames import lag_diff, trailing_window
from seriesprep.operators.blocks import Blocks
from seriesprep.operators.columns import present_columns
from seriesprep.operators.rolling import warm_up_rows, with_rolling
from seriesprep.operators.scaling import fill_and_scale, fit_scalers
from seriesprep.operators.skew import get_top_n_rows
from seriesprep.series import Series
from seriesprep.weather import KEY_FEATURES, RAIN, SEQUENCE_LENGTH

FEATURE_NAMES = "feature_names"

# A time step includes the key features and every column whose name contains one of these keywords.
_STEP_COLUMN_KEYWORDS = ("rolling", "trend")


def get_step_columns(
    features_df: DataFrame, key_features: Sequence[str] = KEY_FEATURES
) -> list[str]:
    """Return the ordered feature columns that make up one time step."""
    derived_columns = [
        name
        for name in features_df.columns
        if any(word in name for word in _STEP_COLUMN_KEYWORDS)
    ]
    return [*present_columns(features_df, key_features), *derived_columns]


def with_sequences(
    df: DataFrame,
    window: WindowSpec,
    series: Series,
    step: str | Sequence[str],
    label: str = RAIN,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Add a ``sequence`` of the preceding ``length`` rows, labelled by the current row.

    Each time step is a single column's value or an array of several. The column names are stored in
    the metadata of ``sequence``. ``has_sequence`` is false for rows with insufficient history.
    """
    feature_names = [step] if isinstance(step, str) else list(step)
    # Wrap values in arrays because ``collect_list`` skips nulls.
    steps = collect_list("_step").over(window.rowsBetween(-length, -1))
    sequence = flatten(steps) if isinstance(step, str) else steps
    return df.withColumn("_step", array(*feature_names)).select(
        *df.columns,
        (row_number().over(window) > length).alias("has_sequence"),
        lag(series.time, length).over(window).alias("start_time"),
        lag(series.time).over(window).alias("end_time"),
        sequence.alias("sequence", metadata={FEATURE_NAMES: feature_names}),
        col(label).alias("label"),
    )


def select_sequences(df: DataFrame, series: Series, *extra: str) -> DataFrame:
    """Select the complete sequences from ``with_sequences``, identified by their label rows."""
    return df.where("has_sequence").select(
        *(col(name).alias(f"label_{name}") for name in series.tiebreak),
        *series.keys,
        "start_time",
        "end_time",
        col(series.time).alias("label_time"),
        "sequence",
        "label",
        *extra,
    )


def build_sequences(
    df: DataFrame,
    series: Series,
    step: str | Sequence[str],
    label: str = RAIN,
    length: int = SEQUENCE_LENGTH,
    extra: Sequence[str] = (),
    blocks: Blocks | None = None,
) -> DataFrame:
    """Build every sequence of ``length`` rows that has a following row to use as its label.

    Windows are row-based, so ``is_daily`` flags whether a sequence and its label cover consecutive
    days. The ``extra`` columns are taken from the label row. If ``df`` is already partitioned into
    ``blocks`` with a lookback of ``length`` of its rows, pass them to avoid another shuffle.
    """
    if blocks is None:
        blocks = Blocks(df, series, back=length)
        df = blocks.rows
    day = to_date(series.time)
    is_next_day = datediff(day, lag(day).over(blocks.window)) == 1
    sequences_df = df.withColumn("_follows", is_next_day)
    sequences_df = sequences_df.withColumn(
        "is_daily", F.min("_follows").over(trailing_window(blocks.window, length))
    )
    sequences_df = with_sequences(
        sequences_df, blocks.window, series, step, label, length
    )
    return select_sequences(blocks.gather(sequences_df), series, "is_daily", *extra)


def build_training_sequences(
    df: DataFrame, series: Series, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Mean-impute and scale raw key features, add rolling features and build labelled sequences.

    Only the raw columns are shuffled, once. The wide features and sequences are built afterwards.
    """
    series = series.measured(df)
    scalers = fit_scalers(df, series, KEY_FEATURES)
    blocks = Blocks(df, series, back=warm_up_rows() + length, lookups=[scalers])
    features_df = _build_step_features(blocks.rows, blocks.window)
    sequences_df = with_sequences(
        features_df, blocks.window, series, get_step_columns(features_df), length=length
    )
    return select_sequences(blocks.gather(sequences_df), series)


def build_inference_sequences(
    df: DataFrame, series: Series, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Like ``build_training_sequences``, but build only each series' last, unlabelled sequence."""
    newest_first = [desc(name) for name in series.order]
    latest_df = get_top_n_rows(
        df, series.keys, newest_first, warm_up_rows() + length, "_age"
    )
    window = Window.partitionBy(*series.keys).orderBy(desc("_age"))
    features_df = _build_step_features(
        fit_scalers(df, series, KEY_FEATURES).attach(latest_df), window
    )
    feature_names = get_step_columns(features_df)
    sequence = collect_list(array(*feature_names)).over(trailing_window(window, length))
    sequences_df = features_df.select(
        *series.keys,
        lag(series.time, length - 1).over(window).alias("start_time"),
        col(series.time).alias("end_time"),
        sequence.alias("sequence", metadata={FEATURE_NAMES: feature_names}),
    )
    return sequences_df.where(array_size("sequence") == length)


def _build_step_features(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute time step features from rows with joined scalers, dropping the warm-up rows."""
    scaled_df = fill_and_scale(df, KEY_FEATURES).withColumn(
        "_row", row_number().over(window)
    )
    features_df = with_rolling(scaled_df, window, KEY_FEATURES)
    features_df = features_df.withColumn("pressure_trend", lag_diff(col("p"), window))
    return features_df.where(col("_row") > warm_up_rows())
