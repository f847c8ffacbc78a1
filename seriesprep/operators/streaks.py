"""Streaks of consecutive wet or dry rows. Null or negative rain neither extends nor ends one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from seriesprep.operators.blocks import RunningTotal, with_running_totals
from seriesprep.operators.lookup import Lookup
from seriesprep.series import Series
from seriesprep.weather import RAIN

WET_STREAK = "continuous_rain_days"
DRY_STREAK = "continuous_dry_days"


def streak_totals() -> dict[str, RunningTotal]:
    """Return running counts of wet rows since the last dry row, and vice versa."""
    is_wet, is_dry = col(RAIN) > 0, col(RAIN) == 0
    return {
        WET_STREAK: RunningTotal(is_wet.cast("long"), reset=is_dry),
        DRY_STREAK: RunningTotal(is_dry.cast("long"), reset=is_wet),
    }


def with_streaks(df: DataFrame, series: Series) -> DataFrame:
    """Add ``continuous_rain_days`` and ``continuous_dry_days``, counting the current row."""
    return with_running_totals(df, series, streak_totals())


def find_spells(df: DataFrame, series: Series) -> DataFrame:
    """Return one row per spell, a maximal run of consecutive wet or dry rows.

    ``is_open`` flags the last spell of each series. This is a gaps-and-islands grouping: the
    running count of rows of the opposite kind is constant within a spell, so it serves as its ID.
    """
    valid_df = df.where(col(RAIN) >= 0).select(*series.identity, RAIN)
    series, is_wet, row_number = series.measured(valid_df), col(RAIN) > 0, col("_place")
    totals = {"_place": RunningTotal(lit(1)), "_n_wet": RunningTotal(is_wet)}
    spell_id = when(is_wet, row_number - col("_n_wet")).otherwise(col("_n_wet"))
    spell_kind = when(is_wet, "wet").otherwise("dry")
    spells = (
        with_running_totals(valid_df, series, totals)
        .groupBy(*series.keys, spell_kind.alias("spell_kind"), spell_id.alias("_spell"))
        .agg(
            *(
                min_by(name, row_number).alias(f"first_{name}")
                for name in series.tiebreak
            ),
            F.min(series.time).alias("start_time"),
            F.max(series.time).alias("end_time"),
            count("*").alias("n_rows"),
            F.sum(RAIN).alias("prcp_total"),
            F.max(RAIN).alias("prcp_max"),
            F.max(row_number).alias("_place"),
        )
    )
    series_lengths = valid_df.groupBy(*series.keys).agg(count("*").alias("_length"))
    joined_df = Lookup.per_group(series_lengths, series.sizes).attach(spells)
    flagged_df = joined_df.withColumn("is_open", row_number == col("_length"))
    return flagged_df.drop("_spell", "_place", "_length")
