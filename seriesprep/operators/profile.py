"""Data profiling: schema, missing values, summary statistics and date coverage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    to_date,
    when,
    zeroifnull,
)

from seriesprep.functions.missing import (
    count_missing,
    is_complete,
    is_sparse,
    names_where,
)
from seriesprep.operators.columns import aggregate_per_column, unpivot_columns
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.series import Series

QUARTILE_LEVELS = (0.25, 0.5, 0.75)


def count_missing_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` for each group and column."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        return {"n_rows": count("*"), "n_missing": count("*") - count(name)}

    return aggregate_per_column(df, keys, columns, build_count_exprs)


def value_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each group's rows (``_n``) and non-null values per column (array ``_n_values``)."""
    non_null_counts = array(*map(count, df.columns)).alias("_n_values")
    return df.groupBy(*keys).agg(count("*").alias("_n"), non_null_counts)


def profile_columns(df: DataFrame, counts_df: DataFrame | None = None) -> DataFrame:
    """Return each column's position, type and null count, plus the table's column and row counts.

    Pass precomputed ``value_counts``, grouped by any keys, to avoid scanning ``df``.
    """
    dtypes = dict(df.dtypes)
    n_rows = zeroifnull(F.sum("_n"))

    def build_profile_exprs(name: str) -> dict[str, Column]:
        return {
            "column_no": lit(df.columns.index(name) + 1),
            "column_type": lit(dtypes[name]),
            "n_columns": lit(len(dtypes)),
            "n_rows": n_rows,
            "n_missing": n_rows
            - zeroifnull(F.sum(col("_n_values")[df.columns.index(name)])),
        }

    counts_df = value_counts(df) if counts_df is None else counts_df
    return aggregate_per_column(counts_df, (), df.columns, build_profile_exprs)


def find_sparse_columns(counts_df: DataFrame, max_missing_pct: float) -> list[str]:
    """Return the columns whose null percentage exceeds ``max_missing_pct``.

    ``counts_df`` is the output of ``profile_columns`` or an ungrouped ``count_missing_values``.
    """
    sparse_df = counts_df.where(
        is_sparse(col("n_missing"), col("n_rows"), max_missing_pct)
    )
    return [row.column_name for row in sparse_df.collect()]


def drop_sparse_columns(
    df: DataFrame, max_missing_pct: float, keep: Iterable[str] = ()
) -> DataFrame:
    """Drop columns whose null percentage exceeds ``max_missing_pct``, except those in ``keep``."""
    return df.drop(
        *set(find_sparse_columns(count_missing_values(df, df.columns), max_missing_pct))
        - set(keep)
    )


def with_missing_mask(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``missing_columns``, ``n_missing`` and ``is_complete``."""
    return df.withColumns(
        {
            "missing_columns": names_where({name: isnull(name) for name in columns}),
            "n_missing": count_missing(columns),
            "is_complete": is_complete(columns),
        }
    )


def split_by_completeness(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no nulls in ``columns`` and rows with at least one."""
    return df.where(is_complete(columns)), df.where(~is_complete(columns))


def profile_column_availability(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_missing_pct: float
) -> DataFrame:
    """List each group's non-sparse columns in ``available`` and count rows with no nulls in them.

    Rows are counted per null pattern, so both results come from a single scan.
    """
    patterns_df = df.groupBy(
        *keys, *(isnull(name).alias(name) for name in columns)
    ).count()
    window = Window.partitionBy(*keys)
    n_rows = col("count")

    def is_available(name: str) -> Column:
        n_missing = F.sum(n_rows * col(name).cast("int")).over(window)
        return ~is_sparse(n_missing, F.sum(n_rows).over(window), max_missing_pct)

    availability_df = patterns_df.withColumn(
        "available", names_where({c: is_available(c) for c in columns})
    )
    has_missing = arrays_overlap(
        "available", names_where({name: col(name) for name in columns})
    )
    n_complete = F.sum(when(has_missing, 0).otherwise(n_rows))
    return availability_df.groupBy(*keys, "available").agg(
        n_complete.alias("n_complete_rows")
    )


def summary_stats(name: str) -> Column:
    """Aggregate a column into a struct of count, mean, sample standard deviation, min and max."""
    value_sql = f"double(`{name}`)"
    return expr(
        f"struct(count({value_sql}) AS n_values, avg({value_sql}) AS mean_value, "
        f"stddev_samp({value_sql}) AS std_value, min({value_sql}) AS min_value, max({value_sql}) AS max_value)"
    )


def flatten_summary_stats(df: DataFrame) -> DataFrame:
    """Flatten the ``_moments`` struct and ``_quartiles`` array into one column per statistic."""
    flattened_df = df.selectExpr(
        "*",
        "_moments.n_values",
        "_moments.mean_value",
        "_moments.std_value",
        "_moments.min_value",
        "_quartiles[0] AS q1",
        "_quartiles[1] AS median_value",
        "_quartiles[2] AS q3",
        "_moments.max_value",
    )
    return flattened_df.drop("_moments", "_quartiles")


def describe(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and column."""
    quartile_specs = {
        f"_quartiles_{c}": QuantileSpec(col(c), QUARTILE_LEVELS) for c in columns
    }
    summary_aggs = [summary_stats(name).alias(f"_moments_{name}") for name in columns]

    def get_stat_columns(name: str) -> dict[str, Column]:
        return {
            prefix: col(f"{prefix}_{name}") for prefix in ("_moments", "_quartiles")
        }

    wide_df = aggregate_with_quantiles(df, keys, quartile_specs, summary_aggs)
    return flatten_summary_stats(
        wide_df.select(*keys, unpivot_columns(columns, get_stat_columns))
    )


def compute_coverage(df: DataFrame, series: Series) -> DataFrame:
    """Return each series' time range and its row, day, missing day and duplicate time counts."""
    time = col(series.time)
    time_counts_df = df.groupBy(*series.keys, time).count()
    daily_df = time_counts_df.groupBy(*series.keys, to_date(time).alias("_day")).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.sum("count").alias("_rows"),
        count("*").alias("_times"),
    )
    span_days = datediff(F.max("_day"), F.min("_day")) + 1
    return daily_df.groupBy(*series.keys).agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.sum("_rows").alias("n_rows"),
        count("*").alias("n_days"),
        (span_days - count("*")).alias("n_missing_days"),
        (F.sum("_rows") - F.sum("_times")).alias("n_repeated"),
    )


def find_calendar_gaps(df: DataFrame, series: Series) -> DataFrame:
    """Find each series' missing date ranges and count the consecutive covered days before each.

    The windows run over one row per day, so partition size is bounded by the date range regardless
    of how many rows a series has.
    """
    day = col("_day")
    previous_day = col("_previous")
    window = Window.partitionBy(*series.keys).orderBy(day)
    days_df = df.select(*series.keys, to_date(series.time).alias("_day")).distinct()
    run_starts_df = (
        days_df.withColumn("_previous", lag(day).over(window))
        .where(previous_day.isNull() | (datediff(day, previous_day) > 1))
        .withColumn("_run_start", lag(day).over(window))
    )
    return run_starts_df.where(previous_day.isNotNull()).select(
        *series.keys,
        date_add(previous_day, 1).alias("gap_start"),
        date_sub(day, 1).alias("gap_end"),
        (datediff(day, previous_day) - 1).alias("n_days"),
        (datediff(previous_day, "_run_start") + 1).alias("days_covered_before"),
    )
