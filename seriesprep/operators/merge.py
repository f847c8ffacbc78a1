"""Join two data sources on key and date."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    to_date,
    when,
)

from seriesprep.functions.times import is_blank, parse_time
from seriesprep.operators.columns import present_columns
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import (
    MAX_TASK_ROWS,
    TASK_ROWS_SETTING,
    get_latest_rows,
    estimate_group_sizes,
)
from seriesprep.session import materialize
from seriesprep.weather import STATION

STATION_DAY_KEYS = (STATION, "obs_day")

_MAX_SALT_BUCKETS = 1024


def with_parsed_time(
    df: DataFrame, raw_col: str, time_col: str = "obs_time"
) -> DataFrame:
    """Replace ``raw_col`` with parsed timestamps in ``time_col``; invalid strings become null."""
    return df.withColumn(raw_col, parse_time(col(raw_col))).withColumnRenamed(
        raw_col, time_col
    )


def with_parsed_day(df: DataFrame, raw_col: str) -> DataFrame:
    """Add ``obs_day``, the date parsed from ``raw_col``; invalid strings become null."""
    return df.withColumn("obs_day", to_date(parse_time(col(raw_col))))


def merge_on(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames on the ``on`` columns, dropping rows with a null join key.

    Duplicate keys fan out. Non-key columns on both sides get the suffixes ``_x`` and ``_y``.

    Even a small input can fan out into too many rows for one task, so hot keys are salted on both
    sides and each pair of salt buckets is joined separately. Buckets are assigned by row position,
    so both inputs must have a deterministic row order, as file sources do.
    """
    shared_columns = set(present_columns(left, right.columns)) - set(
        present_columns(left, on)
    )
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for df, suffix in ((left, "_x"), (right, "_y"))
    )
    bucket_counts = _estimate_salt_buckets(left, right, on)
    if not bucket_counts.max_bytes:
        return left.join(right, list(on))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_buckets, n_other_buckets = (
            coalesce(f"_n{name}", lit(1)) for name in (salt_col, other_salt_col)
        )
        salted_df = bucket_counts.attach(
            df.withColumn(salt_col, monotonically_increasing_id())
        )
        salted_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), n_other_buckets - 1))
        )
        salted_df = salted_df.withColumn(salt_col, col(salt_col) % n_buckets).drop(
            *bucket_counts.value_columns
        )
        return salted_df.repartition(n_partitions, *on, "_left", "_right")

    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = salt_and_replicate(left, "_left", "_right"), salt_and_replicate(
        right, "_right", "_left"
    )
    return left.join(right.hint("merge"), [*on, "_left", "_right"]).drop(
        "_left", "_right"
    )


def _estimate_salt_buckets(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> Lookup:
    """Estimate each hot key's salt bucket counts, ``_n_left`` and ``_n_right``, by sampling."""
    rows_per_bucket = isqrt(
        int(left.sparkSession.conf.get(TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    )
    n_buckets = least(ceil(col("_n") / rows_per_bucket), lit(_MAX_SALT_BUCKETS))
    left, right = (
        estimate_group_sizes(df, on, rows_per_bucket)
        .where(n_buckets > 1)
        .select(*on, n_buckets.alias(name))
        for df, name in ((left, "_n_left"), (right, "_n_right"))
    )
    return Lookup.of(
        materialize(left.dropna().join(right.dropna(), list(on), "full")), on
    )


def count_rejected_dates(df: DataFrame, keys: Sequence[str], raw_col: str) -> DataFrame:
    """Count each unparseable date string per key, classified as ``missing`` or ``malformed``."""
    rejected_df = df.where(parse_time(col(raw_col)).isNull())
    reason = when(is_blank(col(raw_col)), "missing").otherwise("malformed")
    grouped = rejected_df.groupBy(
        *keys, col(raw_col).alias("raw_text"), reason.alias("reason")
    )
    return grouped.agg(count("*").alias("n_rows"))


def audit_join_cardinality(
    sources: dict[str, DataFrame], key: str, time_col: str
) -> DataFrame:
    """Report, per key, the dropped rows and fan-out that joining two named sources would cause.

    Rows are pre-aggregated per timestamp, so the join itself is never executed.
    """
    tagged_dfs = [
        df.select(key, time_col, lit(name).alias("_side"))
        for name, df in sources.items()
    ]
    time_counts_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .groupBy(key, time_col)
        .agg(*(count_if(col("_side") == name).alias(name) for name in sources))
    )
    n_left, n_right = (col(name) for name in sources)
    is_matched = isnotnull(key) & isnotnull(time_col) & (n_left > 0) & (n_right > 0)

    def sum_if(n_rows: Column, condition: Column) -> Column:
        return F.sum(when(condition, n_rows).otherwise(0))

    count_exprs = []
    for name in sources:
        count_exprs += [
            F.sum(name).alias(f"n_{name}"),
            sum_if(col(name), isnull(time_col)).alias(f"n_{name}_invalid"),
            sum_if(col(name), isnotnull(time_col) & ~is_matched).alias(
                f"n_{name}_unmatched"
            ),
        ]
    return time_counts_df.groupBy(key).agg(
        *count_exprs,
        count_if(is_matched).alias("n_matched_times"),
        sum_if(n_left * n_right, is_matched).alias("n_merged"),
    )


def current_summaries(summaries: DataFrame) -> DataFrame:
    """Return the latest daily summary per station and ``obs_day``, dropping rows with null keys."""
    valid_df = summaries.dropna(subset=STATION_DAY_KEYS)
    return get_latest_rows(valid_df, STATION_DAY_KEYS, ["received_at", "summary_id"])
