"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from seriesprep.operators.skew import TASK_ROWS_SETTING

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_DATA_CONFIG = NO_BROADCAST_CONFIG | {TASK_ROWS_SETTING: "48"}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_station_observations(
    spark: SparkSession,
    times: Sequence[datetime] | None = None,
    **measurements: Sequence,
) -> DataFrame:
    """Build observations for one station; timestamps default to daily from 2021-01-01."""
    n_rows = len(times or next(iter(measurements.values())))
    times = times or [
        datetime(2021, 1, 1) + timedelta(days=day) for day in range(n_rows)
    ]
    key_columns = {
        "obs_id": list(range(n_rows)),
        "station_id": [1] * n_rows,
        "obs_time": times,
    }
    value_columns = {
        name: pa.array(column, pa.float64()) for name, column in measurements.items()
    }
    value_ddl = "".join(f", {name} double" for name in measurements)
    schema = f"obs_id long, station_id long, obs_time timestamp_ntz{value_ddl}"
    return spark.createDataFrame(pa.table(key_columns | value_columns), schema)


def values(df: DataFrame, column: Column | str, order_by: str = "obs_id") -> list:
    """Collect one column into a list, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_pandas_table(data_dir: str, table_name: str = "observations") -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` with pandas, bypassing Spark."""
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def real_time(text: object) -> pd.Timestamp:
    """Parse a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string, returning NaT if invalid."""
    matches_format = isinstance(text, str) and re.fullmatch(
        r" *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *", text
    )
    return (
        pd.to_datetime(text.strip(), format="ISO8601", errors="coerce")
        if matches_format
        else pd.NaT
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_file_mtimes(path: str) -> dict[Path, int]:
    """Map every file under ``path`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }
