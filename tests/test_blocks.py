"""Test that block-partitioned windows match native Spark windows and block sizes are bounded."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, lit, month

from seriesprep import Series
from seriesprep.operators.blocks import (
    Blocks,
    RunningTotal,
    with_window_columns,
    with_running_totals,
)
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import TASK_ROWS_SETTING
from tests.comparison import assert_same_rows
from tests.support import NO_BROADCAST_CONFIG, configured, get_physical_plan

KEYED_SERIES = Series(("site",), "time", ("id",))
KEYLESS_SERIES = Series((), "time", ("id",))


def make_skewed_df(spark, n_rows):
    """Build skewed data: half the rows have a null key, a third share a date, and some dates are null."""
    return spark.range(n_rows).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, concat('site ', if(id % 3 = 0, 0, id % 101))) AS site",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN date'2020-06-01' "
        "ELSE date_add(date'2020-01-01', pmod(hash(id), 400)) END AS time",
        "pmod(hash(id, 1), 100) AS x",
    )


def neighbours(window):
    return {
        "before": lag("id", 5).over(window),
        "after": lead("id", 3).over(window),
        "total": F.sum("x").over(window.rowsBetween(-5, 3)),
    }


@pytest.mark.parametrize(
    "series", [KEYED_SERIES, KEYLESS_SERIES], ids=["keyed", "keyless"]
)
@pytest.mark.parametrize(
    ("n_rows", "task_rows"), [(0, 8), (3, 8), (700, 4), (20_000, 1500)]
)
def test_block_windows_match_native_window(spark, series, n_rows, task_rows):
    df = make_skewed_df(spark, n_rows)
    expected_df = df.withColumns(
        neighbours(Window.partitionBy(*series.keys).orderBy(*series.order))
    )
    with configured(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        assert_same_rows(
            with_window_columns(df, series, neighbours, back=5, ahead=3), expected_df
        )


@pytest.mark.parametrize(
    "series", [KEYED_SERIES, KEYLESS_SERIES], ids=["keyed", "keyless"]
)
def test_block_size_and_row_duplication_are_bounded(spark, series):
    df = make_skewed_df(spark, 60_000)
    with configured(spark, {TASK_ROWS_SETTING: "4000"}):
        blocks_df = Blocks(df, series, back=27).rows
    sizes = [
        row["count"]
        for row in blocks_df.groupBy(*series.keys, "_block").count().collect()
    ]
    assert max(sizes) <= 4000
    assert sum(sizes) <= 1.2 * 60_000


@pytest.mark.parametrize("task_rows", [8, 10_000])
def test_running_totals_continue_across_blocks(spark, task_rows):
    x = col("x")
    totals = {"place": RunningTotal(lit(1)), "run": RunningTotal(x > 30, reset=x < 3)}
    with configured(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        totals_df = with_running_totals(
            make_skewed_df(spark, 900), KEYED_SERIES, totals
        )
        rows = totals_df.orderBy(*KEYED_SERIES.order).collect()
    expected_by_site = {}
    for row in rows:
        row_number, running_count = expected_by_site.get(row.site, (0, 0))
        expected_by_site[row.site] = (
            row_number + 1,
            0 if row.x < 3 else running_count + (row.x > 30),
        )
        assert (row.place, row.run) == expected_by_site[row.site]
    assert len(rows) == 900


@pytest.mark.parametrize(
    "series", [KEYED_SERIES, KEYLESS_SERIES], ids=["keyed", "keyless"]
)
@pytest.mark.parametrize("task_rows", [16, 10_000])
def test_large_lookups_join_without_extra_shuffle(spark, series, task_rows):
    df = make_skewed_df(spark, 900).withColumn("month", month("time"))
    join_keys = [*series.keys, "month"]
    means = Lookup.of(
        df.groupBy(*join_keys).agg(avg("x").alias("mean")), join_keys
    ).materialized()
    expected = means.attach(df).toArrow()
    with configured(spark, NO_BROADCAST_CONFIG | {TASK_ROWS_SETTING: str(task_rows)}):
        blocks = Blocks(df, series, back=1, lookups=[means])
        assert_same_rows(blocks.gather(blocks.rows), expected)
        plan = get_physical_plan(
            blocks.rows.withColumn("before", lag("mean").over(blocks.window))
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "_hash",
        "_to_hash",
    ]


def test_short_series_use_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        with_window_columns(
            make_skewed_df(spark, 500), KEYED_SERIES, neighbours, back=5, ahead=3
        )
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_long_keyless_series_avoids_single_partition(spark, as_if_huge):
    plan = get_physical_plan(
        with_window_columns(
            make_skewed_df(spark, 500), KEYLESS_SERIES, neighbours, back=5, ahead=3
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
    assert "NestedLoop" not in plan
