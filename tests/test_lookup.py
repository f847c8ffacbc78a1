"""Test that lookup joins broadcast only within the size threshold and otherwise salt hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import get_top_n_rows
from tests.comparison import assert_same_rows
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    return spark.range(0, 2000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 90) AS k"
    )


@pytest.fixture
def table(spark):
    return spark.range(60).selectExpr(
        "nullif(id, 0) AS k", "repeat('x', int(id)) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "salted"]
)
def test_attach_matches_null_safe_join(spark, rows, table, how, settings):
    right_df = table.withColumnRenamed("k", "other")
    expected = rows.join(right_df, expr("k <=> other"), how).drop("other")
    with configured(spark, settings):
        assert_same_rows(Lookup.of(table, ["k"]).attach(rows, how), expected)


def test_broadcast_decision_accounts_for_string_length(spark, rows, table):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        small_lookup = Lookup.of(table.withColumn("name", lit("x")), ["k"])
        assert "BroadcastHashJoin" in get_physical_plan(small_lookup.attach(rows))
        assert "Broadcast" not in get_physical_plan(
            Lookup.of(table, ["k"]).attach(rows)
        )


def test_hot_key_is_salted_across_partitions(spark, rows, table):
    with configured(spark, LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        joined = (
            Lookup.of(table, ["k"])
            .attach(rows)
            .withColumn("task", spark_partition_id())
        )
        assert len({row.task for row in joined.collect() if row.k is None}) > 2


def test_join_keys_can_be_expressions(rows, table):
    joined = Lookup.of(table, ["k"]).attach(rows.where("id = 1"), k=col("id") + 2)
    assert collect_sorted_rows(joined) == [(1, 1, "xxx")]


def test_lookup_without_keys_avoids_join(rows):
    joined = Lookup.of(rows.agg(F.max("id").alias("last")), []).attach(rows)
    assert "Join" not in get_physical_plan(joined)
    assert joined.where("last = 1999").count() == 2000


def test_top_n_limit_is_applied_before_shuffle(rows):
    plan = get_physical_plan(get_top_n_rows(rows, ["k"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
