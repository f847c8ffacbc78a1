"""Test that exact quantiles match NumPy under every aggregation strategy."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from seriesprep.functions.statistics import PERCENTILES
from seriesprep.operators.profile import describe
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.operators.skew import TASK_ROWS_SETTING
from tests.support import (
    as_pandas,
    configured,
    make_station_observations,
    collect_sorted_rows,
)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "keyless"])
@pytest.mark.parametrize(
    "task_rows", [10_000, 1000, 100], ids=["direct", "counted", "ranked"]
)
def test_quantiles_match_numpy(spark, keys, task_rows):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, -1, id % 40) AS key",
        "if(id % 11 = 0, NULL, pmod(hash(id), 900) / 7 - 50) AS spread",
        "if(id % 5 < 3, 0, id % 9) AS tied",
        "double(NULL) AS empty",
    )
    levels = {"spread": PERCENTILES, "tied": (0.25, 0.6, 0.75), "empty": (0.5,)}
    specs = {
        name: QuantileSpec(col(name), col_levels) for name, col_levels in levels.items()
    }
    with configured(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        actual = aggregate_with_quantiles(
            df, keys, specs, [count("*").alias("n")]
        ).collect()
    pdf = as_pandas(df)
    assert len(actual) == (pdf.key.nunique() if keys else 1)
    for row in actual:
        group = pdf[pdf.key == row.key] if keys else pdf
        assert (row.n, row.empty) == (len(group), None)
        for name in ("spread", "tied"):
            assert row[name] == pytest.approx(
                np.nanquantile(group[name], levels[name]), abs=1e-10
            )


def test_describe_interpolates_quantiles_and_returns_null_for_undefined_statistics(
    spark,
):
    df = make_station_observations(
        spark, a=[1, 2, 3, 4], b=[7, None, None, None], c=[None] * 4
    )
    assert collect_sorted_rows(describe(df, ["a", "b", "c"])) == [
        ("a", 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4),
        ("b", 1, 7, None, 7, 7, 7, 7, 7),
        ("c", 0, None, None, None, None, None, None, None),
    ]
