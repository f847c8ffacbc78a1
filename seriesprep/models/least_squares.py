"""Per-group linear least-squares regression.

Spark aggregates each group to its means and covariances. Only the resulting small system of normal
equations is solved in Python, vectorized over a batch of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    least,
    pandas_udf,
    sqrt,
    stddev_pop,
    when,
)

from seriesprep.operators.lookup import Lookup
from seriesprep.session import materialize

# Relative singular value cutoff; directions with less variance are treated as collinear.
_RANK_TOLERANCE = 1e-12


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a linear regression for each group. Input rows must have no missing values.

    Returns ``n_rows``, ``intercept``, ``coefficients``, ``rmse`` and ``baseline_rmse`` (the error
    of always predicting the mean). Constant and collinear features get minimum-norm coefficients.
    """
    n_features = len(features)
    coefficients = col("coefficients")
    moments_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        stddev_pop(target).alias("baseline_rmse"),
        array(*map(avg, (*features, target))).alias("_means"),
        array(
            *(_covariance(a, b) for a in features for b in (*features, target))
        ).alias("_system"),
    )

    @pandas_udf("array<double>")
    def solve(systems: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _solve_normal_equations(
                    np.stack(systems).reshape(-1, n_features, n_features + 1)
                )
            )
        )

    mean_offset = sum(coefficients[i] * col("_means")[i] for i in range(n_features))
    models_df = moments_df.where(col("n_rows") >= min_rows).withColumn(
        "coefficients", solve("_system")
    )
    models_df = models_df.withColumn(
        "intercept", col("_means")[n_features] - mean_offset
    )
    model_lookup = Lookup.of(materialize(models_df.drop("_means", "_system")), keys)

    # Compute residuals per row; deriving them from moments loses precision for a near-exact fit.
    prediction = col("intercept") + sum(
        coefficients[i] * col(c) for i, c in enumerate(features)
    )
    rmse = sqrt(avg((col(target) - prediction) ** 2)).alias("rmse")
    rmse_df = model_lookup.attach(df, "inner").groupBy(*keys).agg(rmse)
    return model_lookup.attach(rmse_df).withColumn(
        "rmse", least("rmse", "baseline_rmse")
    )


def _covariance(x_col: str, y_col: str) -> Column:
    """Return the population covariance; exactly 0 for a constant column, to avoid rounding error."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return when(both_vary, covar_pop(*sorted((x_col, y_col)))).otherwise(0.0)


def _solve_normal_equations(systems: np.ndarray) -> np.ndarray:
    """Solve normal equations, given as a covariance matrix with the right-hand side appended."""
    systems = np.where(np.isfinite(systems), systems, 0.0)
    covariances = systems[:, :, :-1]
    rhs = systems[:, :, -1:]
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))[:, :, None]
    scales = np.where(stddevs > 0, stddevs, 1.0)
    correlations = covariances / scales / scales.transpose(0, 2, 1)
    inverses = np.linalg.pinv(correlations, _RANK_TOLERANCE, hermitian=True)
    return (inverses @ (rhs / scales) / scales)[:, :, 0]
