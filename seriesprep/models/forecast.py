"""One-step-ahead rain forecast models, shared across all stations.

Both are generalised linear models on features from the last 14 rows: logistic regression for the
probability of rain and Poisson regression for the amount. Neither uses station identity, so they
apply to new stations without retraining.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    lead,
    lit,
    log1p,
    row_number,
    stddev_pop,
    struct,
    zeroifnull,
)

from seriesprep.functions.frames import lag_diff, trailing_window
from seriesprep.functions.statistics import (
    EXTREME_IQR_MULTIPLIER,
    EPSILON,
    QUARTILES,
    clip,
    lower_fence,
    upper_fence,
)
from seriesprep.functions.weather import clamp_negative
from seriesprep.operators.blocks import with_window_columns
from seriesprep.operators.columns import aliased
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.series import Series
from seriesprep.session import materialize
from seriesprep.sources.folders import Folder
from seriesprep.weather import PREDICTORS, RAIN, SEQUENCE_LENGTH

Ranges = Mapping[str, Sequence[float]]

# Pressure changes are clipped to this fraction of the valid pressure range.
_SWING_SHARE = 0.25
_UNBOUNDED_RANGE = (-math.inf, math.inf)
_SHORT_WINDOW_ROWS = 3
_MODEL_FILE = "model.json"


def fit_ranges(df: DataFrame) -> Ranges:
    """Compute each predictor's clipping range in its original units: Q1 - 3 IQR to Q3 + 3 IQR.

    Predictors with zero IQR are omitted, since clipping would make them constant.
    """
    quantile_specs = {name: QuantileSpec(col(name), QUARTILES) for name in PREDICTORS}
    fences = (
        array(
            lower_fence(col(name), EXTREME_IQR_MULTIPLIER),
            upper_fence(col(name), EXTREME_IQR_MULTIPLIER),
        )
        for name in PREDICTORS
    )
    bounds_row = (
        aggregate_with_quantiles(df, (), quantile_specs).select(*fences).first()
    )
    return {
        name: bounds
        for name, bounds in zip(PREDICTORS, bounds_row)
        if bounds[0] != bounds[1]
    }


def with_signals(df: DataFrame, series: Series, ranges: Ranges) -> DataFrame:
    """Add the ``signals`` feature struct, ``has_history`` and ``next_prcp`` to complete rows.

    Features use the current row and up to 13 preceding rows; ``has_history`` is true if all 13
    exist. Predictors are clipped to ``ranges`` so that error codes such as 999.9 cannot distort
    the model. Rain is the target and has no upper bound; negative rain is treated as zero.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "signals": struct(*aliased(_build_signals(window, ranges))),
            "has_history": row_number().over(window) >= SEQUENCE_LENGTH,
            "next_prcp": lead(RAIN).over(window),
        }

    rain = clamp_negative(col(RAIN))
    clipped = df.withColumns(
        {f"_{c}": clip(col(c), *ranges.get(c, _UNBOUNDED_RANGE)) for c in PREDICTORS}
    )
    clipped = clipped.withColumns(
        {"_wet": (rain > 0).cast("double"), "_log": log1p(rain)}
    )
    windowed = with_window_columns(
        clipped, series, build_columns, back=SEQUENCE_LENGTH - 1, ahead=1
    )
    return windowed.select(*df.columns, "signals", "has_history", "next_prcp")


def _build_signals(window: WindowSpec, ranges: Ranges) -> dict[str, Column]:
    short_window = trailing_window(window, _SHORT_WINDOW_ROWS)
    long_window = trailing_window(window, SEQUENCE_LENGTH)
    pressure, (lower, upper) = col("_p"), ranges.get("p", _UNBOUNDED_RANGE)
    change_bounds = _SWING_SHARE * (lower - upper), _SWING_SHARE * (upper - lower)
    return {
        "temperature": col("_t"),
        "wind": col("_ff10"),
        "humidity": col("_u"),
        "humidity_change": zeroifnull(lag_diff(col("_u"), window)),
        "usual_humidity": avg("_u").over(long_window),
        "pressure": pressure,
        "pressure_change": clip(zeroifnull(lag_diff(pressure, window)), *change_bounds),
        "pressure_anomaly": clip(
            pressure - avg(pressure).over(long_window), *change_bounds
        ),
        "wet": col("_wet"),
        "recently_wet": avg("_wet").over(short_window),
        "usually_wet": avg("_wet").over(long_window),
        "log_rain": col("_log"),
        "recent_log_rain": avg("_log").over(short_window),
        "usual_log_rain": avg("_log").over(long_window),
    }


@dataclass(frozen=True)
class RainModel:
    """A fitted GLM with a ``centre``, ``scale`` and ``weight`` for each feature.

    ``ranges`` holds the clipping ranges used in training, which must also be used for inference.
    """

    family: str
    ranges: Ranges
    intercept: float
    terms: dict[str, dict[str, float]]

    @classmethod
    def fit_chance(cls, train_df: DataFrame, ranges: Ranges) -> RainModel:
        """Fit a logistic model of next-row rain probability on ``with_signals`` output."""
        return cls._fit(
            train_df, (col("next_prcp") > 0).cast("double"), "binomial", ranges
        )

    @classmethod
    def fit_amount(cls, train_df: DataFrame, ranges: Ranges) -> RainModel:
        """Fit a Poisson model of next-row rainfall in millimetres on ``with_signals`` output."""
        return cls._fit(train_df, clamp_negative(col("next_prcp")), "poisson", ranges)

    @classmethod
    def load(cls, folder: Folder) -> RainModel:
        """Load a saved model from a folder."""
        return cls(**folder.read_json(_MODEL_FILE))

    def save(self, folder: Folder) -> None:
        """Save the model and its scaling parameters."""
        folder.write_json(_MODEL_FILE, asdict(self))

    def prediction(self) -> Column:
        """Return the predicted probability or rainfall for ``with_signals`` output."""
        effects = (
            _standardize(name, term) * term["weight"]
            for name, term in self.terms.items()
        )
        score = sum(effects, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.family == "binomial" else exp(score)

    @classmethod
    def _fit(
        cls, train_df: DataFrame, label: Column, family: str, ranges: Ranges
    ) -> RainModel:
        labelled = materialize(
            train_df.select("signals", label.alias("label")).dropna()
        )
        feature_names = labelled.schema["signals"].dataType.names
        stat_exprs = (_centre_and_scale(col("signals")[name]) for name in feature_names)
        label_stats, *feature_stats = labelled.agg(
            _centre_and_scale(col("label")), *stat_exprs
        ).first()
        terms = {
            name: row.asDict()
            for name, row in zip(feature_names, feature_stats)
            if row.scale > EPSILON
        }
        if not terms or label_stats.scale <= EPSILON:
            return cls(family, ranges, _constant_score(label_stats.centre, family), {})
        features = array_to_vector(
            array(*(_standardize(name, term) for name, term in terms.items()))
        )
        estimator = GeneralizedLinearRegression(family=family, regParam=1e-6, tol=1e-3)
        model = estimator.fit(labelled.select(features.alias("features"), "label"))
        for term, weight in zip(terms.values(), model.coefficients, strict=True):
            term["weight"] = float(weight)
        return cls(family, ranges, model.intercept, terms)


def _centre_and_scale(value: Column) -> Column:
    mean = zeroifnull(avg(value))
    stddev = zeroifnull(stddev_pop(value))
    return struct(mean.alias("centre"), stddev.alias("scale"))


def _standardize(name: str, term: dict[str, float]) -> Column:
    return (col("signals")[name] - term["centre"]) / term["scale"]


def _constant_score(mean: float, family: str) -> float:
    """Return the intercept that predicts ``mean``, used if the label or all features are constant."""
    denominator = max(1 - mean, EPSILON) if family == "binomial" else 1.0
    return math.log(max(mean, EPSILON) / denominator)
