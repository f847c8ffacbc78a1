"""Batch preprocessing of uploaded CSV files, each handled independently with its own schema.

Because schemas differ, validation, outlier repair and imputation run in long format: one row per
cell and one series per file column. The key features are then pivoted back to wide format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    bool_or,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    first,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from seriesprep.functions.csv_text import is_decimal
from seriesprep.functions.missing import is_sparse
from seriesprep.operators import climate, outliers, profile, scaling, sequences
from seriesprep.operators.features import build_features, get_derived_feature_names
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.report import rain_summary, sequence_count
from seriesprep.operators.skew import get_top_n_rows
from seriesprep.series import Series
from seriesprep.session import materialize, get_checkpoint_dir
from seriesprep.sources import uploads
from seriesprep.sources.folders import Folder, CreatedPathTracker
from seriesprep.sources.snapshots import save, save_snapshots
from seriesprep.sources.tables import read_table
from seriesprep.weather import (
    KEY_FEATURES,
    LOAD_SPARSE_PERCENT,
    PREDICTORS,
    RAIN,
    SEQUENCE_LENGTH,
)

# Strings that represent a missing value in the uploaded files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

_FILE, _DATE = "file_id", "date"
_FILE_COLUMN_KEYS = (_FILE, "column_name")
_FILE_SERIES = Series((_FILE,), _DATE, ("row_no",))
_COLUMN_SERIES = Series(_FILE_COLUMN_KEYS, _DATE, ("row_no",))
_N_WETTEST = 5


class _FeatureEligibility:
    """Determines which features a file is eligible for, based on its available predictors."""

    def __init__(self, rows: DataFrame):
        all_features = {*KEY_FEATURES, *get_derived_feature_names(rows, KEY_FEATURES)}
        self._needing = {}
        for predictor in PREDICTORS:
            remaining = [name for name in KEY_FEATURES if name != predictor]
            self._needing[predictor] = all_features - {
                *remaining,
                *get_derived_feature_names(rows.drop(predictor), remaining),
            }

    @staticmethod
    def mark(rows: DataFrame) -> DataFrame:
        """Add ``_lacking``, a bitmask of the predictors missing from the row's file."""
        missing_flags = (~map_contains_key("numbers", name) for name in PREDICTORS)
        bits = (flag.cast("int") * 2**bit for bit, flag in enumerate(missing_flags))
        return rows.withColumn("_lacking", sum(bits))

    def keep(self, names: Sequence[str], features: Column) -> Column:
        """Filter an array aligned with ``names`` to the features a marked row is eligible for."""
        required_masks = lit(list(map(self._needs, names)))
        missing_mask = F.col("_lacking")
        eligible = F.filter(
            features, lambda _, i: required_masks[i].bitwiseAND(missing_mask) == 0
        )
        return when(missing_mask == 0, features).otherwise(eligible)

    def _needs(self, name: str) -> int:
        return sum(
            2**bit for bit, col in enumerate(PREDICTORS) if name in self._needing[col]
        )


def prepare_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``prepare_files`` on the ``csv_uploads`` table.

    Returns each written sequence's label and ``last_step``, the key features of its latest row.
    """
    output = Folder.for_output(spark, output_dir, "prepare_delivered_files")
    sequences_df = prepare_files(read_table(spark, data_dir, "csv_uploads"), output)
    n_key_features = size(array_intersect("feature_names", lit(list(KEY_FEATURES))))
    last_step = F.slice(element_at("sequence", -1), 1, n_key_features).alias(
        "last_step"
    )
    return sequences_df.select(_FILE, "row_no", "label_time", last_step, "label")


def prepare_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run ``prepare_files`` on a CSV directory. ``file_names`` maps names to ``file_id``."""
    files = uploads.read_csv_folder(spark, input_dir)
    output = Folder(spark, output_dir)
    save_snapshots(output, {"file_names": files.drop("csv_text")})
    return prepare_files(files, output)


def prepare_files(files: DataFrame, output: Folder) -> DataFrame:
    """Load, repair, mean-impute and featurize each file, then build and return its sequences.

    Sparse columns are dropped per file. A file is rejected if it then has no date or rainfall
    column, or if it has extra fields, an invalid date or a non-numeric key feature. Rows that
    still have a missing value in any column are dropped.

    ``features`` stores each row's retained columns and the features derivable from them in the
    ``numbers`` and ``texts`` maps. ``sequences`` includes ``feature_names``. ``reports`` lists the
    rejected files and, per file, the dropped columns, input statistics, top rainfall extremes and
    a summary.
    """
    path_tracker = CreatedPathTracker()
    scratch = path_tracker.new(
        Folder(output.spark, get_checkpoint_dir(output.spark)), "cells"
    )
    try:
        return save_snapshots(output, _build_output_tables(files, scratch))[0]
    finally:
        path_tracker.discard(scratch)


def _build_output_tables(files: DataFrame, scratch: Folder) -> dict[str, DataFrame]:
    """Build the output tables, keyed by name with ``sequences`` first.

    The cell tables are long, narrow and read several times, so they are staged in ``scratch`` in a
    columnar format.
    """
    cells = uploads.split_cells(files).replace(list(NULL_MARKERS), None, "cell")
    cells = save(cells, scratch, "delivered")
    columns = materialize(_describe_columns(cells))
    file_status = materialize(
        files.select(_FILE).join(_validate_files(columns), _FILE, "left")
    )
    accepted = file_status.where("is_accepted").select(
        _FILE, "n_rows", "numeric_columns", "n_columns"
    )
    columns = columns.join(accepted, _FILE, "semi")
    retained_columns = Lookup.of(
        columns.where("NOT dropped").select(*_FILE_COLUMN_KEYS, "is_numeric"),
        _FILE_COLUMN_KEYS,
    )
    value = when(F.col("is_numeric"), F.col("cell").try_cast("double"))
    typed_cols = {"value": value, "text": when(~F.col("is_numeric"), F.col("cell"))}
    cells = retained_columns.attach(cells, "inner").withColumns(typed_cols)
    cells = save(
        cells.select(*_COLUMN_SERIES.identity, "is_numeric", *typed_cols),
        scratch,
        "kept",
    )

    dated_cells = cells.dropna(subset=_DATE)
    column_series = _COLUMN_SERIES.measured(dated_cells)
    imputed = _repair_and_impute(dated_cells, column_series, scratch)
    # A row's cells are spread across partitions, so map-side aggregation would gain nothing.
    pivoted = _pivot_cells(column_series.sizes.distribute(imputed, [_FILE, "row_no"]))
    rows = materialize(_FeatureEligibility.mark(pivoted))
    series = _FILE_SERIES.measured(rows)
    flagged = materialize(climate.flag_extremes(rows, series).drop("fence"))
    features = materialize(build_features(flagged, series).where("is_complete"))
    derived_cols = features.drop(*flagged.columns).columns
    eligibility = _FeatureEligibility(rows)
    entries = _feature_map_entries(
        features, [*KEY_FEATURES, *derived_cols], eligibility
    )
    map_cols = [
        map_from_arrays(*arrays).alias(name) for name, arrays in entries.items()
    ]

    extremes = flagged.where("is_extreme_rainfall").select(*series.identity, RAIN)
    rank_order = [desc(RAIN), *series.order]
    loaded = cells.where("is_numeric").select(
        _FILE, F.col("column_name").alias("name"), "value"
    )
    loaded = profile.describe(loaded, ["value"], [_FILE, "name"]).drop("column_name")
    return {
        "sequences": _build_file_sequences(features, series, eligibility),
        "features": features.select(
            _FILE, "row_no", _DATE, "is_extreme_rainfall", *map_cols
        ),
        "reports/rejected_files": _get_rejected_files(file_status),
        "reports/dropped_columns": columns.where("dropped").select(
            *_FILE_COLUMN_KEYS, "n_missing"
        ),
        "reports/loaded_values": loaded.withColumnRenamed("name", "column_name"),
        "reports/wettest_extremes": get_top_n_rows(
            extremes, [_FILE], rank_order, _N_WETTEST, "rank"
        ),
        "reports/summary": _build_file_summary(accepted, features, entries),
    }


def _describe_columns(cells: DataFrame) -> DataFrame:
    cell = F.col("cell")
    n_missing = count_if(isnull("cell"))
    is_bad_date = (F.col("column_name") == _DATE) & cell.isNotNull() & isnull(_DATE)
    return cells.groupBy(*_FILE_COLUMN_KEYS).agg(
        count("*").alias("n_rows"),
        n_missing.alias("n_missing"),
        is_sparse(n_missing, count("*"), LOAD_SPARSE_PERCENT).alias("dropped"),
        (count_if(~is_decimal(cell)) == 0).alias("is_numeric"),
        bool_or(is_bad_date).alias("has_bad_date"),
        bool_or("has_surplus").alias("has_surplus"),
    )


def _validate_files(columns: DataFrame) -> DataFrame:
    name = F.col("column_name")
    is_retained = ~F.col("dropped")
    is_numeric = F.col("is_numeric")
    reason = (
        when(bool_or("has_surplus"), "too_many_fields")
        .when(bool_or("has_bad_date"), "bad_date")
        .when(~bool_or(is_retained & (name == _DATE)), "no_date")
        .when(~bool_or(is_retained & (name == RAIN)), "no_rain")
        .when(
            bool_or(is_retained & name.isin(*KEY_FEATURES) & ~is_numeric), "bad_number"
        )
    )
    return columns.groupBy(_FILE).agg(
        reason.alias("reason"),
        reason.isNull().alias("is_accepted"),
        F.max("n_rows").alias("n_rows"),
        count_if(is_retained).alias("n_columns"),
        sort_array(collect_list(when(is_retained & is_numeric, name))).alias(
            "numeric_columns"
        ),
    )


def _get_rejected_files(file_status: DataFrame) -> DataFrame:
    rejected = file_status.where("is_accepted IS NOT TRUE")
    return rejected.select(_FILE, coalesce("reason", lit("no_rows")).alias("reason"))


def _repair_and_impute(cells: DataFrame, series: Series, scratch: Folder) -> DataFrame:
    """Repair outliers in ``value``, except for rainfall, and mean-impute nulls where possible.

    Text cells skip the repair, and only null cells are joined to the means. Rainfall passes through
    the repair unchanged so that its mean is also summed in date order.
    """
    numeric_df = cells.where("is_numeric").select(*series.identity, "value")
    text_df = cells.where("NOT is_numeric").select(*series.identity, "text")
    is_rain = F.col("column_name") == RAIN
    is_missing = isnull("value")
    numeric_df = numeric_df.withColumn("repaired", when(~is_rain, F.col("value")))
    numeric_df = outliers.repair_outliers(numeric_df, series, ["repaired"])
    value = coalesce("repaired", "value").alias("value")
    numeric_df = save(numeric_df.select(*series.identity, value), scratch, "repaired")
    means = scaling.fit_scalers(numeric_df, series, ["value"])
    imputed = scaling.fill_with_means(
        numeric_df.where(is_missing), means, ["value"]
    ).drop("n_filled")
    return (
        numeric_df.where(~is_missing)
        .unionByName(imputed)
        .unionByName(text_df, allowMissingColumns=True)
    )


def _pivot_cells(cells: DataFrame) -> DataFrame:
    """Pivot to one row per CSV record. Absent key features are 0 and omitted from the outputs."""

    def collect_map(field: str) -> Column:
        entry = when(isnotnull(field), struct("column_name", field))
        return map_from_entries(sort_array(collect_list(entry)))

    rows = cells.groupBy(*_FILE_SERIES.identity).agg(
        collect_map("value").alias("numbers"),
        collect_map("text").alias("texts"),
        bool_and(isnotnull("value") | isnotnull("text")).alias("is_complete"),
    )
    return rows.withColumns(
        {name: zeroifnull(F.col("numbers")[name]) for name in KEY_FEATURES}
    )


def _feature_map_entries(
    features: DataFrame, names: Sequence[str], eligibility: _FeatureEligibility
) -> dict[str, tuple[Column, Column]]:
    """Return key and value arrays for both feature maps; scaled key features replace raw ones."""

    def merge_entries(map_col: str, feature_cols: list[str]) -> tuple[Column, Column]:
        passthrough = map_filter(map_col, lambda name, _: ~name.isin(feature_cols))
        return (
            concat(
                map_keys(passthrough), eligibility.keep(feature_cols, lit(feature_cols))
            ),
            concat(
                map_values(passthrough),
                eligibility.keep(feature_cols, array(*feature_cols)),
            ),
        )

    dtypes = dict(features.dtypes)
    return {
        "numbers": merge_entries(
            "numbers", [name for name in names if dtypes[name] != "string"]
        ),
        "texts": merge_entries(
            "texts", [name for name in names if dtypes[name] == "string"]
        ),
    }


def _build_file_sequences(
    features: DataFrame, series: Series, eligibility: _FeatureEligibility
) -> DataFrame:
    names = sequences.get_step_columns(features)
    step = eligibility.keep(names, array(*names)).alias("step")
    steps = features.select(*series.identity, RAIN, step, "_lacking")
    sequences_df = sequences.build_sequences(steps, series, "step", extra=["_lacking"])
    with_names = sequences_df.withColumn(
        "feature_names", eligibility.keep(names, lit(names))
    ).drop("_lacking")
    return with_names.withColumnRenamed("label_row_no", "row_no").withMetadata(
        "sequence", {}
    )


def _build_file_summary(
    accepted: DataFrame, features: DataFrame, entries: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Summarize each file's input and output shapes, numeric columns and scaled rainfall."""
    numeric_names = entries["numbers"][0]
    text_names = entries["texts"][0]
    step_names = array_intersect(
        numeric_names, lit(sequences.get_step_columns(features))
    )
    first_values = (first(name).alias(name) for name in (*entries, "_lacking"))
    per_file = features.groupBy(_FILE).agg(
        count("*").alias("n_feature_rows"), *first_values
    )
    shapes = per_file.select(
        _FILE,
        "n_feature_rows",
        (size(numeric_names) + size(text_names)).alias("n_features"),
        sequence_count(F.col("n_feature_rows"), SEQUENCE_LENGTH).alias("n_sequences"),
        size(step_names).alias("step_width"),
        numeric_names.alias("numeric_features"),
    )
    rain_stats = rain_summary(features, [_FILE])
    summary = accepted.join(shapes, _FILE, "left").join(rain_stats, _FILE, "left")
    return summary.fillna(0, ["n_feature_rows", "n_sequences", "n_values", "n_extreme"])
