"""Jobs that merge the two raw sources: station reports and daily summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exists,
    inline,
    lit,
    nullif,
    to_date,
)
from pyspark.sql.types import StructType

from seriesprep.functions.times import STANDARD_TIME_FORMATS, parse_time_formats
from seriesprep.operators import merge
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.merge import STATION_DAY_KEYS
from seriesprep.operators.scaling import fill_missing_values
from seriesprep.session import materialize
from seriesprep.sources.csv_files import read_csv
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import Snapshot, save
from seriesprep.sources.tables import read_archive, read_table, schema_of
from seriesprep.weather import (
    DAILY_MEASUREMENTS,
    REPORT_MEASUREMENTS,
    STATION,
    SUMMARY_MEASUREMENTS,
)

# Maps each source table to its raw date string column.
DATE_TEXT_COLUMNS = {"station_reports": "date_text", "daily_summaries": "time_text"}

# Date formats that upstream providers are known to use.
KNOWN_DATE_FORMATS = (
    *STANDARD_TIME_FORMATS,
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "yyyy年MM月dd日",
)


def join_sources(reports: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join reports to summaries on station and exact timestamp, dropping invalid timestamps."""
    return merge.merge_on(
        merge.with_parsed_time(reports, "date_text"),
        merge.with_parsed_time(summaries, "time_text"),
        [STATION, "obs_time"],
    )


@dataclass(frozen=True)
class CsvSource:
    """One CSV input of a merge: its path, date column and accepted date formats (``layouts``).

    Types are inferred unless ``schema`` is given. Files are read in parallel splits unless they
    contain multiline values, which are auto-detected when ``free_text`` is None.
    """

    path: str
    time: str
    layouts: Sequence[str] = STANDARD_TIME_FORMATS
    schema: StructType | None = None
    free_text: bool | None = None

    def read(self, spark: SparkSession, time: str, layout: str) -> DataFrame:
        """Read rows with the parsed ``time`` and matched ``layout``; both null if parsing fails."""
        df = read_csv(spark, self.path, self.schema, (self.time,), self.free_text)
        parsed = inline(array(parse_time_formats(col(self.time), self.layouts)))
        df = df.select("*", parsed.alias(layout, "_time")).withColumn(
            self.time, col("_time")
        )
        return df.drop("_time").withColumnRenamed(self.time, time)


def merge_source_files(
    spark: SparkSession,
    reports_csv: str,
    summaries_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the report and summary CSV files and write the CSV snapshot ``merged``.

    Each source is read in parallel splits unless it contains multiline values.
    """
    output = Folder.for_output(spark, output_dir, "merge_sources")
    reports = read_csv(spark, reports_csv, schema_of("station_reports"), free_text=None)
    summaries = read_csv(
        spark, summaries_csv, schema_of("daily_summaries"), free_text=None
    )
    reports = reports.withColumn("remark", nullif("remark", lit("")))
    merged = join_sources(reports, summaries.drop("summary_id"))
    return save(merged, output, "merged", "csv", free_text=True)


def recover_source_dates(
    spark: SparkSession,
    reports_csv: str,
    summaries_csv: str,
    output_dir: str | None = None,
    report_layouts: Sequence[str] = KNOWN_DATE_FORMATS,
    summary_layouts: Sequence[str] = KNOWN_DATE_FORMATS,
) -> DataFrame:
    """Merge both sources using all known date formats and return the rows a strict merge drops.

    Writes all joined rows, with both formats, to ``merged``. See ``merge_csv`` for
    ``date_layouts``.
    """
    report_schema, summary_schema = map(schema_of, DATE_TEXT_COLUMNS)
    sources = {
        "report": CsvSource(reports_csv, "date_text", report_layouts, report_schema),
        "summary": CsvSource(
            summaries_csv, "time_text", summary_layouts, summary_schema
        ),
    }
    output = Folder.for_output(spark, output_dir, "recover_source_dates")
    merged = merge.merge_on(
        *_parse_sources_and_report_formats(sources, "obs_time", output),
        [STATION, "obs_time"],
    )
    format_cols = [f"{name}_layout" for name in sources]
    measurement_cols = (*REPORT_MEASUREMENTS, *SUMMARY_MEASUREMENTS)
    merged = merged.select(
        STATION, "obs_time", "summary_id", *format_cols, *measurement_cols
    )
    is_recovered = exists(
        array(*format_cols), lambda fmt: ~fmt.isin(*STANDARD_TIME_FORMATS)
    )
    return save(merged, output, "merged", "csv").where(is_recovered)


def merge_csv(
    spark: SparkSession,
    left: CsvSource,
    right: CsvSource,
    output_dir: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join any two CSV sources on ``keys`` and timestamp, and write the result to ``merged``.

    The timestamp column takes its name from ``left``. ``date_layouts`` holds row counts per source
    and date format; rows that match no format are dropped from the join. Raises ``ValueError`` if
    a non-empty source has no parseable date, since its formats must be misconfigured.
    """
    output = Folder.for_output(spark, output_dir, "merge_csv")
    parsed_dfs = _parse_sources_and_report_formats(
        {"left": left, "right": right}, left.time, output
    )
    counts = (
        Snapshot(output, "date_layouts").read().groupBy("source").agg(count("layout"))
    )
    if unparseable := sorted(
        source for source, n_formats in counts.collect() if not n_formats
    ):
        raise ValueError(
            f"no date fits the layouts of the {' and '.join(unparseable)} source"
        )
    merged = merge.merge_on(*parsed_dfs, [*keys, left.time]).drop(
        "left_layout", "right_layout"
    )
    return save(
        merged,
        output,
        "merged",
        "csv",
        free_text="string" in dict(merged.dtypes).values(),
    )


def _parse_sources_and_report_formats(
    sources: dict[str, CsvSource], time: str, output: Folder
) -> list[DataFrame]:
    """Parse each source once, adding ``<name>_layout``, and write counts to ``date_layouts``."""
    parsed_dfs, counts = [], []
    for name, source in sources.items():
        parsed_dfs.append(
            materialize(source.read(output.spark, time, f"{name}_layout"))
        )
        group_cols = lit(name).alias("source"), col(f"{name}_layout").alias("layout")
        counts.append(
            parsed_dfs[-1].groupBy(*group_cols).agg(count("*").alias("n_rows"))
        )
    save(counts[0].union(counts[1]), output, "date_layouts", "csv")
    return parsed_dfs


def source_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings the merge would reject in either source, for providers to fix."""
    reports, summaries = (
        merge.count_rejected_dates(
            read_table(spark, data_dir, table), [STATION], date_col
        ).select(lit(table).alias("source_table"), "*")
        for table, date_col in DATE_TEXT_COLUMNS.items()
    )
    return reports.unionByName(summaries)


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per station that the exact-timestamp join drops or duplicates."""
    reports, summaries = (
        merge.with_parsed_time(read_table(spark, data_dir, table), date_col)
        for table, date_col in DATE_TEXT_COLUMNS.items()
    )
    return merge.audit_join_cardinality(
        {"reports": reports, "summaries": summaries}, STATION, "obs_time"
    )


def daily_rollup_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join daily report averages to each day's latest summary and write ``merged_days``.

    Unlike the exact-timestamp join, this includes non-midnight reports and avoids join fan-out.
    """
    output = Folder.for_output(spark, output_dir, "daily_rollup_merge")
    reports = merge.with_parsed_day(
        read_table(spark, data_dir, "station_reports"), "date_text"
    )
    daily_means = reports.groupBy(*STATION_DAY_KEYS).agg(
        count("*").alias("n_reports"),
        *(avg(name).alias(name) for name in REPORT_MEASUREMENTS),
    )
    merged = daily_means.join(
        _read_current_summaries(spark, data_dir), list(STATION_DAY_KEYS)
    )
    return save(merged, output, "merged_days")


def fill_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the archive's missing daily measurements from the same day's latest summary."""
    fill_cols = {name: f"_donated_{name}" for name in DAILY_MEASUREMENTS}
    summaries = _read_current_summaries(spark, data_dir).withColumnsRenamed(fill_cols)
    n_summaries = read_table(spark, data_dir, "daily_summaries").count()
    joined = Lookup.bounded(summaries, STATION_DAY_KEYS, n_summaries).attach(
        read_archive(spark, data_dir, DAILY_MEASUREMENTS), obs_day=to_date("obs_time")
    )
    fill_values = {name: col(fill_col) for name, fill_col in fill_cols.items()}
    return fill_missing_values(joined, fill_values).drop(*fill_cols.values())


def _read_current_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = merge.with_parsed_day(
        read_table(spark, data_dir, "daily_summaries"), "time_text"
    )
    return merge.current_summaries(summaries).select(
        *STATION_DAY_KEYS, *DAILY_MEASUREMENTS
    )
