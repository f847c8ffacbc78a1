"""Prepare weather time series for rainfall forecasting."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from seriesprep import weather
from seriesprep.functions.times import STANDARD_TIME_FORMATS
from seriesprep.models.generative import GanSettings
from seriesprep.operators.features import FeatureSettings
from seriesprep.plans import deliveries, merging, per_file, preparation, profiling
from seriesprep.plans.catalog import JOBS
from seriesprep.plans.runner import Preparation
from seriesprep.plans.stages import STAGES, Settings
from seriesprep.series import Series
from seriesprep.session import build_session
from seriesprep.sources.folders import Folder
from seriesprep.sources.inputs import read_input
from seriesprep.sources.snapshots import Snapshot, save
from seriesprep.sources.uploads import read_delivery_folder
from seriesprep.streaming.catalog import STREAMS


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seriesprep").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Turn a merged table into features, labelled sequences and a report."""
    names = list(STAGES)
    preparation.prepare(
        spark,
        options.input,
        options.output,
        _build_settings(options),
        schema=StructType.fromDDL(options.schema) if options.schema else None,
        free_text=options.multiline,
        stages=names[: names.index(options.until) + 1],
        resume=options.resume,
    )


def _prepare_each(spark: SparkSession, options: Namespace) -> None:
    """Prepare every CSV file of a folder on its own, with whatever columns it has."""
    per_file.prepare_folder(spark, options.input, options.output)


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Run one stage from the snapshot that the stage before it left in the output folder."""
    Preparation(Folder(spark, options.output), _build_settings(options)).run_stage(
        options.name
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Join two CSV sources on their dates, and count the rows read in each layout or dropped."""
    left = merging.CsvSource(options.left, options.left_time, options.left_layouts)
    right = merging.CsvSource(options.right, options.right_time, options.right_layouts)
    merging.merge_csv(spark, left, right, options.output, options.keys)
    Snapshot(Folder(spark, options.output), "date_layouts").read().show(truncate=False)


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Describe the columns of a table, and write the rows without the sparse columns."""
    rows = read_input(spark, options.input, free_text=options.multiline)
    output = Folder(spark, options.output)
    profiling.describe_table(rows, output).show(len(rows.columns), truncate=False)
    profiling.prune(rows, output, options.sparse_percent).show(
        len(rows.columns), truncate=False
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of delivered CSV files, each by its own header."""
    files = read_delivery_folder(spark, options.input)
    deliveries.load_uploads(files, Folder(spark, options.output))


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a folder of tables, and save what it returns as ``result``."""
    result = JOBS[options.name].run(spark, options.data, options.output)
    save(result, Folder(spark, options.output), "result").show()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have landed in a folder, once or at an interval."""
    output = Folder(spark, options.output)
    landing = Folder(spark, options.landing)
    job, stream = STREAMS[options.name].build(output, landing, options.data)
    job.start(stream, options.every).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="seriesprep", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *paths: str, names: Sequence[str] = ()) -> ArgumentParser:
        title = command.__name__.lstrip("_").replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(title, help=text, description=text)
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    prepare = _add_settings_arguments(add(_prepare, "input", "output"))
    prepare.add_argument(
        "--schema", help="the columns as DDL; without it, types are inferred"
    )
    prepare.add_argument(
        "--until", choices=STAGES, default="report", help="the last stage to run"
    )
    prepare.add_argument(
        "--resume", action="store_true", help="keep finished snapshots"
    )
    _add_settings_arguments(
        add(_stage, "output", names=[n for n, stage in STAGES.items() if stage.source])
    )

    merge = add(_merge, "left", "right", "output")
    merge.add_argument(
        "--keys", nargs="*", default=[], help="further columns that must agree"
    )
    for side, time in (("left", "date"), ("right", "time")):
        merge.add_argument(f"--{side}-time", default=time)
        merge.add_argument(
            f"--{side}-layouts",
            nargs="+",
            default=STANDARD_TIME_FORMATS,
            help="such as yyyy/M/d",
        )

    profile = add(_profile, "input", "output")
    profile.add_argument(
        "--sparse-percent", type=float, default=weather.PRUNE_SPARSE_PERCENT
    )
    for reader in (prepare, profile):
        reader.add_argument(
            "--multiline", action="store_true", help="CSV values may span lines"
        )

    add(_load, "input", "output")
    add(_prepare_each, "input", "output")
    add(_job, "data", "output", names=sorted(JOBS))

    stream = add(_stream, "landing", "output", names=sorted(STREAMS))
    stream.add_argument(
        "--data", help="the folder of tables, for streams that use the archive"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    return parser


def _add_settings_arguments(parser: ArgumentParser) -> ArgumentParser:
    add = parser.add_argument
    add("--keys", nargs="*", default=[], help="the columns that tell series apart")
    add("--time", default="date", help="the time column (default: date)")
    add(
        "--time-pattern",
        help="a Spark datetime pattern, if times are not written as ISO dates",
    )
    add(
        "--tiebreak",
        nargs="+",
        default=["row_no"],
        help="orders equal times (default: row order)",
    )
    add("--sparse-percent", type=float, default=weather.LOAD_SPARSE_PERCENT)
    add("--clamp-rain", action="store_true", help="set negative rainfall to 0 for good")
    add("--imputer", choices=("gan", "mean"), default="gan")
    add(
        "--steps",
        type=int,
        default=GanSettings.steps,
        help="training steps of each network",
    )
    add("--seed", type=int, default=GanSettings.seed)
    add(
        "--physical-units",
        action="store_true",
        help="classify rain and comfort before scaling",
    )
    add(
        "--drop-gaps",
        action="store_true",
        help="drop feature rows with a gap in any column",
    )
    add(
        "--diagnostics",
        action="store_true",
        help="also report loaded values and wettest extremes",
    )
    add("--sequence-length", type=int, default=weather.SEQUENCE_LENGTH)
    add(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="of the snapshots",
    )
    return parser


def _build_settings(options: Namespace) -> Settings:
    gan = GanSettings(steps=options.steps, seed=options.seed)
    features = FeatureSettings(
        physical_units=options.physical_units, drop_gaps=options.drop_gaps
    )
    return Settings(
        series=Series(tuple(options.keys), options.time, tuple(options.tiebreak)),
        time_pattern=options.time_pattern,
        sparse_percent=options.sparse_percent,
        clamp_rain=options.clamp_rain,
        gan=gan if options.imputer == "gan" else None,
        features=features,
        sequence_length=options.sequence_length,
        snapshot_format=options.format,
        diagnostics=options.diagnostics,
    )
