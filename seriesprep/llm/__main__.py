"""Run a corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriesprep.llm import jobs
from seriesprep.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_leaks,
        jobs.curriculum_mix,
        jobs.embedding_groups,
        jobs.formatted_chats,
        jobs.predicted_languages,
        jobs.repeated_passages,
        jobs.simhash_groups,
        jobs.text_scores,
        jobs.token_counts,
        jobs.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus job, creating a Spark session if none is given."""
    parser = ArgumentParser(prog="seriesprep.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("data", help="the folder of tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    _JOBS[options.job](spark or build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
