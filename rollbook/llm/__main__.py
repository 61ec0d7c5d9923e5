"""Run a corpus job on a folder of input tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.jobs import discover_jobs
from rollbook.llm import jobs
from rollbook.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m rollbook.llm", description=__doc__)
    parser.add_argument("job", choices=discover_jobs(jobs))
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or Spark's own settings name it",
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(arguments.master)
    discover_jobs(jobs)[arguments.job](spark, arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
