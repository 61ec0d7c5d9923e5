"""The ``rollbook`` command: constrained, repeatable table loading and ordered reporting on Apache Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook import application
from rollbook.jobs import CONTINUOUS_JOBS, JOB_MODULES, JOBS, discover_jobs
from rollbook.operators.constraints import ConstraintViolation
from rollbook.plans.reports import write_user_report
from rollbook.session import get_session
from rollbook.sources.jdbc import DatabaseUnavailable
from rollbook.sources.tables import CommitConflict, Location, TableExists, TableNotFound
from rollbook.sources.views import read_all, register_views
from rollbook.streaming.inbox import MAX_MICRO_BATCH_BYTES, read_inbox, thin_repeats

PREVIEW_ROWS = 20

_HANDLED_ERRORS = (
    AnalysisException,
    CommitConflict,
    ConstraintViolation,
    DatabaseUnavailable,
    TableExists,
    TableNotFound,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _jobs:
        _jobs()
        return 0
    if arguments.command is _run and (
        unused := _get_provided_options(arguments).keys()
        - _get_job_parameters(arguments.job)
    ):
        parser.error(f"{arguments.job} takes no --{min(unused)}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        arguments.command(
            SparkSession.getActiveSession() or get_session(arguments.master), arguments
        )
    except _HANDLED_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _jobs() -> None:
    """List the jobs that the run command offers."""
    lines = []
    for module in JOB_MODULES:
        lines += [
            _get_doc_summary(module),
            *(
                f"  {name:<30} {_get_doc_summary(job)}"
                for name, job in discover_jobs(module).items()
            ),
            "",
        ]
    print("\n".join(lines), end="")


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job on a folder of input tables."""
    options = _get_provided_options(arguments)
    if "now" in _get_job_parameters(arguments.job):
        options.setdefault("now", None)
    _write_or_show(
        JOBS[arguments.job](spark, arguments.data, **options), arguments.output
    )


def _start(spark: SparkSession, arguments: Namespace) -> None:
    """Set up the visit log and the registry unless they exist, and load the waiting offers."""
    application.start(spark, application.Settings(arguments.data, arguments.location))


def _visit(spark: SparkSession, arguments: Namespace) -> None:
    """Log one visit, and print its receipt, the log's total and the latest visits."""
    print(
        "\n".join(
            application.log_visit(Location(spark, arguments.location), arguments.host)
        )
    )


def _users(spark: SparkSession, arguments: Namespace) -> None:
    """Register the given users, write the registry as a text report, and print how that starts."""
    home = Location(spark, arguments.location)
    lines = write_user_report(home, application.add_users(home, arguments.user).table)
    print("\n".join(row["line"] for row in lines.orderBy("line_no").take(PREVIEW_ROWS)))


def _pages(spark: SparkSession, arguments: Namespace) -> None:
    """Bring the registry's HTML pages up to date."""
    site = application.publish_users(Location(spark, arguments.location))
    print(f"Pages in {site.path}/pages: {site.page_count}")


def _follow(spark: SparkSession, arguments: Namespace) -> None:
    """Run a continuous job on the Parquet files that arrive under LOCATION/inbox/<feed>."""
    home = Location(spark, arguments.location)
    job, feeds = CONTINUOUS_JOBS[arguments.job]
    streams = [read_inbox(home, feed, arguments.max_bytes) for feed in feeds]
    if arguments.thin_repeats:
        streams = [thin_repeats(stream) for stream in streams]
    job(
        *streams, home, {"availableNow": True} if arguments.once else None
    ).awaitTermination()


def _tables(spark: SparkSession, arguments: Namespace) -> None:
    """List the tables at a location with their row counts."""
    for name, rows in read_all(Location(spark, arguments.location)).items():
        print(f"{name}\t{rows.count()}")


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Merge what many small loads wrote, and list the folders that no table needs any longer."""
    home = Location(spark, arguments.location)
    for table in map(home.open, home.table_names()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Query the tables at a location with Spark SQL."""
    register_views(Location(spark, arguments.location))
    _write_or_show(spark.sql(arguments.query), arguments.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollbook", description=_get_doc_summary(sys.modules[__name__])
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or Spark's own settings name it",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, needs_location: bool = True) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__[1:],
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        added.set_defaults(command=function)
        if needs_location:
            added.add_argument(
                "--location",
                required=True,
                help="the folder that holds the stored tables",
            )
        return added

    command(_jobs, needs_location=False)
    run = command(_run, needs_location=False)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--location",
        help="where the job writes; by default a new folder under spark.checkpoint.dir",
    )
    run.add_argument(
        "--now",
        type=instant,
        help="the load time with its zone offset; by default the clock",
    )
    start = command(_start)
    command(_visit).add_argument(
        "--host", help="the visiting host; by default this machine"
    )
    command(_users).add_argument(
        "user", nargs="*", type=user, metavar="NAME,EMAIL,[AGE]"
    )
    command(_pages)
    follow = command(_follow)
    follow.add_argument("job", choices=CONTINUOUS_JOBS)
    follow.add_argument(
        "--once",
        action="store_true",
        help="stop after catching up with what has arrived",
    )
    follow.add_argument(
        "--max-bytes",
        type=int,
        default=MAX_MICRO_BATCH_BYTES,
        help="how much input one delivery may hold",
    )
    follow.add_argument(
        "--thin-repeats",
        action=BooleanOptionalAction,
        default=True,
        help="guard against a sender that floods one row",
    )
    command(_tables)
    command(_compact)
    sql = command(_sql)
    sql.add_argument("query")
    for reads_input in (run, start):
        reads_input.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
    for has_result in (run, sql):
        has_result.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default it is previewed",
        )
    return parser


def user(text: str) -> tuple[str, str, int | None]:
    """``NAME,EMAIL,AGE``. The name may hold commas and the age may be empty."""
    name, email, age = text.rsplit(",", 2)
    return name, email, int(age) if age else None


def instant(text: str) -> datetime:
    """An ISO 8601 time with a zone offset."""
    time = datetime.fromisoformat(text)
    if time.tzinfo is None:
        raise ValueError(f"{text} has no zone offset.")
    return time


def _get_doc_summary(documented: object) -> str:
    return inspect.getdoc(documented).partition("\n")[0].replace("``", "")


def _get_job_parameters(job: str) -> set[str]:
    return set(inspect.signature(JOBS[job]).parameters)


def _get_provided_options(arguments: Namespace) -> dict[str, object]:
    return {
        name: getattr(arguments, name)
        for name in ("location", "now")
        if getattr(arguments, name) is not None
    }


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=60)
