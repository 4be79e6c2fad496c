"""Command-line interface: ``python -m tillroll <job> --sources <folder> [job options]``.

Exits with status 1 if a check, audit or build fails, so that a scheduler or CI can detect the failure.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import DataNotAccepted
from tillroll.jobs import JOBS, STREAMS
from tillroll.session import create_spark_session
from tillroll.sources.feeds import Sources
from tillroll.sources.folders import write_table
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FAILURE_CONDITION = "status IN ('fail', 'error')"

# Maps each parameter type supported on the command line to its add_argument() settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    Sequence[str]: {"nargs": "*"},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    spark = spark or create_spark_session()
    if schema := options.pop("source_schema"):
        options["sources"] = Warehouse.open(spark, schema)
    return options.pop("command")(spark, **options)


def _run(
    spark: SparkSession,
    job: Callable,
    sources: Sources,
    output: str | None,
    show: int,
    **options: object,
) -> int:
    try:
        result = job(spark, sources, **options)
    except DataNotAccepted as error:
        logger.error("%s", error)
        result = error.report
    if output:
        result = write_table(result, output)
    has_failures = (
        "status" in result.columns and not result.where(_FAILURE_CONDITION).isEmpty()
    )
    (result.where(_FAILURE_CONDITION) if has_failures else result).show(
        show, truncate=80
    )
    return int(has_failures)


def _follow(
    spark: SparkSession,
    stream: str,
    sources: Sources | None,
    inbox: str,
    folder: str,
    **pace: object,
) -> int:
    STREAMS[stream](spark, folder, sources).start(inbox, **pace).awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(command=_run, job=job)
        _add_source_options(job_parser, required=True)
        job_parser.add_argument(
            "--output", help="a new folder in which to store the result as Parquet"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        _add_job_options(job_parser, job)

    follow_parser = subparsers.add_parser(
        "follow", help="Run a streaming job on the files that land in an inbox."
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("stream", choices=STREAMS)
    _add_source_options(follow_parser, required=False)
    follow_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder with one subfolder of Parquet files per feed",
    )
    follow_parser.add_argument(
        "--folder", required=True, help="where the job keeps its tables and checkpoint"
    )
    follow_parser.add_argument(
        "--every",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    follow_parser.add_argument(
        "--max-batch-bytes", type=int, help="how much of each feed one batch may take"
    )
    return parser


def _add_source_options(parser: argparse.ArgumentParser, required: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--sources", help="a folder with the raw tables as Parquet or CSV"
    )
    source_group.add_argument(
        "--source-schema", help="a schema that holds the raw tables"
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter of a supported type, skipping the session and sources."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        types = (parameter.annotation, *typing.get_args(parameter.annotation))
        argparse_kwargs = next(
            (
                kwargs
                for arg_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
                if arg_type in types
            ),
            None,
        )
        if argparse_kwargs is not None:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default!r}",
                **argparse_kwargs,
            )
