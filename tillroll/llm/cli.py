"""The command line: ``python -m tillroll.llm <job> --tables <folder> --output <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import queries
from tillroll.session import create_spark_session
from tillroll.sources.folders import write_table

JOBS = (
    queries.language_predictions,
    queries.quality_verdicts,
    queries.simhash_components,
    queries.secret_spans,
    queries.license_labels,
    queries.url_verdicts,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.formatted_conversations,
    queries.similar_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, write its result as Parquet, and print the first rows."""
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, rules=None)
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder in which to store the result"
        )
        if job is queries.url_verdicts:
            subparser.add_argument(
                "--rules",
                help="a Parquet table of verdict, host and path, such as a blocklist",
            )
    args = parser.parse_args(argv)
    spark = spark or create_spark_session()
    job_kwargs = {"rules": spark.read.parquet(args.rules)} if args.rules else {}
    write_table(args.job(spark, args.tables, **job_kwargs), args.output).show(
        truncate=80
    )
