"""Command-line interface: ``python -m claimtally.llm NAME CORPUS [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimtally.llm import queries
from claimtally.session import build_session
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import job_scope


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="claimtally.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ != queries.__name__ or name.startswith("_"):
            continue
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus",
            help="folder of documents.parquet, and of labels and benchmark where needed",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="where to publish the result"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on this machine with N cores",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query, publish the result if an output folder is given, and clean up intermediate tables."""
    with job_scope(spark):
        result_df = args.query(spark, args.corpus)
        if args.output:
            with OutputFolder(spark, args.output).publish() as edition:
                result_df = edition.write(args.name, result_df)
        if args.show:
            result_df.show(args.show, truncate=40)


def main() -> None:
    args = parse_arguments()
    with build_session(
        f"claimtally {args.name}", local_cores=args.local_cores
    ) as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
