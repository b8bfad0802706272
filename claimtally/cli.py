"""Command-line interface: ``python -m claimtally NAME INPUT [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimtally.registry import queries
from claimtally.session import build_session
from claimtally.sources.editions import OutputFolder
from claimtally.streaming.runner import TriggerConfig

# Maps the type annotation of a query's keyword argument to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "str": {},
    "Dataset": {"metavar": "FOLDER"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
}


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _accepts_output_dir(query: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(query).parameters


def _add_query_arguments(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(query=query)
    subparser.add_argument("input", help="folder of typed tables or of delivered files")
    subparser.add_argument(
        "--output", metavar="FOLDER", help="where to publish the results"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine with N cores"
    )
    if not _accepts_output_dir(query):
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
    for option in _get_query_options(query):
        if isinstance(option.default, TriggerConfig):
            subparser.add_argument(
                "--files-per-batch", type=int, default=option.default.files_per_batch
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for files this often: '5 minutes'",
            )
        elif option.name == "as_of":
            # Required because falling back to the default date would flag every later sale as future-dated.
            subparser.add_argument(
                "--as-of",
                required=True,
                help="the day of the run",
                **_ARGPARSE_KWARGS_BY_TYPE["date"],
            )
        else:
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                option.annotation.removesuffix(" | None")
            ]
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="claimtally", description="Sales and warranty analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in queries().items():
        docstring = inspect.getdoc(query)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_query_arguments(
            subparsers.add_parser(name, help=summary, description=docstring), query
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected query and return its result, publishing it if an output folder is given."""
    query = args.query
    options = {
        option.name: (
            TriggerConfig(args.files_per_batch, args.interval)
            if isinstance(option.default, TriggerConfig)
            else getattr(args, option.name)
        )
        for option in _get_query_options(query)
    }
    if _accepts_output_dir(query):
        return query(spark, args.input, args.output, **options)
    result_df = query(spark, args.input, **options)
    if args.output is None:
        return result_df
    with OutputFolder(spark, args.output).publish() as edition:
        return edition.write(args.name, result_df, args.format)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session(
        f"claimtally {args.name}", local_cores=args.local_cores
    ) as spark:
        result_df = run(spark, args)
        if args.show:
            result_df.show(args.show, truncate=40)
