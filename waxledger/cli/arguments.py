"""Argument parsing helpers shared by all commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.pages import site

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

# Path arguments and their help text.
PATH_ARGUMENTS = {
    "pages": "Parquet file or folder of raw pages",
    "input": "folder in which Parquet files arrive",
    "data": "folder of tables, such as a store",
    "store": "folder of the store to write to; created if missing",
    "progress": "folder in which the stream records how far it got",
    "queue": "folder of the work queue; created if missing",
    "model": "folder of saved clustering models",
    "output": "folder in which the result is published as a new version",
    "table": "folder of the Parquet table that the stream appends to",
}
INPUT_PATH_ARGUMENTS = ("pages", "input", "data")


def positive(text: str) -> int:
    """Parse an argument as a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, not {text!r}"
        )
    return int(text)


def add_base_url_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the ``--base-url`` option, used to resolve relative links."""
    parser.add_argument(
        "--base-url",
        default=site.BASE_URL,
        help="what links are relative to; default: %(default)s",
    )
    return parser


def add_command(
    subparsers, name: str, handler: Command, *path_args: str
) -> argparse.ArgumentParser:
    """Add a subcommand with the given path arguments, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for path_arg in path_args:
        parser.add_argument(
            f"--{path_arg}", required=True, help=PATH_ARGUMENTS[path_arg]
        )
    parser.add_argument(
        "--show",
        type=positive,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log each table written and each iteration",
    )
    return parser
