"""Command-line interface: ``python -m waxledger <command>``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException, StreamingQueryException

from waxledger.cli import jobs, streams
from waxledger.cli.arguments import INPUT_PATH_ARGUMENTS, Arguments
from waxledger.operators.sizing import estimate_shuffle_partitions
from waxledger.queries import QUERIES
from waxledger.session import build_session, unless_set
from waxledger.sources import files
from waxledger.sources.lease import FolderBusyError
from waxledger.sources.store import TableWriteError

# Errors caused by invalid input or arguments. These are reported without a traceback.
EXPECTED_ERRORS = (
    ValueError,
    FileNotFoundError,
    FolderBusyError,
    TableWriteError,
    AnalysisException,
    StreamingQueryException,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="waxledger",
        description="Harvest, report on and cluster a music catalogue.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    jobs.add_store_commands(subparsers)
    streams.add_stream_commands(subparsers)
    jobs.add_clustering_commands(subparsers)
    jobs.add_report_commands(subparsers)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _run_command(args: Arguments) -> None:
    """Run a command, deriving the shuffle partition count from the input size unless it is already configured."""
    spark = build_session()
    input_bytes = sum(
        files.get_size_bytes(spark, path)
        for name, path in vars(args).items()
        if name in INPUT_PATH_ARGUMENTS
    )
    with unless_set(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                estimate_shuffle_partitions(spark, input_bytes)
            )
        },
    ):
        args.run(spark, args).show(args.show, truncate=100)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waxledger").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        _run_command(args)
    except EXPECTED_ERRORS as error:
        print(f"waxledger: {error}", file=sys.stderr)
        return 1
    return 0
