"""Run one corpus query: ``python -m waxledger.llm <name> --data <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from waxledger.llm import queries
from waxledger.llm.documents import auto_shuffle_partitions
from waxledger.session import build_session
from waxledger.sources import versions

COMMANDS = (
    queries.toxicity_scores,
    queries.chat_perspectives,
    queries.surrogate_documents,
    queries.mixture_rates,
    queries.exact_duplicates,
    queries.simhash_components,
    queries.nearest_embeddings,
    queries.repeated_spans,
    queries.url_verdicts,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query with shuffle partitions sized to the input, optionally publish the result, and show a preview."""
    parser = argparse.ArgumentParser(
        prog="waxledger.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="folder of tables")
        subparser.add_argument(
            "--output", help="folder in which the result is published as a new version"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    with auto_shuffle_partitions(spark, args.data):
        result = args.query(spark, args.data)
        (versions.publish(result, args.output) if args.output else result).show(
            truncate=60
        )


if __name__ == "__main__":
    main()
