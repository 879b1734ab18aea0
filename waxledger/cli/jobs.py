"""CLI commands for batch jobs."""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.cli.arguments import (
    PATH_ARGUMENTS,
    Arguments,
    add_base_url_option,
    add_command,
    positive,
)
from waxledger.plans.clustering import fitting, quality
from waxledger.plans.crawl.backlog import publish_resume_queue
from waxledger.plans.crawl.frontier import run_crawl_harvest
from waxledger.plans.exports.consistent import run_publication
from waxledger.plans.exports.release_documents import run_export
from waxledger.plans.features.choice import FEATURES, FeatureSelection
from waxledger.plans.harvest.jobs import run_compaction, run_harvest, run_merge
from waxledger.plans.harvest.loading import copy_catalog
from waxledger.plans.pages.inspection import find_matching_elements
from waxledger.plans.reports.charts import ALL_REPORTS, DEFAULT_REPORT, run_reports
from waxledger.queries import QUERIES
from waxledger.sources import versions
from waxledger.sources.jdbc import read_database_table
from waxledger.sources.schemas import CATALOG_TABLES, WEB_PAGES
from waxledger.sources.store import Store
from waxledger.sources.tables import read_path


def _harvest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Harvest raw pages into a store."""
    return run_harvest(spark, args.pages, args.store).orderBy("table_name")


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load an existing catalogue into a store, then merge in raw pages and count the rows added."""
    return run_merge(spark, args.pages, args.data, args.store)


def _crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Harvest only the pages reachable from the seed listings."""
    return run_crawl_harvest(
        spark, args.pages, args.store, args.start_url, args.base_url
    )


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a catalogue from a relational database into a store."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    store = Store(spark, args.store)
    copy_catalog(
        {
            table: read_database_table(spark, args.url, table, properties)
            for table in CATALOG_TABLES
        },
        store,
    )
    return store.row_counts(CATALOG_TABLES).orderBy("table_name")


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a store's small files into a new store with fewer, sorted files."""
    return run_compaction(spark, args.data, args.store).orderBy("table_name")


def _queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the pending URLs needed to resume a stopped crawl."""
    return publish_resume_queue(spark, args.data, args.output, args.base_url)


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a copy of the catalogue without duplicate or orphaned rows."""
    return run_publication(spark, args.data, args.output)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write one nested document per release."""
    return run_export(spark, args.data, args.output)


def add_store_commands(subparsers) -> None:
    """Add the commands that load, compact or export a store, or manage the crawl."""
    add_command(subparsers, "harvest", _harvest, "pages", "store")
    add_command(subparsers, "merge", _merge, "pages", "data", "store")

    crawl_parser = add_base_url_option(
        add_command(subparsers, "crawl", _crawl, "pages", "store")
    )
    crawl_parser.add_argument(
        "--start-url",
        action="append",
        help="may be repeated; default: page 1 of every search",
    )

    import_parser = add_command(subparsers, "import", _import, "store")
    import_parser.add_argument("--url", required=True, help="JDBC url of the database")
    import_parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the login",
    )

    add_command(subparsers, "compact", _compact, "data", "store")
    add_base_url_option(add_command(subparsers, "queue", _queue, "data", "output"))
    add_command(subparsers, "publish", _publish, "data", "output")
    add_command(subparsers, "export", _export, "data", "output")


def _cluster(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster the stored releases and save the model."""
    options = {
        "seed": args.seed,
        "restarts": args.restarts,
        "whole_labels": args.whole_labels,
    }
    return fitting.run_clustering(
        spark, args.data, args.model, args.k, args.features, **options
    )


def _sweep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a clustering model for each value of k and show its cost."""
    clusters = quality.run_k_sweep(
        spark, args.data, args.k, FeatureSelection.of(args.features, args.whole_labels)
    )
    return (
        clusters.groupBy("k")
        .agg(F.sum("cost").alias("cost"), F.min("n_releases").alias("smallest"))
        .orderBy("k")
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a saved model's centroids from the current releases, preserving cluster IDs."""
    return fitting.run_refresh(spark, args.data, args.model, args.iterations)


def _assign(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse releases from raw pages and assign those not yet stored to a saved model's clusters."""
    return versions.publish(
        fitting.run_assignment(spark, args.pages, args.data, args.model), args.output
    )


def _add_feature_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--features",
        nargs="+",
        choices=FEATURES,
        default=FEATURES,
        help="default: all four",
    )
    parser.add_argument(
        "--whole-labels",
        action="store_true",
        help="use whole genre and style names, not their words",
    )


def add_clustering_commands(subparsers) -> None:
    """Add the commands that fit and apply clustering models."""
    cluster_parser = add_command(subparsers, "cluster", _cluster, "data", "model")
    cluster_parser.add_argument(
        "-k", type=positive, default=fitting.DEFAULT_K, help="number of clusters"
    )
    cluster_parser.add_argument("--seed", type=int, default=0)
    cluster_parser.add_argument(
        "--restarts",
        type=positive,
        default=1,
        help="fits to make, of which the cheapest is kept",
    )
    _add_feature_options(cluster_parser)

    sweep_parser = add_command(subparsers, "sweep", _sweep, "data")
    sweep_parser.add_argument(
        "-k",
        type=positive,
        nargs="+",
        default=quality.SWEEP_K_VALUES,
        help="numbers of clusters",
    )
    _add_feature_options(sweep_parser)

    refresh_parser = add_command(subparsers, "refresh", _refresh, "data", "model")
    refresh_parser.add_argument(
        "--iterations", type=positive, default=fitting.REFRESH_ITERATIONS
    )

    add_command(subparsers, "assign", _assign, "pages", "data", "model", "output")


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write one or all of the standard reports as chart series."""
    names = ALL_REPORTS if args.name == "all" else [args.name]
    return run_reports(
        spark, args.data, args.output, names, fold_case=args.fold_case
    ).orderBy("report", "position")


def _select(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the elements matching the given CSS selectors, e.g. to test selectors after a markup change."""
    return versions.publish(
        find_matching_elements(read_path(spark, args.pages, WEB_PAGES), args.selectors),
        args.output,
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    result_df = QUERIES[args.name](spark, args.data)
    return versions.publish(result_df, args.output) if args.output else result_df


def add_report_commands(subparsers) -> None:
    """Add the commands that run reports and queries on tables and pages."""
    report_parser = add_command(subparsers, "report", _report, "data", "output")
    report_parser.add_argument(
        "name", nargs="?", default=DEFAULT_REPORT, choices=[*ALL_REPORTS, "all"]
    )
    report_parser.add_argument(
        "--fold-case",
        action="store_true",
        help="ignore case and trailing spaces in genre names",
    )

    select_parser = add_command(subparsers, "select", _select, "pages", "output")
    select_parser.add_argument("selectors", nargs="+", metavar="selector")

    query_parser = add_command(subparsers, "query", _query, "data")
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that the list command shows",
    )
    query_parser.add_argument("--output", help=PATH_ARGUMENTS["output"])
