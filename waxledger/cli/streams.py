"""CLI commands for streaming jobs: ``python -m waxledger stream <job>``.

Each job resumes from its checkpoint (``--progress``) and shows its output once all available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from waxledger.cli.arguments import (
    Arguments,
    add_base_url_option,
    add_command,
    positive,
)
from waxledger.operators.sizing import MEGABYTE
from waxledger.plans.clustering.model import ClusterModel
from waxledger.plans.harvest.jobs import HARVESTED_TABLES
from waxledger.sources import schemas
from waxledger.sources.store import Store
from waxledger.sources.tables import read_table
from waxledger.streaming import (
    crawler,
    feeds,
    genre_report,
    pages,
    releases,
    request_monitor,
)


def _read_input_stream(
    spark: SparkSession, args: Arguments, table: schemas.Table
) -> DataFrame:
    input_dir = args.pages if table == schemas.CRAWL_PAGES else args.input
    return feeds.read_table_stream(
        spark, input_dir, table, args.batch_mb and args.batch_mb * MEGABYTE
    )


def _run_stream(spark: SparkSession, writer: DataStreamWriter, args: Arguments) -> None:
    feeds.start(spark, writer, args.progress, follow=args.follow).awaitTermination()


def _append(stream_df: DataFrame, args: Arguments) -> DataFrame:
    spark = stream_df.sparkSession
    _run_stream(spark, feeds.append_to_table(stream_df, args.table), args)
    return spark.read.schema(stream_df.schema).parquet(args.table)


def _harvest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Harvest incoming pages into a store."""
    _run_stream(
        spark,
        pages.harvest_writer(
            _read_input_stream(spark, args, schemas.CRAWL_PAGES), args.store
        ),
        args,
    )
    return Store(spark, args.store).row_counts(HARVESTED_TABLES).orderBy("table_name")


def _crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Harvest incoming pages into a store and add the URLs they link to to a work queue."""
    page_stream = _read_input_stream(spark, args, schemas.CRAWL_PAGES)
    _run_stream(
        spark,
        crawler.build_crawler_writer(
            page_stream, args.store, args.queue, args.base_url
        ),
        args,
    )
    return (
        crawler.get_queue_status(Store(spark, args.store), Store(spark, args.queue))
        .groupBy("action", "state")
        .count()
    )


def _route(spark: SparkSession, args: Arguments) -> DataFrame:
    """Route incoming pages by type and quarantine malformed ones."""
    _run_stream(
        spark,
        pages.routing_writer(
            _read_input_stream(spark, args, schemas.CRAWL_PAGES), args.store
        ),
        args,
    )
    return pages.count_routed_pages(Store(spark, args.store))


def _dedupe(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate incoming pages, keeping the first page for each URL."""
    _run_stream(
        spark,
        pages.dedupe_writer(
            _read_input_stream(spark, args, schemas.CRAWL_PAGES), args.store
        ),
        args,
    )
    return Store(spark, args.store).read(pages.UNSEEN_PAGES).drop("html")


def _enqueue_links(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the distinct URLs linked from incoming listings to a work queue."""
    return _append(
        pages.discovered_work(
            _read_input_stream(spark, args, schemas.CRAWL_PAGES), args.base_url
        ),
        args,
    )


def _aggregate_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate incoming fetch log rows into hourly outcomes per worker."""
    _run_stream(
        spark,
        request_monitor.outcomes_writer(
            _read_input_stream(spark, args, schemas.FETCH_LOG), args.store
        ),
        args,
    )
    return request_monitor.get_latest_outcomes(Store(spark, args.store))


def _update_genre_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the genre-count report from incoming master-genre links."""
    master_genres = _read_input_stream(spark, args, schemas.MASTER_GENRES)
    masters = read_table(spark, args.data, schemas.MASTERS)
    _run_stream(
        spark,
        genre_report.build_report_writer(
            master_genres, masters, args.store, args.output
        ),
        args,
    )
    return genre_report.get_current_report(Store(spark, args.store))


def _assign(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign incoming releases to clusters using a saved model trained on year and rating."""
    model = ClusterModel.load(spark, args.model)
    return _append(
        releases.assigned_releases(
            _read_input_stream(spark, args, schemas.RELEASES), model
        ),
        args,
    )


def add_stream_commands(subparsers) -> None:
    """Add the ``stream`` command with a subcommand for each job."""
    stream_parser = subparsers.add_parser(
        "stream", help="Work on files as they arrive."
    )
    job_subparsers = stream_parser.add_subparsers(
        dest="job", required=True, metavar="job"
    )
    for job_parser in (
        add_command(job_subparsers, "harvest", _harvest, "pages", "store", "progress"),
        add_base_url_option(
            add_command(
                job_subparsers, "crawl", _crawl, "pages", "store", "queue", "progress"
            )
        ),
        add_command(job_subparsers, "route", _route, "pages", "store", "progress"),
        add_command(job_subparsers, "dedupe", _dedupe, "pages", "store", "progress"),
        add_base_url_option(
            add_command(
                job_subparsers, "links", _enqueue_links, "pages", "table", "progress"
            )
        ),
        add_command(
            job_subparsers,
            "requests",
            _aggregate_requests,
            "input",
            "store",
            "progress",
        ),
        add_command(
            job_subparsers,
            "genres",
            _update_genre_counts,
            "input",
            "data",
            "store",
            "output",
            "progress",
        ),
        add_command(
            job_subparsers, "assign", _assign, "input", "model", "table", "progress"
        ),
    ):
        job_parser.add_argument(
            "--batch-mb",
            type=positive,
            help="megabytes of input per batch; default: 256 per core",
        )
        job_parser.add_argument(
            "--follow",
            action="store_true",
            help="keep waiting for files once caught up",
        )
