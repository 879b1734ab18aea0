"""Streams that stop, restart and replay a micro-batch must produce the same result as one run over all input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.datasets import edge_case_tables, write_rows
from tests.support.markup import (
    BASE_URL,
    listing_page,
    listing_path,
    master_page,
    release_page,
)
from waxledger.plans.clustering.model import (
    BASELINE_BOUNDS,
    BASELINE_CENTRES,
    ClusterModel,
)
from waxledger.plans.crawl.frontier import run_crawl_harvest
from waxledger.plans.harvest.jobs import HARVESTED_TABLES
from waxledger.plans.harvest.merges import MergeTarget
from waxledger.plans.pages.routing import ROUTED_PAGES
from waxledger.sources import schemas, versions
from waxledger.sources.schemas import CRAWL_PAGES
from waxledger.sources.store import Store
from waxledger.sources.tables import SchemaError, read_table
from waxledger.streaming import (
    crawler,
    feeds,
    genre_report,
    pages,
    releases,
    request_monitor,
)


class StreamHarness:
    """Manages the source directory, output store and checkpoint directory of one streaming job."""

    def __init__(self, spark, base_dir, table):
        self.spark, self.table = spark, table
        self.folder = base_dir / "inbox"
        self.progress = base_dir / "progress"
        self.store = Store(spark, str(base_dir / "store"))

    def deliver(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.glob('*')))}.parquet",
            self.table,
            rows,
        )

    def run(self, build_writer):
        stream = feeds.read_table_stream(self.spark, str(self.folder), self.table, 1)
        feeds.catch_up(self.spark, build_writer(stream), str(self.progress))

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_batch_id = max(
            int(path.name) for path in (self.progress / "commits").glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.progress / "commits" / name).unlink()

    def run_with_mishaps(self, build_writer):
        """Stream the edge-case rows out of order and partly duplicated, with a restart that replays the first batch."""
        rows = edge_case_tables()[self.table.name]
        self.deliver(rows[1::2][::-1])
        self.run(build_writer)
        self.lose_last_commit()
        self.deliver(
            rows[0::2] + ([] if self.table == schemas.RELEASES else rows[1::4])
        )
        self.run(build_writer)

    def append_with_mishaps(self, transform):
        self.run_with_mishaps(
            lambda stream: feeds.append_to_table(transform(stream), self.store.folder)
        )
        return self.spark.read.parquet(self.store.folder)


def test_harvest_matches_sql_after_replay(spark, tmp_path, odd_dir):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.run_with_mishaps(
        lambda stream: pages.harvest_writer(stream, harness.store.folder)
    )
    assert_tables_equal(
        harness.store.row_counts(HARVESTED_TABLES),
        run_reference_sql(odd_dir, "harvest_catalog"),
    )


def test_restart_completes_batch_after_table_write_failure(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.deliver([release_page(1, 10, genres=["Pulse"])])
    blocking_file = Path(schemas.GENRES.path(harness.store.folder))
    blocking_file.parent.mkdir()
    blocking_file.write_text("not a table")
    locations = str(harness.folder), harness.store.folder, str(harness.progress)
    with pytest.raises(StreamingQueryException, match="could not write genres"):
        pages.start_page_ingestion(spark, *locations).awaitTermination()
    blocking_file.unlink()
    pages.start_page_ingestion(spark, *locations).awaitTermination()
    assert collect_sorted_rows(harness.store.read(schemas.GENRES)) == [("Pulse",)]
    assert collect_sorted_rows(harness.store.read(schemas.RELEASE_GENRES)) == [
        (10, "Pulse")
    ]


def test_source_schema_mismatch_is_rejected_before_checkpointing(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.FETCH_LOG)
    harness.deliver(edge_case_tables()["fetch_log"])
    with pytest.raises(SchemaError, match="column html is missing"):
        pages.start_page_ingestion(
            spark, str(harness.folder), harness.store.folder, str(harness.progress)
        )
    assert not harness.progress.exists()


@pytest.mark.parametrize("writer", [pages.harvest_writer, pages.dedupe_writer])
def test_new_file_with_missing_column_fails_batch_without_commit(
    spark, tmp_path, writer
):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.deliver([release_page(1, 10)])
    stream = feeds.read_table_stream(spark, str(harness.folder), CRAWL_PAGES)
    new_file = write_rows(
        harness.folder / "later.parquet", CRAWL_PAGES, [release_page(2, 11)]
    )
    pq.write_table(pq.read_table(new_file).drop(["html"]), new_file)
    with pytest.raises(StreamingQueryException, match="column html is missing"):
        feeds.catch_up(
            spark, writer(stream, harness.store.folder), str(harness.progress)
        )
    assert not list(harness.progress.glob("commits/[0-9]*")) and not harness.store.has(
        schemas.QUARANTINE
    )


def pages_for_host(host):
    rows = [
        release_page(7, 10, genres=["Pulse"], tracks=[(1, "One", "1:00")]),
        release_page(5, 10, artist=None),
        release_page(6, 11, artist=None),
        listing_page(
            1,
            "a",
            1,
            [
                "/x/release/10",
                "/x/release/11",
                "/x/release/12",
                "/x/master/10",
                "/label/1",
            ],
            to=2,
        ),
        release_page(8, 10, genres=["Pulse", "Later"], credits=[("Voice", [(2, "B")])]),
        master_page(9, 10),
    ]
    return [
        tuple(
            value.replace(BASE_URL, host) if isinstance(value, str) else value
            for value in row
        )
        for row in rows
    ]


def expected_queue_for_host(host):
    items = [
        (listing_path("a", 1), 1, "done", None, None),
        (listing_path("a", 2), 1, "waiting", None, None),
        ("/x/master/10", 2, "done", 10, 0),
        ("/x/release/10", 3, "done", 10, 4),
        ("/x/release/11", 3, "damaged", None, None),
        ("/x/release/12", 3, "waiting", None, None),
    ]
    return sort_rows((host + path, *rest) for path, *rest in items)


def test_crawler_populates_store_and_queue_for_custom_host_across_restart(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    queue = Store(spark, f"{tmp_path}/queue")
    host = "http://other.example"
    for batch in (pages_for_host(host)[:3], pages_for_host(host)[2:]):
        harness.deliver(batch)
        locations = (
            str(harness.folder),
            harness.store.folder,
            queue.folder,
            str(harness.progress),
        )
        crawler.start_crawler(spark, host, *locations).awaitTermination()
        harness.lose_last_commit()
    assert collect_sorted_rows(
        crawler.get_queue_status(harness.store, queue)
    ) == expected_queue_for_host(host)
    assert collect_sorted_rows(harness.store.read(schemas.RELEASE_GENRES)) == [
        (10, "Later"),
        (10, "Pulse"),
    ]
    assert collect_sorted_rows(
        harness.store.read(schemas.QUARANTINE).select("page_id")
    ) == [(5,), (6,)]


def test_mirror_is_crawled_in_streaming_and_batch_modes(spark, tmp_path):
    host = "https://mirror.example"
    path = write_rows(
        tmp_path / "mirror_pages.parquet", CRAWL_PAGES, pages_for_host(host) * 2
    )
    assert collect_sorted_rows(
        crawler.stream_harvest_and_queue(spark, str(tmp_path))
    ) == expected_queue_for_host(host)
    harvested_df = run_crawl_harvest(spark, path, f"{tmp_path}/store", base_url=host)
    assert collect_sorted_rows(harvested_df) == [
        ("master", 10, 9, 1),
        ("release", 10, 7, 1),
    ]


def test_ingestion_in_follow_mode_processes_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.folder.mkdir()
    query = pages.start_page_ingestion(
        spark,
        str(harness.folder),
        harness.store.folder,
        str(harness.progress),
        follow=True,
    )
    try:
        staged_file = Path(
            write_rows(tmp_path / "new.parquet", CRAWL_PAGES, [release_page(1, 10)])
        )
        staged_file.rename(harness.folder / staged_file.name)
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(harness.store.read(schemas.RELEASES)) == [
        (10, 1, "Name", None, None)
    ]


def test_merge_keeps_track_from_earliest_batch_regardless_of_page_id(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    for page_id, tracks in [
        (9, [(1, "Early", "")]),
        (2, [(1, "Late", "1:00"), (2, "New", "0:02")]),
    ]:
        harness.deliver([release_page(page_id, 10, tracks=tracks)])
        harness.run(
            lambda stream: pages.merge_writer(
                stream, harness.store.folder, schemas.COMPOSITIONS
            )
        )
        harness.lose_last_commit()
    merged_df = MergeTarget(harness.store, schemas.COMPOSITIONS).read()
    assert collect_sorted_rows(merged_df) == [
        (1, 1, "Early", None, True),
        (2, 1, "New", 2, True),
    ]


def test_each_page_is_routed_or_quarantined_once_after_replay(spark, tmp_path, odd_dir):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.run_with_mishaps(
        lambda stream: pages.routing_writer(stream, harness.store.folder)
    )
    valid_df = harness.store.read(ROUTED_PAGES)
    quarantined_df = harness.store.read(pages.QUARANTINED_PAGES)
    assert_tables_equal(
        quarantined_df.select("page_id", "url", "reason"),
        run_reference_sql(odd_dir, "page_quarantine"),
    )
    output_df = valid_df.select(CRAWL_PAGES.columns).union(
        quarantined_df.select(CRAWL_PAGES.columns)
    )
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        read_table(spark, odd_dir, CRAWL_PAGES).distinct()
    )


def test_url_deduplication_state_survives_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    for batch in (
        [release_page(5, 10)] * 3,
        [release_page(1, 10), release_page(2, 11, hours=-9000)],
    ):
        harness.deliver(batch)
        harness.run(lambda stream: pages.dedupe_writer(stream, harness.store.folder))
        harness.lose_last_commit()
    assert collect_sorted_rows(
        harness.store.read(pages.UNSEEN_PAGES).select("page_id")
    ) == [(2,), (5,)]


def test_deduplication_on_cluster_uses_rocksdb_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "is_local", lambda _: False)
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    harness.run_with_mishaps(
        lambda stream: pages.dedupe_writer(stream, harness.store.folder)
    )
    deduplicated_df = harness.store.read(pages.UNSEEN_PAGES)
    assert collect_sorted_rows(deduplicated_df.select("url")) == sorted(
        {(url,) for _, _, url, *_ in edge_case_tables()["crawl_pages"]}
    )
    assert list((harness.progress / "state").rglob("*.changelog"))
    assert not any(
        spark.conf.get(config_key, None)
        for config_key in feeds.ROCKSDB_STATE_STORE_CONFIG
    )


def test_ingestion_can_consume_deduplication_output(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    catalog = Store(spark, str(tmp_path / "catalog"))
    for batch in ([(1, 10, "First")], [(2, 10, "Fetched again"), (3, 11, "Other")]):
        harness.deliver(
            [
                release_page(page_id, release_id, genres=[genre])
                for page_id, release_id, genre in batch
            ]
        )
        harness.run(lambda stream: pages.dedupe_writer(stream, harness.store.folder))
        deduplicated_path = pages.UNSEEN_PAGES.path(harness.store.folder)
        pages.start_page_ingestion(
            spark, deduplicated_path, catalog.folder, str(tmp_path / "harvested")
        ).awaitTermination()
    assert collect_sorted_rows(catalog.read(schemas.RELEASE_GENRES)) == [
        (10, "First"),
        (11, "Other"),
    ]


def test_link_discovery_matches_sql_after_replay(spark, tmp_path, odd_dir):
    queue_df = StreamHarness(spark, tmp_path, CRAWL_PAGES).append_with_mishaps(
        pages.discovered_work
    )
    assert_tables_equal(queue_df, run_reference_sql(odd_dir, "stream_link_discovery"))


def test_request_monitor_matches_sql_after_replay(spark, tmp_path, odd_dir):
    harness = StreamHarness(spark, tmp_path, schemas.FETCH_LOG)
    harness.run_with_mishaps(
        lambda stream: request_monitor.outcomes_writer(stream, harness.store.folder)
    )
    assert_tables_equal(
        request_monitor.get_latest_outcomes(harness.store),
        run_reference_sql(odd_dir, "stream_fetch_outcomes"),
    )


def test_genre_report_is_published_after_every_batch(spark, tmp_path, odd_dir):
    harness = StreamHarness(spark, tmp_path, schemas.MASTER_GENRES)
    report_dir = tmp_path / "report"
    masters_df = read_table(spark, odd_dir, schemas.MASTERS)
    locations = harness.store.folder, str(report_dir)
    harness.run_with_mishaps(
        lambda stream: genre_report.build_report_writer(stream, masters_df, *locations)
    )
    assert_tables_equal(
        versions.read_published(spark, str(report_dir)),
        run_reference_sql(odd_dir, "stream_genre_count_share"),
    )
    first, replayed, last = (
        collect_sorted_rows(spark.read.parquet(str(version)))
        for version in sorted(report_dir.iterdir())
    )
    assert first == replayed != last


def test_release_assignment_matches_sql_after_replay(spark, tmp_path, odd_dir):
    model = ClusterModel.of_year_and_rating(spark, BASELINE_CENTRES, BASELINE_BOUNDS)
    harness = StreamHarness(spark, tmp_path, schemas.RELEASES)
    assigned_df = harness.append_with_mishaps(
        lambda stream: releases.assigned_releases(stream, model)
    )
    assert_tables_equal(
        assigned_df, run_reference_sql(odd_dir, "stream_assign_releases")
    )


@pytest.mark.parametrize("n_files", [1, 2, 7])
def test_table_replay_emits_each_row_once_in_three_batches(spark, tmp_path, n_files):
    rows = [(artist_id, "A") for artist_id in range(42)]
    for file_index in range(n_files):
        write_rows(
            tmp_path / "artists.parquet" / f"{file_index}.parquet",
            schemas.ARTISTS,
            rows[file_index::n_files],
        )
    batches = []
    with feeds.replayed_table(spark, str(tmp_path), schemas.ARTISTS) as stream:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
        feeds.catch_up(spark, writer, str(tmp_path / "progress"))
    assert len(list((tmp_path / "artists.parquet").iterdir())) == n_files
    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == rows


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_deduplication_emits_one_input_page_per_url(spark, request, data):
    data_dir = request.getfixturevalue(data)
    input_rows = collect_sorted_rows(
        pq.read_table(
            CRAWL_PAGES.path(data_dir),
            columns=["url", "page_id", "action", "fetched_at"],
        )
    )
    deduplicated_rows = collect_sorted_rows(pages.stream_page_dedupe(spark, data_dir))
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in input_rows}
    )
    assert set(deduplicated_rows) <= set(input_rows)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_composition_merge_preserves_existing_rows_and_inserts_one_per_new_id(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    stored_rows = collect_sorted_rows(
        pq.read_table(schemas.COMPOSITIONS.path(data_dir))
    )
    incoming_rows = {
        row[:4]
        for row in collect_sorted_rows(run_reference_sql(data_dir, "offered_tracks"))
    }
    merged_rows = collect_sorted_rows(pages.stream_merge_compositions(spark, data_dir))
    inserted_rows = [row[:4] for row in merged_rows if row[4]]
    assert [row[:4] for row in merged_rows if not row[4]] == stored_rows
    assert [row[0] for row in inserted_rows] == sorted(
        {row[0] for row in incoming_rows} - {row[0] for row in stored_rows}
    )
    assert set(inserted_rows) <= incoming_rows
