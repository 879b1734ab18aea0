"""Registry of named queries. Each takes a session and a data folder and returns one DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and never modify the data folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.audits import integrity, spelling
from waxledger.plans.clustering import fitting, profiles, quality
from waxledger.plans.crawl import backlog, detours, fetches, frontier, links
from waxledger.plans.exports import consistent, release_documents
from waxledger.plans.features import labels, scaling, vectors
from waxledger.plans.harvest import drift, extraction, jobs, merges
from waxledger.plans.insights import artists, editions, genres
from waxledger.plans.pages import inspection, routing
from waxledger.plans.reports import charts, standard
from waxledger.streaming import crawler, genre_report, pages, releases, request_monitor

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        jobs.harvest_catalog,
        jobs.harvest_into_stored_catalog,
        jobs.harvest_to_charts,
        extraction.extract_masters,
        extraction.extract_releases,
        extraction.extract_artists,
        extraction.extract_compositions,
        extraction.extract_credits,
        extraction.extract_master_releases,
        extraction.extract_track_links,
        extraction.extract_label_links,
        extraction.extract_dimensions,
        extraction.extract_from_broken_markup,
        merges.merge_releases,
        merges.merge_credits,
        merges.missing_releases,
        drift.stale_release_values,
        drift.stale_release_labels,
        drift.harvest_conflicts,
        routing.route_pages,
        routing.page_quarantine,
        inspection.select_elements,
        inspection.page_field_coverage,
        links.listing_next_links,
        links.listing_card_links,
        frontier.crawl_frontier,
        frontier.crawl_and_harvest,
        fetches.fetch_triage,
        fetches.fetch_url_outcomes,
        fetches.retry_recovery,
        fetches.approx_crawl_progress,
        backlog.crawl_resume_queue,
        backlog.search_coverage,
        detours.record_redirects,
        detours.listing_chain_breaks,
        standard.masters_per_decade,
        standard.top_master_genres,
        standard.composition_length_classes,
        standard.composition_script_counts,
        standard.composition_script_share,
        standard.master_genre_count_classes,
        standard.master_genre_count_share,
        charts.chart_reports,
        genres.top_genres_per_decade,
        genres.top_styles_per_genre,
        genres.length_classes_by_genre,
        genres.approx_length_quantiles,
        genres.approx_artists_per_genre,
        editions.release_running_times,
        editions.script_share_by_decade,
        editions.master_version_summary,
        editions.master_overlap_groups,
        artists.artist_summary,
        artists.top_artists_per_role,
        artists.artist_collaborations,
        artists.artist_credit_distance,
        integrity.catalog_load_profile,
        integrity.catalog_orphan_audit,
        spelling.composition_script_audit,
        spelling.label_spelling_variants,
        scaling.release_numeric_features,
        labels.release_feature_rows,
        labels.release_label_texts,
        labels.feature_choice_coverage,
        vectors.label_vocabulary,
        vectors.release_bag_of_words,
        vectors.release_whole_label_vectors,
        vectors.release_feature_vectors,
        fitting.cluster_releases,
        fitting.cluster_releases_numeric,
        fitting.cluster_releases_by_genre,
        fitting.cluster_releases_by_style,
        fitting.cluster_harvested_releases,
        fitting.cluster_centres,
        fitting.cluster_from_given_centres,
        fitting.assign_harvested_releases,
        quality.cluster_count_sweep,
        quality.cluster_best_of_restarts,
        quality.cluster_silhouettes,
        quality.single_cluster_centre,
        quality.cluster_stability,
        profiles.cluster_profiles,
        profiles.cluster_keywords,
        profiles.cluster_exemplars,
        pages.harvest_stream,
        pages.stream_merge_compositions,
        pages.stream_route_quarantine,
        pages.stream_page_dedupe,
        pages.stream_link_discovery,
        request_monitor.stream_fetch_outcomes,
        genre_report.stream_genre_count_share,
        releases.stream_assign_releases,
        crawler.stream_harvest_and_queue,
        consistent.publish_consistent_catalog,
        release_documents.export_release_documents,
    )
}
