"""Extract individual catalogue entities from raw pages without writing to a store.

Each query parses only the page types and elements it needs, in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size, struct, to_json

from waxledger.operators.combine import union_all
from waxledger.plans.harvest import entities
from waxledger.plans.pages.parsing import parse_records
from waxledger.sources import schemas, scratch
from waxledger.sources.schemas import CATALOG_TABLES, CRAWL_PAGES, Table
from waxledger.sources.tables import read_table


def extract_table(pages: DataFrame, table: Table) -> DataFrame:
    """Parse raw pages and extract the rows for one catalogue table."""
    extractor = entities.EXTRACTORS[table]
    return entities.extract_table_rows(
        parse_records(pages, extractor.elements, extractor.actions), table
    )


def recovered_rows(pages: DataFrame) -> DataFrame:
    """Return catalogue rows from valid pages with malformed markup, as ``table_name`` and ``row_json``."""
    records = parse_records(pages, entities.get_required_elements(CATALOG_TABLES))
    malformed_pages = scratch.materialize(
        records.filter(size("markup_faults") > 0), "broken-pages"
    )
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    return union_all(
        entities.extract_table_rows(malformed_pages, table).select(
            lit(table.entity).alias("table_name"), row_json
        )
        for table in CATALOG_TABLES
    )


def extract_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each master with its main artist, name, year and rating.

    If a master was fetched more than once, all fields come from the page with the lowest ``page_id``.
    An unparseable year or rating is null.
    """
    return extract_table(read_table(spark, data_dir, CRAWL_PAGES), schemas.MASTERS)


def extract_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each release with its main artist, name, year and rating.

    Unlike masters, releases have quotes stripped from the name and use the last year in the date string.
    """
    return extract_table(read_table(spark, data_dir, CRAWL_PAGES), schemas.RELEASES)


def extract_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract main and credited artists, using the name from each artist's first occurrence.

    All artists whose link has no numeric id share id 0. Track-level guest artists are excluded.
    """
    return extract_table(read_table(spark, data_dir, CRAWL_PAGES), schemas.ARTISTS)


def extract_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each track with the main artist of its page, its title and its length in seconds.

    Links, titles and durations are parallel lists, zipped by position. A tracklist heading has
    a title but no link, so it misaligns all subsequent titles.
    """
    return extract_table(read_table(spark, data_dir, CRAWL_PAGES), schemas.COMPOSITIONS)


def extract_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one credit per artist, release and role.

    Bracketed notes are stripped from roles, but roles are not split on commas. Unlinked names are skipped.
    """
    return extract_table(read_table(spark, data_dir, CRAWL_PAGES), schemas.CREDITS)


def extract_master_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the releases listed under each master."""
    return extract_table(
        read_table(spark, data_dir, CRAWL_PAGES), schemas.MASTER_RELEASES
    )


def extract_track_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from masters and releases to their tracks."""
    return entities.track_links(
        parse_records(read_table(spark, data_dir, CRAWL_PAGES), ["track_hrefs"])
    )


def extract_label_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genres and styles of masters and releases."""
    return entities.label_links(
        parse_records(read_table(spark, data_dir, CRAWL_PAGES), ["genres", "styles"])
    )


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every distinct genre, style and role name.

    Case and whitespace are preserved so that names match the link tables exactly.
    """
    pages = read_table(spark, data_dir, CRAWL_PAGES)
    return entities.dimension_names(parse_records(pages, ["genres", "styles", "roles"]))


def extract_from_broken_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalogue rows rescued from pages with misnested, unclosed or half-written tags.

    A harvest takes these rows in like any others. Listed apart, they can be checked by eye.
    """
    return recovered_rows(read_table(spark, data_dir, CRAWL_PAGES))
