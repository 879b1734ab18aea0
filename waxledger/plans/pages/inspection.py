"""Inspect page markup and field coverage without ingesting the pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from waxledger.functions.picks import LINK, select_all
from waxledger.functions.times import utc_day
from waxledger.operators.elements import extract_elements
from waxledger.plans.pages.parsing import RECORD_ACTIONS, filter_by_action, parse_pages
from waxledger.sources.schemas import CRAWL_PAGES, WEB_PAGES
from waxledger.sources.tables import read_table

# CSS selectors for a generic web page's title, ads, headline and internal navigation links.
OUTLINE_SELECTORS = ("title", "div.ad", "article > h1", 'nav a[href^="/"]')

# SQL predicate that a valid page must satisfy to count towards each coverage column.
COVERAGE_CONDITIONS = {
    "n_intact": "true",
    "n_year": "if(kind = 'master', master_year, release_year) IS NOT NULL",
    "n_rating": "rating_text IS NOT NULL",
    "n_genre": "size(genres) > 0",
    "n_style": "size(styles) > 0",
    "n_tracks": "size(track_hrefs) > 0",
    "n_uneven": "size(track_hrefs) != size(track_titles) OR size(track_hrefs) != size(track_durations)",
}
COVERED_ELEMENTS = "master_year release_year rating_text genres styles track_hrefs track_titles track_durations".split()


def find_matching_elements(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return one row per page, selector and match, with the match index (``position``), ``href`` and ``text``.

    No page structure is assumed, so an unclosed element is implicitly closed with its parent.
    """
    selectors = list(dict.fromkeys(selectors))
    extraction_specs = {
        f"matches_{index}": select_all(selector, LINK)
        for index, selector in enumerate(selectors)
    }
    page_matches = extract_elements(pages.select("page_id", "html"), extraction_specs)
    matches_by_selector = map_from_arrays(lit(selectors), array(*extraction_specs))
    return (
        page_matches.select(
            "page_id", explode(matches_by_selector).alias("selector", "matches")
        )
        .select(
            "page_id", "selector", posexplode("matches").alias("position", "element")
        )
        .select("page_id", "selector", "position", "element.href", "element.text")
    )


def field_coverage(pages: DataFrame) -> DataFrame:
    """Count record pages, valid pages and valid pages containing each field, by UTC day and page kind."""
    parsed_pages = parse_pages(
        filter_by_action(pages, *RECORD_ACTIONS), COVERED_ELEMENTS
    )
    flags = [
        expr(f"reason IS NULL AND ({condition}) AS {name}")
        for name, condition in COVERAGE_CONDITIONS.items()
    ]
    page_flags = parsed_pages.select(
        "page_id", utc_day("fetched_at").alias("day"), "kind", *flags
    ).distinct()
    count_aggs = [count_if(name).alias(name) for name in COVERAGE_CONDITIONS]
    return page_flags.groupBy("day", "kind").agg(
        count("*").alias("n_pages"), *count_aggs
    )


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract titles, advertisements, headlines and navigation links from generic web pages."""
    return find_matching_elements(
        read_table(spark, data_dir, WEB_PAGES), OUTLINE_SELECTORS
    )


def page_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages containing each field per day; a sudden drop indicates a markup change."""
    return field_coverage(read_table(spark, data_dir, CRAWL_PAGES))
