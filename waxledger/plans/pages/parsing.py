"""Route raw pages by kind, extract their elements and validate them.

The input can contain duplicate pages. They are not deduplicated here, since that would shuffle all
the HTML; they are parsed like any other page and removed by the much smaller downstream aggregations.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from waxledger.functions import fields
from waxledger.operators.elements import extract_elements
from waxledger.plans.pages import site
from waxledger.sources.schemas import QUARANTINE

RECORD_ACTIONS = (site.MASTER, site.RELEASE)


def page_kind(action: str = "action") -> Column:
    """Map an action code to its page kind."""
    cases = " ".join(
        f"WHEN {code} THEN '{kind}'" for code, kind in site.KIND_BY_ACTION.items()
    )
    return expr(f"CASE {action} {cases} ELSE '{site.UNKNOWN_KIND}' END")


def filter_by_action(pages: DataFrame, *actions: int) -> DataFrame:
    """Return the pages requested with one of ``actions``."""
    return pages.filter(col("action").isin(*actions))


def with_route(pages: DataFrame) -> DataFrame:
    """Add ``kind`` and, for masters and releases, ``id_record``.

    The id comes from ``final_url``, because a request can be redirected to another record.
    """
    id_record = when(col("action").isin(*RECORD_ACTIONS), fields.record_id("final_url"))
    return pages.withColumns({"kind": page_kind(), "id_record": id_record})


def _quarantine_reason() -> Column:
    """Return a page's first validation failure, or null. Other unparseable fields do not invalidate it."""
    return (
        when(col("kind") == site.UNKNOWN_KIND, "unknown_kind")
        .when(col("is_empty"), "empty_page")
        .when(col("action") == site.LISTING, None)
        .when(isnull("id_record"), "no_id")
        .when(
            isnull("title") | ~col("title").contains(fields.TITLE_SEPARATOR),
            "bad_title",
        )
        .when(isnull("main_artist"), "no_artist")
    )


def parse_pages(
    pages: DataFrame, elements: Collection[str] = (), *, keep_html: bool = False
) -> DataFrame:
    """Parse each page once, adding its route, ``title``, ``main_artist``, ``reason`` and the requested elements.

    ``elements`` are names from ``site.RECORD_ELEMENTS`` and ``site.LISTING_ELEMENTS``. ``reason``
    is null for valid pages.
    """
    available_selectors = site.RECORD_ELEMENTS | site.LISTING_ELEMENTS
    selectors = site.IDENTITY_ELEMENTS | {
        name: available_selectors[name] for name in elements
    }
    routed = with_route(pages).withColumn("is_empty", expr("html IS NULL OR html = ''"))
    if not keep_html and site.LISTING_ELEMENTS.keys().isdisjoint(elements):
        # Pages without a record id can be validated without parsing their HTML.
        routed = routed.withColumn("html", when(isnotnull("id_record"), col("html")))
    main_artist = when(col("action") == site.MASTER, col("master_artist")).otherwise(
        col("release_artist")
    )
    return (
        extract_elements(routed, selectors, keep_html=keep_html)
        .withColumn("main_artist", main_artist)
        .withColumn("reason", _quarantine_reason())
        .drop("is_empty", "master_artist", "release_artist")
    )


def is_valid_record() -> Column:
    """Return whether a parsed page is a valid master or release page."""
    return isnull("reason") & col("action").isin(*RECORD_ACTIONS)


def parse_records(
    pages: DataFrame,
    elements: Collection[str],
    actions: Collection[int] = RECORD_ACTIONS,
) -> DataFrame:
    """Parse master pages, release pages or both, and return the valid ones."""
    return parse_pages(filter_by_action(pages, *actions), elements).filter(
        is_valid_record()
    )


def parse_listings(pages: DataFrame) -> DataFrame:
    """Parse the listing pages, adding ``next_href`` and ``card_hrefs``."""
    listings = filter_by_action(pages, site.LISTING).select("page_id", "url", "html")
    return extract_elements(listings, site.LISTING_ELEMENTS).drop("markup_faults")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct ``page_id``, ``url`` and ``reason`` of invalid pages."""
    return parsed.filter(isnotnull("reason")).select(QUARANTINE.columns).distinct()
