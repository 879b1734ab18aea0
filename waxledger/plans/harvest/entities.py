"""Extract catalogue rows from parsed pages.

Each function takes valid, parsed master and release pages. The ``..._offers`` functions return one
candidate row per occurrence; all others return rows deduplicated by key. Conflicts between fetches
are resolved by lowest ``page_id``, then earliest position on the page, so the result does not
depend on row order. Links are collected from all fetches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    when,
)

from waxledger.functions import fields
from waxledger.operators.dedupe import first_per_key
from waxledger.plans.pages.parsing import filter_by_action
from waxledger.plans.pages.site import MASTER, RELEASE
from waxledger.sources import schemas
from waxledger.sources.schemas import Table

TRACK_LISTS = ("track_hrefs", "track_titles", "track_durations")


def _main_artist_id() -> Column:
    return fields.artist_id("main_artist.href").alias("id_artist")


def master_offers(records: DataFrame) -> DataFrame:
    """Return one candidate row per master page, including its ``page_id``."""
    return filter_by_action(records, MASTER).select(
        col("id_record").alias("id_master"),
        _main_artist_id(),
        fields.master_name("title").alias("name"),
        fields.plain_year("master_year").alias("year"),
        fields.rating("rating_text").alias("rating"),
        "page_id",
    )


def release_offers(records: DataFrame, *keep: str) -> DataFrame:
    """Return one candidate row per release page, including its ``page_id`` and the ``keep`` columns."""
    return filter_by_action(records, RELEASE).select(
        col("id_record").alias("id_release"),
        _main_artist_id(),
        fields.release_name("title").alias("name"),
        fields.last_year("release_year").alias("year"),
        fields.rating("rating_text").alias("rating"),
        "page_id",
        *keep,
    )


def artist_offers(records: DataFrame) -> DataFrame:
    """Return candidate rows for main artists (quotes stripped) and artists credited on releases (quotes kept)."""
    main_artist_links = array(
        struct(
            "main_artist.href", fields.remove_quotes("main_artist.text").alias("text")
        )
    )
    artist_links = when(
        col("action") == RELEASE,
        concat(main_artist_links, flatten("credit_entries.artists")),
    ).otherwise(main_artist_links)
    return records.select(
        "page_id", posexplode(artist_links).alias("position", "link")
    ).select(
        fields.artist_id("link.href").alias("id_artist"),
        col("link.text").alias("name"),
        "page_id",
        "position",
    )


def composition_offers(records: DataFrame) -> DataFrame:
    """Return candidate tracks by zipping links, titles and durations, truncated to the shortest array."""
    zipped_tracks = F.slice(arrays_zip(*TRACK_LISTS), 1, least(*map(size, TRACK_LISTS)))
    pages = records.withColumn("id_artist", _main_artist_id())
    tracks = pages.select(
        "page_id", "id_artist", posexplode(zipped_tracks).alias("position", "track")
    ).select(
        fields.track_id("track.track_hrefs").alias("id_composition"),
        "id_artist",
        fields.remove_quotes("track.track_titles").alias("name"),
        fields.duration_seconds("track.track_durations").alias("length"),
        "page_id",
        "position",
    )
    return tracks.filter(isnotnull("id_composition"))


def masters(records: DataFrame) -> DataFrame:
    """Return deduplicated masters, keeping the row with the lowest ``page_id``."""
    return first_per_key(master_offers(records), ["id_master"], ["page_id"])


def releases(records: DataFrame) -> DataFrame:
    """Return deduplicated releases, keeping the row with the lowest ``page_id``."""
    return first_per_key(release_offers(records), ["id_release"], ["page_id"])


def artists(records: DataFrame) -> DataFrame:
    """Return deduplicated artists, keeping the first occurrence by ``page_id`` and position."""
    return first_per_key(artist_offers(records), ["id_artist"], ["page_id", "position"])


def compositions(records: DataFrame) -> DataFrame:
    """Return deduplicated tracks, keeping the first occurrence by ``page_id`` and position."""
    return first_per_key(
        composition_offers(records), ["id_composition"], ["page_id", "position"]
    )


def track_links(records: DataFrame) -> DataFrame:
    """Return distinct (``kind``, ``id_record``, ``id_composition``) links, even if title or duration is missing."""
    hrefs = records.select("kind", "id_record", explode("track_hrefs").alias("href"))
    return (
        hrefs.select(
            "kind", "id_record", fields.track_id("href").alias("id_composition")
        )
        .dropna()
        .distinct()
    )


def _explode_text_lists(
    records: DataFrame, name_column: str, array_columns: dict[str, Column]
) -> DataFrame:
    """Explode the arrays into one row per ``text``, with the source array's name in ``name_column``."""
    arrays_by_name = map_from_arrays(
        lit(list(array_columns)), array(*array_columns.values())
    )
    named_arrays = records.select(
        "kind", "id_record", explode(arrays_by_name).alias(name_column, "texts")
    )
    return named_arrays.withColumn("text", explode("texts"))


def label_links(
    records: DataFrame, label_types: Iterable[str] = ("genre", "style")
) -> DataFrame:
    """Return distinct (``kind``, ``id_record``, ``label_type``, ``name``) links to genres and styles."""
    texts = _explode_text_lists(
        records,
        "label_type",
        {label_type: col(f"{label_type}s") for label_type in label_types},
    )
    return texts.select(
        "kind", "id_record", "label_type", fields.remove_quotes("text").alias("name")
    ).distinct()


def dimension_names(
    records: DataFrame, dimensions: Iterable[str] = ("genre", "style", "role")
) -> DataFrame:
    """Return distinct genres, styles and roles as (``dimension``, ``name``). Roles come from release pages only."""
    roles = when(col("action") == RELEASE, col("roles"))
    array_columns = {"genre": col("genres"), "style": col("styles"), "role": roles}
    texts = _explode_text_lists(
        records,
        "dimension",
        {dimension: array_columns[dimension] for dimension in dimensions},
    )
    name = when(col("dimension") == "role", fields.role_name("text")).otherwise(
        fields.remove_quotes("text")
    )
    return texts.select("dimension", name.alias("name")).distinct()


def credits(records: DataFrame) -> DataFrame:
    """Return distinct credits for linked artists, taking the role from each credit entry's first span."""
    entries = filter_by_action(records, RELEASE).select(
        col("id_record").alias("id_release"), inline("credit_entries")
    )
    entries_with_role = entries.filter(isnotnull("role")).withColumn(
        "role_name", fields.role_name("role")
    )
    artist_links = entries_with_role.withColumn("href", explode("artists.href"))
    return artist_links.select(
        fields.artist_id("href").alias("id_artist"), "id_release", "role_name"
    ).distinct()


def master_releases(records: DataFrame) -> DataFrame:
    """Return distinct master-release links from master pages, whether or not the release pages were fetched."""
    hrefs = filter_by_action(records, MASTER).selectExpr(
        "id_record AS id_master", "explode(version_hrefs) AS href"
    )
    return (
        hrefs.select("id_master", fields.trailing_id("href").alias("id_release"))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class Extractor:
    """Extraction spec for one table: source page types, required elements and the transform to apply."""

    actions: tuple[int, ...]
    elements: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]


def _record_column(action: int) -> str:
    return "id_master" if action == MASTER else "id_release"


def _dimension_extractor(dimension: str) -> Extractor:
    return Extractor(
        (MASTER, RELEASE),
        (f"{dimension}s",),
        lambda records: dimension_names(records, [dimension]),
    )


def _label_extractor(action: int, label_type: str) -> Extractor:
    column_mapping = {"id_record": _record_column(action), "name": f"{label_type}_name"}
    return Extractor(
        (action,),
        (f"{label_type}s",),
        lambda records: label_links(records, [label_type]).withColumnsRenamed(
            column_mapping
        ),
    )


def _track_extractor(action: int) -> Extractor:
    column_mapping = {"id_record": _record_column(action)}
    return Extractor(
        (action,),
        ("track_hrefs",),
        lambda records: track_links(records).withColumnsRenamed(column_mapping),
    )


EXTRACTORS = {
    schemas.ARTISTS: Extractor((MASTER, RELEASE), ("credit_entries",), artists),
    schemas.MASTERS: Extractor((MASTER,), ("master_year", "rating_text"), masters),
    schemas.RELEASES: Extractor((RELEASE,), ("release_year", "rating_text"), releases),
    schemas.COMPOSITIONS: Extractor((MASTER, RELEASE), TRACK_LISTS, compositions),
    schemas.GENRES: _dimension_extractor("genre"),
    schemas.STYLES: _dimension_extractor("style"),
    schemas.ROLES: _dimension_extractor("role"),
    schemas.MASTER_RELEASES: Extractor((MASTER,), ("version_hrefs",), master_releases),
    schemas.MASTER_GENRES: _label_extractor(MASTER, "genre"),
    schemas.MASTER_STYLES: _label_extractor(MASTER, "style"),
    schemas.MASTER_COMPOSITIONS: _track_extractor(MASTER),
    schemas.RELEASE_GENRES: _label_extractor(RELEASE, "genre"),
    schemas.RELEASE_STYLES: _label_extractor(RELEASE, "style"),
    schemas.RELEASE_COMPOSITIONS: _track_extractor(RELEASE),
    schemas.CREDITS: Extractor((RELEASE,), ("credit_entries",), credits),
}


def get_required_elements(tables: Iterable[Table]) -> list[str]:
    """Return the distinct page elements required to populate ``tables``."""
    return list(
        dict.fromkeys(
            element for table in tables for element in EXTRACTORS[table].elements
        )
    )


def extract_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Extract rows for a catalogue table from valid, parsed pages, projected to the table's columns."""
    extractor = EXTRACTORS[table]
    return extractor.rows(filter_by_action(records, *extractor.actions)).select(
        table.columns
    )
