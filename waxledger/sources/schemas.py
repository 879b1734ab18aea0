"""Names, schemas and keys of every table that the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()
RATING = DecimalType(4, 2)


@dataclass(frozen=True)
class Table:
    """Definition of a table stored at ``<folder>/<name>.parquet``.

    ``entity`` is the singular name used in harvest summaries and relational databases.
    ``key`` holds the non-null primary key columns, on which a store enforces uniqueness.
    ``is_wide`` marks tables whose rows, such as full pages, are expensive to shuffle.
    """

    name: str
    entity: str
    schema: StructType = field(compare=False, repr=False)
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    is_wide: bool = False

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns. Link and dimension tables have none."""
        return [column for column in self.columns if column not in self.key]

    def path(self, folder: str) -> str:
        """Return the table's path within a data folder."""
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def with_columns(self, **columns: DataType) -> Table:
        """Return a copy of the table definition with additional non-key columns."""
        return replace(self, schema=StructType([*self.schema, *_struct(columns)]))


def _struct(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def keyed_by_first_column(
    table_name: str, entity: str, /, **columns: DataType
) -> Table:
    """Define a table whose primary key is its first column."""
    return Table(table_name, entity, _struct(columns), key=tuple(columns)[:1])


def keyed_by_all_columns(table_name: str, entity: str, /, **columns: DataType) -> Table:
    """Define a link or dimension table whose primary key spans all its columns."""
    return Table(table_name, entity, _struct(columns), key=tuple(columns))


# Crawler output.
CRAWL_PAGES = keyed_by_first_column(
    "crawl_pages",
    "crawl_page",
    page_id=ID,
    fetched_at=TIME,
    url=TEXT,
    action=INT,
    final_url=TEXT,
    html=TEXT,
)
MIRROR_PAGES = replace(CRAWL_PAGES, name="mirror_pages")
FETCH_LOG = keyed_by_first_column(
    "fetch_log",
    "fetch",
    fetch_id=ID,
    fetched_at=TIME,
    worker_id=ID,
    url=TEXT,
    action=INT,
    status=INT,
    error=TEXT,
)
WEB_PAGES = keyed_by_first_column("pages", "page", page_id=ID, url=TEXT, html=TEXT)

# Catalogue tables. A master is a work, a release is one edition of it, and a composition is a track.
ARTISTS = keyed_by_first_column("artists", "artist", id_artist=ID, name=TEXT)
MASTERS = keyed_by_first_column(
    "masters", "master", id_master=ID, id_artist=ID, name=TEXT, year=INT, rating=RATING
)
RELEASES = keyed_by_first_column(
    "releases",
    "release",
    id_release=ID,
    id_artist=ID,
    name=TEXT,
    year=INT,
    rating=RATING,
)
COMPOSITIONS = keyed_by_first_column(
    "compositions",
    "composition",
    id_composition=ID,
    id_artist=ID,
    name=TEXT,
    length=INT,
)
GENRES = keyed_by_all_columns("genres", "genre", name=TEXT)
STYLES = keyed_by_all_columns("styles", "style", name=TEXT)
ROLES = keyed_by_all_columns("roles", "role", name=TEXT)
MASTER_RELEASES = keyed_by_all_columns(
    "master_releases", "master_release", id_master=ID, id_release=ID
)
MASTER_GENRES = keyed_by_all_columns(
    "master_genres", "master_genre", id_master=ID, genre_name=TEXT
)
MASTER_STYLES = keyed_by_all_columns(
    "master_styles", "master_style", id_master=ID, style_name=TEXT
)
MASTER_COMPOSITIONS = keyed_by_all_columns(
    "master_compositions", "master_composition", id_master=ID, id_composition=ID
)
RELEASE_GENRES = keyed_by_all_columns(
    "release_genres", "release_genre", id_release=ID, genre_name=TEXT
)
RELEASE_STYLES = keyed_by_all_columns(
    "release_styles", "release_style", id_release=ID, style_name=TEXT
)
RELEASE_COMPOSITIONS = keyed_by_all_columns(
    "release_compositions", "release_composition", id_release=ID, id_composition=ID
)
CREDITS = keyed_by_all_columns(
    "credits", "credit", id_artist=ID, id_release=ID, role_name=TEXT
)

QUARANTINE = keyed_by_first_column(
    "quarantine", "quarantine", page_id=ID, url=TEXT, reason=TEXT
)

# Tables read by reports, audits and clustering; present in every catalogue folder.
CORE_TABLES = (
    ARTISTS,
    MASTERS,
    RELEASES,
    COMPOSITIONS,
    MASTER_GENRES,
    RELEASE_GENRES,
    RELEASE_STYLES,
    MASTER_RELEASES,
    RELEASE_COMPOSITIONS,
    CREDITS,
)

# Tables populated by a harvest.
CATALOG_TABLES = (
    *CORE_TABLES,
    GENRES,
    STYLES,
    ROLES,
    MASTER_STYLES,
    MASTER_COMPOSITIONS,
)
