"""Load a store from raw pages or an existing catalogue."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from waxledger.plans.harvest import entities
from waxledger.plans.pages.parsing import is_valid_record, parse_pages, quarantine_rows
from waxledger.sources import scratch
from waxledger.sources.schemas import CATALOG_TABLES, QUARANTINE, Table
from waxledger.sources.store import Store


def parse_for_tables(
    pages: DataFrame, tables: Sequence[Table] = CATALOG_TABLES
) -> DataFrame:
    """Parse raw pages into the columns required by ``tables`` and the quarantine table."""
    return parse_pages(pages, entities.get_required_elements(tables)).drop(
        "fetched_at", "final_url", "markup_faults"
    )


@contextmanager
def staged_pages(
    pages: DataFrame, tables: Sequence[Table] = CATALOG_TABLES
) -> Iterator[DataFrame]:
    """Yield parsed pages as a staging table, so HTML is parsed once and each load scans only the columns it needs."""
    with scratch.workspace(pages.sparkSession, "parsed-pages") as workspace:
        yield workspace.materialize(parse_for_tables(pages, tables))


def extract_incoming_rows(parsed_pages: DataFrame, table: Table) -> DataFrame:
    """Extract the rows for a catalogue table or the quarantine table from parsed pages."""
    if table == QUARANTINE:
        return quarantine_rows(parsed_pages)
    return entities.extract_table_rows(parsed_pages.filter(is_valid_record()), table)


def insert_parsed(
    parsed_pages: DataFrame, store: Store, tables: Sequence[Table] = CATALOG_TABLES
) -> None:
    """Insert rows extracted from parsed pages into ``tables`` and quarantine invalid pages."""
    store.insert_into_each(
        [*tables, QUARANTINE], lambda table: extract_incoming_rows(parsed_pages, table)
    )


def harvest_pages(
    pages: DataFrame, store: Store, tables: Sequence[Table] = CATALOG_TABLES
) -> None:
    """Ingest raw pages into a store. Idempotent: reprocessing some or all of the pages adds no rows."""
    with staged_pages(pages, tables) as parsed_pages:
        insert_parsed(parsed_pages, store, tables)


def deduplicate_links(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate an externally sourced link table. Entity tables are already unique by id and pass through."""
    return df if table.value_columns else df.distinct()


def copy_catalog(catalog: Mapping[Table, DataFrame], store: Store) -> None:
    """Copy an existing catalogue's tables into a store. Idempotent: a rerun inserts only missing rows."""
    store.insert_into_each(
        catalog, lambda table: deduplicate_links(catalog[table], table)
    )
