"""Export one denormalized document per release for search indexes and other consumers that cannot join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, isnotnull, sort_array

from waxledger.operators.combine import union_all
from waxledger.operators.skew import salted_join
from waxledger.sources import schemas, scratch, versions
from waxledger.sources.schemas import Table
from waxledger.sources.tables import read_catalog

REQUIRED_TABLES = [
    table for table in schemas.CORE_TABLES if table != schemas.MASTER_GENRES
]


def build_release_documents(catalog: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each release with its artist name and sorted arrays of its masters, labels, tracks and credits.

    A union and a single aggregation replace five joins and also deduplicate the links.
    """

    def join_parent(child: Table, parent: Table, *columns: str) -> DataFrame:
        return salted_join(
            catalog[child],
            catalog[parent].selectExpr(*parent.key, *columns),
            parent.key,
            "left",
        )

    array_fields = {
        "masters": (
            join_parent(schemas.MASTER_RELEASES, schemas.MASTERS, "name"),
            "struct(id_master, name)",
        ),
        "genres": (catalog[schemas.RELEASE_GENRES], "genre_name"),
        "styles": (catalog[schemas.RELEASE_STYLES], "style_name"),
        "tracks": (
            join_parent(
                schemas.RELEASE_COMPOSITIONS, schemas.COMPOSITIONS, "name", "length"
            ),
            "struct(id_composition, name, length)",
        ),
        "credits": (
            join_parent(schemas.CREDITS, schemas.ARTISTS, "name"),
            "struct(role_name, id_artist, name)",
        ),
    }
    headers = join_parent(
        schemas.RELEASES, schemas.ARTISTS, "name AS artist_name"
    ).selectExpr(
        "id_release", "struct(name, year, rating, id_artist, artist_name) AS head"
    )
    element_dfs = [
        df.selectExpr("id_release", f"{expr} AS {name}")
        for name, (df, expr) in array_fields.items()
    ]
    array_aggs = [sort_array(collect_set(name)).alias(name) for name in array_fields]
    documents = (
        union_all([headers, *element_dfs])
        .groupBy("id_release")
        .agg(F.max("head").alias("head"), *array_aggs)
    )
    return documents.filter(isnotnull("head")).select(
        "id_release", "head.*", *array_fields
    )


def run_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish documents for the releases in ``data_dir`` as nested Parquet and return the written data."""
    return versions.publish(
        build_release_documents(read_catalog(spark, data_dir, REQUIRED_TABLES)),
        output_dir,
    )


def export_release_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested document per stored release, with its artist, masters, labels, tracks and credits.

    An artist, master or track missing from the catalogue keeps its ID and has a null name. Arrays are never null.
    """
    return run_export(spark, data_dir, scratch.new_folder(spark, "documents"))
