"""Late materialization: select wide rows by their narrow columns, then read them from the source files.

A locator is a Parquet file path and a row index. Locators are shuffled in place of the wide
columns, so pages and texts are consumed directly from the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from waxledger.sources import files, scratch

# Maximum bitmasks per broadcast, unless a single file has more. Each bitmask covers 64 consecutive rows.
MOST_MASKS = 1 << 21


def locator() -> Column:
    """Build the ``locator`` column for rows read directly from a batch or streaming Parquet source."""
    return expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    ).alias("locator")


def read_by_locators(locators: DataFrame, schema: StructType) -> Iterator[DataFrame]:
    """Yield the rows referenced by the ``locator`` column, each once and with its locator, by file group.

    Files with no selected rows are not opened. Each group broadcasts the bitmasks for its own files,
    so consume one group before requesting the next.
    """
    reader = locators.sparkSession.read.schema(schema)
    return _apply_row_masks(
        locators,
        lambda group: reader.parquet(*map(files.path_of_uri, group)).select(
            "*", locator()
        ),
    )


def filter_by_locators(df: DataFrame, locators: DataFrame) -> Iterator[DataFrame]:
    """Like ``read_by_locators``, but select from ``df``, a projected or filtered scan with a ``locator`` column."""
    return _apply_row_masks(
        locators,
        lambda group: df.filter(col("locator.file").between(group[0], group[-1])),
    )


def _apply_row_masks(
    locators: DataFrame, read_group: Callable[[list[str]], DataFrame]
) -> Iterator[DataFrame]:
    with scratch.workspace(locators.sparkSession, "row-masks") as workspace:
        masks = workspace.materialize(build_row_masks(locators))
        for group in iter_file_groups(masks):
            yield join_masks(read_group(group), masks, group, "left_semi")


def _mask_key() -> Column:
    return struct(
        xxhash64("locator.file").alias("file"),
        shiftright("locator.row", 6).alias("word"),
    )


def _row_bit() -> Column:
    return expr("shiftleft(1L, int(locator.row & 63))")


def build_row_masks(locators: DataFrame, *by: str) -> DataFrame:
    """Aggregate locators into bitmasks (``file``, ``place``, ``bits``), also grouping by the ``by`` columns."""
    grouped = locators.groupBy(
        col("locator.file").alias("file"), _mask_key().alias("place"), *by
    )
    return grouped.agg(bit_or(_row_bit()).alias("bits"))


def join_masks(
    df: DataFrame, masks: DataFrame, group: list[str], how: str
) -> DataFrame:
    """Broadcast one file group's bitmasks and join each row to those that have its ``locator`` bit set."""
    bitmasks = broadcast(
        masks.filter(col("file").between(group[0], group[-1])).drop("file")
    )
    return df.join(
        bitmasks,
        (_mask_key() == bitmasks["place"])
        & (_row_bit().bitwiseAND(bitmasks["bits"]) != 0),
        how,
    )


def iter_file_groups(masks: DataFrame) -> Iterator[list[str]]:
    """Yield sorted file names in broadcast-sized groups. Collects one row per file, comparable to a file listing."""
    group, n_masks = [], 0
    for file, n_file_masks in sorted(masks.groupBy("file").count().collect()):
        if group and n_masks + n_file_masks > MOST_MASKS:
            yield group
            group, n_masks = [], 0
        group.append(file)
        n_masks += n_file_masks
    if group:
        yield group
