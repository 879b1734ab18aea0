"""Filter or replicate documents without shuffling their text.

Operators select rows by locator, which keeps the data narrow. The selection is packed into bitmasks
of a few bits per row and broadcast to the scan, so text goes directly from its file to the output.
Rows are never grouped by key, so even a document that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, struct

from waxledger.operators.combine import union_all
from waxledger.sources import scratch
from waxledger.sources.locators import iter_file_groups, join_masks, build_row_masks


def with_unique_locators(docs: DataFrame) -> DataFrame:
    """Wrap each row's columns in a ``doc`` struct and add a unique ``locator``.

    A locator is the row's position in its source Parquet file. If locators are unavailable or not
    unique, as can happen after a join, the rows are first materialized to shared scratch storage.
    """
    try:
        rows = _with_locators(docs)
    except AnalysisException:
        return _with_locators(_materialize_to_parquet(docs))
    return (
        rows
        if _locators_are_unique(rows)
        else _with_locators(_materialize_to_parquet(docs))
    )


def _with_locators(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return docs.select(struct("*").alias("doc"), locator.alias("locator"))


def _materialize_to_parquet(docs: DataFrame) -> DataFrame:
    """Materialize ``docs`` using positional column names, since Parquet rejects duplicate names."""
    renamed = docs.toDF(*[f"column_{index}" for index in range(len(docs.columns))])
    return scratch.materialize(renamed, "documents").toDF(*docs.columns)


def _locators_are_unique(rows: DataFrame) -> bool:
    """Check that every row sets a distinct mask bit, without reading any wide columns."""
    n_locators = (
        build_row_masks(rows.filter(col("locator.row").isNotNull()))
        .agg(F.sum(bit_count("bits")))
        .first()[0]
    )
    return (n_locators or 0) == rows.count()


def filter_by_locator(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the rows whose ``locator`` appears in ``locators``."""
    return replicate_rows(rows, locators.select("locator", lit(1).alias("n_copies")))


def replicate_rows(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate rows according to ``copy_counts`` (one ``n_copies`` per ``locator``), dropping unlisted rows.

    The masks for each file group fit in one broadcast. With multiple groups, all but the last are
    materialized sequentially, so no job needs more than one such broadcast.
    """
    digits = copy_counts.filter("n_copies > 0").selectExpr(
        "*", "explode(sequence(0, int(ceil(log2(n_copies))))) AS digit"
    )
    masks = scratch.materialize(
        build_row_masks(digits.filter("getbit(n_copies, digit) = 1"), "digit"),
        "row-masks",
    )

    def replicate_file_group(group: list[str]) -> DataFrame:
        """Join each row to one mask per set bit of its copy count, and emit ``2 ** digit`` copies per match."""
        joined = join_masks(
            rows.filter(col("locator.file").between(group[0], group[-1])),
            masks,
            group,
            "inner",
        )
        return joined.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, digit)))"
        ).select(rows.columns)

    parts = [replicate_file_group(group) for group in iter_file_groups(masks)] or [
        rows.limit(0)
    ]
    return union_all(
        [*[scratch.materialize(part, "chosen-rows") for part in parts[:-1]], parts[-1]]
    )
