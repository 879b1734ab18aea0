"""Deduplicate a stream by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, taken from the first batch that contains the key.

    Seen keys are kept in the state store and survive a restart. There is no watermark, because
    duplicates can arrive arbitrarily late and late rows must not be dropped.

    Spark's streaming deduplication shuffles every row, which would send all rows of a hot key
    to one task. To limit skew, each task first deduplicates within each Arrow batch.
    """
    key_columns = list(key_columns)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_within_batches, df.schema).dropDuplicates(
        key_columns
    )
