"""Extract element text and links from an HTML column using CSS selectors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from waxledger.functions import markup, picks, tags
from waxledger.functions.markup import Markup
from waxledger.functions.picks import ExtractionSpec, take
from waxledger.operators.sizing import MEGABYTE, repartition_small_input
from waxledger.session import apply_missing_settings

# Pickle these modules by value so that executors do not need this package installed.
for module in (tags, markup, picks):
    cloudpickle.register_pickle_by_value(module)

# A block holds at most this much HTML plus one page. Parsing it takes over ten times as much memory.
BLOCK_BYTES = 4 * MEGABYTE

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _data_type(spec: ExtractionSpec | Mapping | str) -> DataType:
    if isinstance(spec, ExtractionSpec):
        return (
            _data_type(spec.take)
            if spec.only_first
            else ArrayType(_data_type(spec.take))
        )
    if isinstance(spec, Mapping):
        return StructType(
            [
                StructField(name, _data_type(field_spec))
                for name, field_spec in spec.items()
            ]
        )
    return StringType()


def extract_elements(
    pages: DataFrame, specs: Mapping[str, ExtractionSpec], *, keep_html: bool = False
) -> DataFrame:
    """Replace the ``html`` column with one column per extraction spec, parsing each page once and in full.

    Extracted text includes all text inside the element, untrimmed; entities are decoded in text and links.
    The contents of comments, scripts and styles are ignored. Null HTML matches nothing.

    Malformed markup is tolerated, and the error types are listed in the added ``markup_faults`` column. An
    unclosed element ends with its parent, or where the next cell, row, list item or link begins.

    The Arrow batch size is limited to ``BLOCK_BYTES`` unless the session already sets a limit. Spark
    reads that setting at execution time, so it is left set after this function returns.
    """
    apply_missing_settings(pages.sparkSession, {BATCH_BYTES_SETTING: str(BLOCK_BYTES)})
    passthrough_fields = [
        field for field in pages.schema if keep_html or field.name != "html"
    ]
    schema = StructType([*passthrough_fields, *_data_type(specs)]).add(
        "markup_faults", ArrayType(StringType())
    )
    column_names = schema.fieldNames()
    n_passthrough = len(passthrough_fields)

    def extract_from_block(block: pa.RecordBatch) -> pa.RecordBatch:
        parsed = Markup(block["html"])
        extracted = take(specs, parsed, parsed.roots).flatten()
        errors = pa.array(map(sorted, parsed.faults), pa.list_(pa.string()))
        return pa.record_batch(
            [*block.select(column_names[:n_passthrough]).columns, *extracted, errors],
            column_names,
        )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_bytes = pc.binary_length(batch["html"]).fill_null(0).to_numpy()
            block_ids = (
                np.cumsum(page_bytes, dtype=np.int64) - page_bytes
            ) // BLOCK_BYTES
            _, starts, lengths = np.unique(
                block_ids, return_index=True, return_counts=True
            )
            for start, n_rows in zip(starts, lengths):
                yield extract_from_block(batch.slice(start, n_rows))

    return repartition_small_input(pages).mapInArrow(extract_from_batches, schema)
