"""Apply a fitted k-means model to a batch or streaming DataFrame of vectors, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from waxledger.functions.vector_math import VectorBlock
from waxledger.operators.kmeans.fit import Fit


def _map_vectors(
    vectors: DataFrame,
    fit: Fit,
    output_ddl: str,
    func: Callable[[VectorBlock], Sequence],
) -> DataFrame:
    """Replace the vector columns with the ``output_ddl`` columns computed by ``func``.

    The result is empty if the fit has no centres.
    """
    passthrough_fields = [
        field for field in vectors.schema if field.name not in ("indices", "numbers")
    ]
    schema = StructType([*passthrough_fields, *DataType.fromDDL(output_ddl)])
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *func(VectorBlock.of(batch))],
                schema=arrow_schema,
            )

    return vectors.where(lit(len(fit.centres) > 0)).mapInArrow(
        transform_batches, schema
    )


def assign(vectors: DataFrame, fit: Fit) -> DataFrame:
    """Assign each vector to a ``cluster`` and compute its ``sq_distance`` to that cluster's mean."""
    model = fit.centres, fit.means
    return _map_vectors(
        vectors,
        fit,
        "cluster int, sq_distance double",
        lambda block: block.placements(*model),
    )


def silhouettes(vectors: DataFrame, fit: Fit) -> DataFrame:
    """Compute each training vector's ``cluster`` and exact ``silhouette`` using squared Euclidean distance."""
    model = (
        fit.centres,
        fit.means,
        fit.sizes,
        np.maximum(fit.costs - fit.savings, 0) / fit.sizes,
    )
    return _map_vectors(
        vectors,
        fit,
        "cluster int, silhouette double",
        lambda block: block.silhouettes(*model),
    )


def clusters_under_each(vectors: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Compute a ``clusters`` array for each vector, with one cluster assignment per fit."""
    models = [fit.centres for fit in fits]

    def predict_clusters(block: VectorBlock) -> list[pa.Array]:
        clusters = np.column_stack([block.nearest(centres) for centres in models])
        return [pa.FixedSizeListArray.from_arrays(clusters.ravel(), len(models))]

    return _map_vectors(vectors, fits[0], "clusters array<int>", predict_clusters)
