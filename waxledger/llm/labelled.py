"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from waxledger.llm.documents import text_or_empty


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``labels`` by a hash of ``doc_id`` and join in the document ``text``.

    The limit makes the labels safe to broadcast, which avoids shuffling the corpus for the join.
    """
    sampled_labels = labels.orderBy(
        xxhash64("doc_id", lit("sample")), *labels.columns
    ).limit(max_examples)
    return docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
