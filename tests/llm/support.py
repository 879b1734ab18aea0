"""Test data builders and helpers for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.compare import get_physical_plan
from waxledger.sources.tables import create_local_dataframe

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row_key key owner locator rest digest fingerprint count n_copies rate word col said _metadata a.b".split()


def make_documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )


def kept_clashing_columns(row) -> bool:
    """Return whether the row preserves all ``CONFLICTING_COLUMNS`` and their values."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` space-separated random words from the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def has_no_python_udfs(df: DataFrame) -> bool:
    """Return whether the physical plan uses only built-in Spark operations."""
    return not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
