from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, upper

from tests.llm.support import (
    make_documents,
    kept_clashing_columns,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan
from waxledger.llm.selection import (
    filter_by_locator,
    with_unique_locators,
    replicate_rows,
)
from waxledger.sources import locators


@pytest.fixture
def stored(spark, tmp_path):
    """Return a DataFrame backed by three 100-row Parquet files, with each row appearing twice."""
    docs = with_conflicting_columns(
        make_documents(
            spark, [(n, f"text {n}" if n else None) for n in range(150)] * 2
        ),
        "doc",
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/in box")
    return spark.read.parquet(f"{tmp_path}/in box")


@pytest.mark.parametrize("most_masks", [1, locators.MOST_MASKS])
def test_replicates_rows_by_copy_count_without_shuffle(
    stored, monkeypatch, as_if_large, most_masks
):
    monkeypatch.setattr(locators, "MOST_MASKS", most_masks)
    located_df = with_unique_locators(stored)
    result = replicate_rows(
        located_df,
        located_df.filter("doc.doc_id != 3").selectExpr(
            "locator", "(doc.doc_id + 1) % 10 AS n_copies"
        ),
    )
    rows = result.select("doc.*").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {n: (n + 1) % 10 * 2 for n in range(150) if n != 3}
    )
    assert all(map(kept_clashing_columns, rows))
    assert sorted(located_df.inputFiles()) == sorted(
        stored.inputFiles()
    ) and "hashpartitioning" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "derive",
    [
        lambda docs: docs.union(docs),
        lambda docs: docs.withColumn("half", explode(lit([1, 2]))),
        lambda docs: docs.join(
            docs.sparkSession.range(148, 153).toDF("doc_id"), "doc_id", "right"
        ),
        lambda docs: docs.distinct().select("*", lit(1).alias("rate")),
        lambda docs: docs.filter("doc_id < 70").withColumn("text", upper("text")),
    ],
    ids=[
        "united",
        "exploded",
        "outer join",
        "aggregated with a name twice",
        "filtered and changed",
    ],
)
def test_derived_rows_get_unique_locators(stored, derive):
    docs = derive(stored)
    located_df = with_unique_locators(docs)
    assert located_df.select("locator.*").dropna().distinct().count() == docs.count()
    result = filter_by_locator(located_df, located_df).select("doc.*")
    assert result.columns == docs.columns and Counter(result.collect()) == Counter(
        docs.collect()
    )


def test_empty_selection_or_input_returns_no_rows(spark, stored):
    for located_df in (
        with_unique_locators(stored),
        with_unique_locators(make_documents(spark, [])),
    ):
        result = filter_by_locator(located_df, located_df.limit(0))
        assert result.columns == located_df.columns and result.collect() == []
