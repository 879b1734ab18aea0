"""Multi-step jobs must produce correct results when all executor state is lost between steps."""

import pytest

from tests.support.compare import (
    assert_tables_equal,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.mishaps import simulate_executor_loss
from waxledger.plans.clustering.quality import cluster_silhouettes
from waxledger.queries import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "harvest_catalog",
        "crawl_frontier",
        "master_overlap_groups",
        "artist_credit_distance",
        "artist_collaborations",
    ],
)
def test_result_is_recomputable_after_executor_loss(
    spark, odd_dir, as_if_large, loss_after_every_step, name
):
    result = QUERIES[name](spark, odd_dir)
    for _ in range(2):
        assert_tables_equal(result, run_reference_sql(odd_dir, name))
        simulate_executor_loss(spark)


def test_clustering_is_unaffected_by_executor_loss(
    spark, tiny_dir, as_if_large, request
):
    expected = collect_sorted_rows(cluster_silhouettes(spark, tiny_dir))
    request.getfixturevalue("loss_after_every_step")
    assert collect_sorted_rows(cluster_silhouettes(spark, tiny_dir)) == expected
