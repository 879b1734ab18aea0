import pytest

from tests.support.mishaps import simulate_executor_loss
from waxledger.llm import queries
from waxledger.llm.__main__ import main
from waxledger.llm.documents import read
from waxledger.sources import versions


@pytest.mark.parametrize(
    "query",
    [queries.surrogate_documents, queries.simhash_components, queries.repeated_spans],
)
def test_query_tolerates_executor_loss_after_every_step(
    spark, tiny_dir, request, query
):
    expected = sorted(query(spark, tiny_dir).collect())
    request.getfixturevalue("loss_after_every_step")
    result = query(spark, tiny_dir)
    for _ in range(2):
        assert sorted(result.collect()) == expected
        simulate_executor_loss(spark)


def test_cli_publishes_query_result(spark, tiny_dir, tmp_path, capsys):
    main(["url_verdicts", "--data", tiny_dir, "--output", str(tmp_path)])
    assert "verdict" in capsys.readouterr().out
    assert (
        versions.read_published(spark, str(tmp_path)).count()
        == read(spark, tiny_dir, "pages").count()
    )
