import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.llm.support import make_documents, with_conflicting_columns
from waxledger.llm.stages import publish_stages


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def double(spark, docs, data_dir):
    return docs.union(docs)


def die_while_writing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("text").cast("string"))


def test_resumes_from_failed_stage_and_recomputes_when_input_changes(spark, tmp_path):
    def append_documents(table_name, texts):
        with_conflicting_columns(make_documents(spark, texts)).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in/{table_name}.parquet")

    def run_pipeline(second_stage=double, redo=()):
        stages = [("first", keep_even), ("second", second_stage)]
        results = publish_stages(
            spark, stages, f"{tmp_path}/in", f"{tmp_path}/out", redo
        )
        return [(result.was_reused, result.rows.count()) for result in results]

    append_documents("documents", ["a", "b", "c"])
    append_documents("labels", [])
    with pytest.raises(PySparkException):
        run_pipeline(die_while_writing)
    assert run_pipeline() == [(True, 2), (False, 4)]
    assert run_pipeline() == [(True, 2), (True, 4)]
    assert run_pipeline(redo=["first"]) == [(False, 2), (False, 4)]
    append_documents("documents", ["d"])
    assert run_pipeline() == [(False, 3), (False, 6)]
    with pytest.raises(ValueError, match="third"):
        run_pipeline(redo=["third"])
