import corpus_pipeline
from tests.llm.support import (
    kept_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from waxledger.llm.documents import read
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir):
    base_df = read(spark, tiny_dir, "documents")
    long_text = random_text(1, 30_000)
    # The insult is synthetic test data for the toxicity filter.
    texts = {
        -1: "You are a stupid idiot.",
        -2: long_text,
        -3: long_text.upper(),
        -4: long_text + " more",
        -5: None,
        -6: "",
    }
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (-2, long_text), (None, "no id at all")]
    ]
    docs = with_conflicting_columns(
        base_df.union(create_local_dataframe(spark, edge_case_rows, base_df.schema))
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns and kept_clashing_columns(docs.first())
        docs = scratch.materialize(stage(spark, docs, tiny_dir), name)
        ids_by_stage[name] = [
            row.doc_id
            for row in docs.collect()
            if name != "packing" or row.token_start == 0
        ]

    def get_injected_ids(stage_name):
        return sorted(doc_id for doc_id in ids_by_stage[stage_name] if doc_id in texts)

    assert get_injected_ids("toxicity") == [-6, -5, -4, -3, -2, -2]
    assert get_injected_ids("exact_dedup") == [-5, -4, -2]
    assert (
        get_injected_ids("near_dedup") == [-5, -4]
        and None in ids_by_stage["near_dedup"]
    )
    non_toxic_ids = {
        row.doc_id
        for row in read(spark, tiny_dir, "labels").filter("toxic = 0").collect()
    }
    assert non_toxic_ids <= set(ids_by_stage["toxicity"])
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"]) and len(
        ids_by_stage["mixing"]
    ) > len(set(ids_by_stage["mixing"]))
    assert sorted(ids_by_stage["packing"], key=repr) == sorted(
        ids_by_stage["mixing"], key=repr
    )


def test_empty_input_returns_no_sequences(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read(spark, tiny_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
