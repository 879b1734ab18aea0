from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support.compare import collect_sorted_rows
from tests.support.datasets import write_rows, write_tables
from waxledger.plans.audits.integrity import catalog_load_profile
from waxledger.sources import files, scratch, versions
from waxledger.sources.jdbc import read_database_table
from waxledger.sources.schemas import ARTISTS, GENRES, RELEASES
from waxledger.sources.store import Store
from waxledger.sources.tables import SchemaError, create_local_dataframe, read_table


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id_artist": [1]}, "column name is missing"),
        ({"id_artist": ["1"], "name": ["A"]}, "column id_artist is string, not bigint"),
        (
            {"id_artist": pa.array([1], pa.int32()), "name": ["A"]},
            "column id_artist is int, not bigint",
        ),
    ],
)
def test_schema_mismatch_is_rejected_after_earlier_valid_read(
    spark, tmp_path, columns, complaint
):
    data_dir = write_tables(tmp_path)
    read_table(spark, data_dir, ARTISTS)
    pq.write_table(pa.table(columns), ARTISTS.path(data_dir))
    with pytest.raises(SchemaError, match=complaint):
        catalog_load_profile(spark, data_dir)


@pytest.mark.parametrize("odd_file", range(3))
@pytest.mark.parametrize(
    ("name", "complaint"), [({}, "name is missing"), ({"name": [1]}, "name is bigint")]
)
def test_read_table_rejects_schema_mismatch_in_any_file(
    spark, tmp_path, odd_file, name, complaint
):
    paths = [
        Path(ARTISTS.path(tmp_path), f"part {file_index}.parquet")
        for file_index in range(3)
    ]
    for path in paths:
        write_rows(path, ARTISTS, [(1, None)])
    pq.write_table(pa.table({"id_artist": [1], **name}), paths[odd_file])
    with pytest.raises(SchemaError, match=complaint):
        read_table(spark, str(tmp_path), ARTISTS)


def test_read_table_accepts_extra_and_reordered_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"note": [0], "name": ["A"], "id_artist": [1]}), ARTISTS.path(tmp_path)
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), ARTISTS)) == [(1, "A")]


def test_store_preserves_existing_rows_and_reads_are_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(ARTISTS)) == []
    store.insert_absent(
        ARTISTS, create_local_dataframe(spark, [(1, None)], ARTISTS.schema)
    )
    snapshot_df = store.read(ARTISTS)
    for batch in ([(1, "A"), (2, "B")], [(2, "C")], []):
        store.insert_absent(
            ARTISTS, create_local_dataframe(spark, batch, ARTISTS.schema)
        )
    assert collect_sorted_rows(store.read(ARTISTS)) == [(1, None), (2, "B")]
    assert collect_sorted_rows(snapshot_df) == [(1, None)]


def test_retry_ignores_uncommitted_output_of_killed_write(spark, tmp_path):
    # Simulate the output of a task that finished just before its job was killed.
    uncommitted_path = Path(
        ARTISTS.path(tmp_path),
        "_temporary/0/task_202403010000_0001_m_000000/part-00000-old.parquet",
    )
    write_rows(uncommitted_path, ARTISTS, [(1, "A")])
    store = Store(spark, str(tmp_path))
    store.insert_absent(
        ARTISTS, create_local_dataframe(spark, [(1, "A"), (2, "B")], ARTISTS.schema)
    )
    assert collect_sorted_rows(store.read(ARTISTS)) == [(1, "A"), (2, "B")]


def test_store_rejects_mismatched_column_types(spark, tmp_path):
    with pytest.raises(SchemaError):
        Store(spark, str(tmp_path)).insert_absent(
            ARTISTS, create_local_dataframe(spark, [], "id_artist int, name string")
        )


def test_publish_exposes_only_complete_versions_and_preserves_existing_files(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, output_dir)
    first_version_df = versions.publish(spark.range(1), output_dir)
    with pytest.raises(RuntimeError), versions.new_version(spark, output_dir) as path:
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped half way")
    assert collect_sorted_rows(versions.read_published(spark, output_dir)) == [(0,)]
    versions.publish(spark.range(2), output_dir)
    assert collect_sorted_rows(versions.read_published(spark, output_dir)) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(first_version_df) == [(0,)]
    assert (tmp_path / "notes.txt").exists()


def test_scratch_tables_use_checkpoint_dir_and_workspace_deletes_only_its_own(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.workspace(spark, "passing") as workspace:
        assert workspace.materialize(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("*/passing-*"))
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert all(str(checkpoint_dir) in path for path in retained_df.inputFiles())
    assert retained_df.count() == 3


def test_get_size_bytes_handles_file_directory_glob_and_missing_path(spark, tmp_path):
    for name, size in {"day-1": 3, "day-2": 4, "other": 10}.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert [
        files.get_size_bytes(spark, f"{tmp_path}/{name}")
        for name in ("other", "", "day-*", "none")
    ] == [10, 17, 7, 0]


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session_without_shared_folder("yarn"))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    scratch.shared_folder(session)
    assert (
        Path(session.sparkContext.setCheckpointDir.call_args.args[0]).parent == tmp_path
    )


def test_jdbc_read_partitions_by_id_range_and_casts_to_schema(spark, monkeypatch):
    # No real database is used: the URL is fake and the JDBC reader is stubbed with canned results.
    calls = []

    def fake_jdbc(_, **options):
        calls.append(options)
        if "MIN(" in options["table"]:
            return create_local_dataframe(spark, [(5, 90)], "lowest int, highest int")
        schema = "id_release int, id_artist int, name string, year string, rating float"
        return create_local_dataframe(spark, [(5, 1, "N", "1987", 4.5)], schema)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    releases_df = read_database_table(
        spark, "jdbc:mysql://db.example/catalog", RELEASES, connections=4
    )
    assert releases_df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in RELEASES.schema
    ]
    assert collect_sorted_rows(releases_df) == [(5, 1, "N", 1987, Decimal("4.50"))]
    expected_options = {
        "table": "`release`",
        "column": "id_release",
        "lowerBound": 5,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert expected_options.items() <= calls[-1].items()

    read_database_table(spark, "jdbc:postgresql://db.example/catalog", GENRES)
    assert calls[-1]["table"] == '"genre"'
    assert "column" not in calls[-1]
