import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import waxledger
from tests.support.compare import (
    assert_tables_equal,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.datasets import edge_case_pages, edge_case_tables, write_rows
from waxledger.cli import main
from waxledger.plans.clustering.model import read_assignments
from waxledger.plans.reports.charts import REPORTS, run_reports
from waxledger.queries import QUERIES
from waxledger.sources import versions
from waxledger.sources.schemas import CRAWL_PAGES, FETCH_LOG, MASTER_GENRES, RELEASES


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns stdout with spaces removed."""

    def run_command(command):
        assert main(command.split()) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_harvest_report_and_cluster_end_to_end(spark, run, tmp_path, tiny_dir, odd_dir):
    store_dir, charts_dir, model_dir = (
        tmp_path / name for name in ("store", "charts", "model")
    )
    assert "|quarantine|" in run(
        f"harvest --pages {CRAWL_PAGES.path(tiny_dir)} --store {store_dir}"
    )

    assert "|master_genre_count_share|0|" in run(
        f"report --data {store_dir} --output {charts_dir}"
    )
    run(f"report all --data {store_dir} --output {charts_dir}")
    assert [
        len(list(version.glob("report=*"))) for version in sorted(charts_dir.iterdir())
    ] == [1, len(REPORTS)]

    stdout = run(
        f"cluster --data {store_dir} --model {model_dir} -k 3 --restarts 2 --features year genre"
    )
    assert "|id_release|cluster|sq_distance|" in stdout
    run(f"refresh --data {store_dir} --model {model_dir}")
    assert len(list(model_dir.iterdir())) == 2
    run(
        f"assign --pages {CRAWL_PAGES.path(odd_dir)} --data {odd_dir} --model {model_dir} --output {tmp_path / 'new'}"
    )
    assert {
        row.id_release
        for row in versions.read_published(spark, str(tmp_path / "new")).collect()
    } == {30, 31}


def test_merge_stream_compact_and_crawl_populate_stores(run, tmp_path, odd_dir):
    pages_dir = Path(
        write_rows(tmp_path / "inbox" / "pages.parquet", CRAWL_PAGES, edge_case_pages())
    ).parent
    assert "|releases|8|5|3|11|" in run(
        f"merge --pages {pages_dir} --data {odd_dir} --store {tmp_path / 'merged'}"
    )
    streamed_dir = tmp_path / "streamed"
    assert "|release|5|" in run(
        f"stream harvest --pages {pages_dir} --store {streamed_dir} --progress {tmp_path / 'progress'}"
    )
    assert "|release|5|" in run(
        f"compact --data {streamed_dir} --store {tmp_path / 'compacted'}"
    )
    start_url = "https://catalog.example/search/?q=d"
    assert "|release|31|26|1|" in run(
        f"crawl --pages {pages_dir} --store {tmp_path / 'crawled'} --start-url {start_url}"
    )


@pytest.mark.parametrize(
    ("table", "line", "printed"),
    [
        (
            CRAWL_PAGES,
            "route --pages {inbox} --store {out}",
            "|unknown|unknown_kind|2|",
        ),
        (CRAWL_PAGES, "dedupe --pages {inbox} --store {out}", "/x/release/48|0|"),
        (
            CRAWL_PAGES,
            "crawl --pages {inbox} --store {out} --queue {out}/queue",
            "|3|waiting|1|",
        ),
        (
            CRAWL_PAGES,
            "links --pages {inbox} --table {out} --base-url http://b.test",
            "|http://b.test/x/master/1|",
        ),
        (CRAWL_PAGES, "links --pages {inbox} --table {out}", "/x/release/404|3|"),
        (FETCH_LOG, "requests --input {inbox} --store {out}", "|2|0|1|0|0|0|8|"),
        (
            MASTER_GENRES,
            "genres --input {inbox} --data {data} --store {out} --output {out}/report",
            "|two_genres|1|",
        ),
    ],
)
def test_stream_commands_process_input_directory(
    run, tmp_path, odd_dir, table, line, printed
):
    input_dir = Path(
        write_rows(
            tmp_path / "inbox" / "rows.parquet", table, edge_case_tables()[table.name]
        )
    ).parent
    options = line.format(inbox=input_dir, data=odd_dir, out=tmp_path / "out")
    assert printed in run(
        f"stream {options} --progress {tmp_path / 'progress'} --show 100"
    )


def test_stream_assign_matches_saved_model_assignments(spark, run, tmp_path, odd_dir):
    model_dir = tmp_path / "model"
    table_dir = tmp_path / "assigned"
    input_dir = Path(
        write_rows(
            tmp_path / "inbox" / "rows.parquet",
            RELEASES,
            edge_case_tables()["releases"],
        )
    ).parent
    run(f"cluster --data {odd_dir} --model {model_dir} -k 3 --features year rating")
    run(
        f"stream assign --input {input_dir} --model {model_dir} --table {table_dir} --progress {tmp_path / 'progress'}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(table_dir))
    ) == collect_sorted_rows(read_assignments(spark, str(model_dir)))


def test_report_fold_case_groups_genres_case_insensitively(run, tmp_path, odd_dir):
    command = f"report top_master_genres --data {odd_dir} --output {tmp_path}"
    assert run(command).lower().count("|pulse|") == 2
    assert run(f"{command} --fold-case").lower().count("|pulse|") == 1


def test_select_applies_css_selectors_to_raw_pages(run, tmp_path, odd_dir):
    stdout = run(
        f"select --pages {CRAWL_PAGES.path(odd_dir)} --output {tmp_path} li>.role li>.role"
    )
    assert "|11|li>.role|0|NULL|No|" in stdout


def test_sweep_prints_cost_for_each_k(run, odd_dir):
    assert "|5|0.0|1|" in run(f"sweep --data {odd_dir} -k 1 5 --features year")


def test_query_and_queue_commands_publish_results(spark, run, tmp_path, odd_dir):
    for command, query_name in {
        "query fetch_triage": "fetch_triage",
        "queue": "crawl_resume_queue",
    }.items():
        run(f"{command} --data {odd_dir} --output {tmp_path}")
        assert_tables_equal(
            versions.read_published(spark, str(tmp_path)),
            run_reference_sql(odd_dir, query_name),
        )


def test_list_prints_every_query_with_description(run):
    assert [
        line.split(":")[0] for line in run("list").splitlines() if line.endswith(".")
    ] == list(QUERIES)


def test_every_query_is_documented():
    text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(QUERIES)


@pytest.mark.parametrize(
    "line",
    [
        "report nonsense --data d --output o",
        "query nonsense --data d",
        "cluster --data d --model m -k 0",
        "cluster --data d --model m --features",
        "harvest --pages p",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


@pytest.mark.parametrize("names", [["nonsense"], []])
def test_run_reports_rejects_unknown_or_missing_report_names(
    spark, tmp_path, odd_dir, names
):
    with pytest.raises(ValueError, match="choose from masters_per_decade"):
        run_reports(spark, odd_dir, str(tmp_path), names)


def test_missing_input_reports_error_without_creating_store(spark, tmp_path, capsys):
    assert (
        main(
            [
                "harvest",
                "--pages",
                str(tmp_path / "none"),
                "--store",
                str(tmp_path / "store"),
            ]
        )
        == 1
    )
    assert "Path does not exist" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


def test_tasks_run_without_package_on_executor_pythonpath(tmp_path, odd_dir):
    script = f"""
import sys
sys.path.insert(0, {str(Path(waxledger.__file__).parent.parent)!r})
from waxledger.queries import QUERIES
from waxledger.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {str(tmp_path)!r}}})
for name in ("assign_harvested_releases", "cluster_silhouettes", "stream_link_discovery"):
    assert QUERIES[name](spark, {odd_dir!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
