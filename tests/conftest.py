from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.datasets import edge_case_tables, write_tables
from tests.support.mishaps import simulate_executor_loss
from waxledger.operators import dedupe, sizing, skew, vocabulary
from waxledger.operators.kmeans import points
from waxledger.plans.crawl import frontier
from waxledger.session import build_session
from waxledger.sources import scratch, store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs use the query plans intended for large inputs."""
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(sizing, "SPREAD_BYTES_PER_CORE", -1)
    monkeypatch.setattr(dedupe, "SMALL_OFFER_BYTES", -1)
    monkeypatch.setattr(store, "FEW_FILES_BYTES", -1)
    monkeypatch.setattr(points, "FEW_PARTIAL_VALUES", -1)
    monkeypatch.setattr(frontier, "SMALL_FRONTIER_BYTES", -1)
    monkeypatch.setattr(vocabulary, "MOST_BROADCAST_TERMS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def loss_after_every_step(spark, monkeypatch):
    original_write = scratch._write_and_read

    def write_with_executor_loss(df, path):
        materialized_df = original_write(df, path)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_read", write_with_executor_loss)
