"""Shared fixtures for the Spark session and the sample data lakes."""

import os
from pathlib import Path

import pytest

from filingferry import build_session
from filingferry.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_SLICE_SETTING
from filingferry.session import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [repo_root, os.environ.get("PYTHONPATH", "")]
    )
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: skewed keys, many blocks and shuffle joins."""
    with settings(
        spark,
        {
            ROWS_PER_SLICE_SETTING: "3",
            BROADCAST_BYTES_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        yield
