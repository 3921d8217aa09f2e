"""Pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import duckdb
import pytest

from crosstown import scratch
from crosstown.operators import ordering
from crosstown.session import build_session

# Comma-separated subdirectories of TEST_DATA_DIR to test against, such as "sf0.001,sf0.1".
TABLE_SETS = os.environ.get("TEST_TABLES", "sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests lose shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("crosstown-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: disable broadcasts and partition coalescing, and split keys."""
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(ordering, "MIN_BLOCK_BYTES", 1)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
