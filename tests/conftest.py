"""Shared fixtures for Spark sessions and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from termloom import build_session
from termloom.operators.skew import ROWS_PER_TASK
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with the hot key threshold lowered to 12 rows."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes rows as tables in a new folder. Omitted tables are empty."""

    def write(**rows) -> str:
        return write_tables(tmp_path_factory.mktemp("tables"), **rows)

    return write


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written with ``DataFrameWriter.parquet`` during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return written_dfs
