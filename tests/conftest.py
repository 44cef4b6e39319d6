from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stakewatch.operators.shards import MIN_SHARD_ROWS_SETTING
from stakewatch.session import build_session, session_settings
from stakewatch.sources import scratch
from stakewatch.sources.tables import InputTables
from tests.builders import write_dirty_copy, write_sample_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour UTC offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_shards(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum shard size so that keys are sharded even on small inputs."""
    with session_settings(spark, {MIN_SHARD_ROWS_SETTING: "2"}):
        yield


@pytest.fixture
def staging_folder(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect this test's staged tables to an isolated directory."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "staged"))
    return tmp_path / "staged"


@pytest.fixture(scope="session")
def awkward_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a copy of the sf0.01 dataset with extra nulls, duplicate rows and conflicting versions."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_dirty_copy(Path(data_root, "sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def exchange(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> InputTables:
    return write_sample_tables(spark, tmp_path_factory.mktemp("exchange"))
