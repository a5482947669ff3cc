"""Shared fixtures for the Spark session and test datasets."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmeter.session import build_session
from playmeter.sources.lake import Lake, Table
from tests.awkward import build_edge_case_tables
from tests.support import Stopped, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            # Without its native library, Hadoop spawns a process per checksum file and per checkpoint file rename.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    """Return dataset paths by name: a realistic sample, nulls and duplicates, edge cases, and empty tables."""
    dataset_paths = {"sample": data_root / "sf0.01", "dirty": data_root / "odd"}
    edge_case_tables = build_edge_case_tables()
    for name, tables in (
        ("awkward", edge_case_tables),
        ("empty", {table: [] for table in edge_case_tables}),
    ):
        dataset_paths[name] = tmp_path_factory.mktemp(name)
        write_tables(dataset_paths[name], tables)
    return dataset_paths


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest, folders: dict[str, Path]) -> Path:
    """Parametrize a test over the sample and edge-case datasets."""
    return folders[request.param]


@pytest.fixture
def lake_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Return a factory that builds an isolated lake from lists of rows keyed by table name."""

    def build_lake(**tables: list[dict]) -> Lake:
        lake_dir = tmp_path_factory.mktemp("lake")
        write_tables(lake_dir, tables)
        return Lake(spark, str(lake_dir))

    return build_lake


@pytest.fixture
def sample_lake(spark: SparkSession, data_root: Path, tmp_path: Path) -> Lake:
    """Return a writable branch of the smallest sample dataset."""
    return Lake(spark, str(data_root / "sf0.001")).branch(str(tmp_path / "branch"))


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a helper that fails one write to a given table between writing its files and publishing them."""

    def inject_failure(table_name: str, skip: int = 0) -> None:
        original_publish = Table._publish
        attempts = itertools.count()

        def failing_publish(table: Table, *args) -> None:
            if table.spec.name == table_name and next(attempts) == skip:
                raise Stopped(table_name)
            original_publish(table, *args)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
