"""Spark session and test data fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import messy_tables
from tests.support import as_if_large
from vaultwright.operators import skew
from vaultwright.session import build_session
from vaultwright.sources.staging import read_feed
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

# Test jobs are too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to realistic sample tables with occasional data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, messy_tables.Rows]:
    """Generate small tables in which nearly every row is an edge case."""
    return messy_tables.generate_tables(seed=1)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory, messy_rows: dict) -> str:
    return messy_tables.write_data_folder(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def messy_vault(spark: SparkSession, messy_folder: str) -> Vault:
    return Vault.from_folder(spark, messy_folder)


@pytest.fixture(scope="session")
def messy_feed(spark: SparkSession, messy_folder: str) -> DataFrame:
    return read_feed(spark, messy_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return messy_tables.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture
def bulk_plans(spark: SparkSession) -> Iterator[None]:
    """Force the query plans for large inputs with hot keys, without triggering history slicing."""
    default_threshold = skew.LONG_HISTORY
    with as_if_large(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "LONG_HISTORY", default_threshold)
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the query plans for small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("large_plans")
