"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from cardsieve.sources.dataset import TABLE_SCHEMAS, table_path
from tests.awkward_feed import write_edge_case_dataset

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # This time zone has a DST transition in the data's date range, which must not affect results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "3g")
        # Many short queries benefit more from codegen caching than from the optimising JIT.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a dataset large enough for statistics and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def run_sql():
    """Return a function that runs DuckDB SQL against the tables in a directory."""

    def run_query(statement: str, data_dir: str):
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
            return connection.sql(statement).to_arrow_table()

    return run_query
