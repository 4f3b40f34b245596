"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import samples
from tillwatch.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep small inputs split across multiple partitions, as large inputs would be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Reduce per-query setup overhead, which dominates when running thousands of tiny queries.
        "spark.broadcast.blockSize": "256k",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to source table directories: two sample sizes and three generated sets."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_datasets = {
        "odd": samples.edge_case_tables(),
        "flat": samples.degenerate_tables(),
        "empty": samples.simple_registry(),
    }
    return {"small": str(data_dir / "sf0.001"), "medium": str(data_dir / "sf0.01")} | {
        name: samples.write_source_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in generated_datasets.items()
    }


@pytest.fixture
def new_store(spark, tmp_path_factory):
    """Return a factory that builds a store from the rows given for each table."""
    return lambda **tables: samples.make_store(
        spark, tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def no_pause_between_attempts(monkeypatch):
    monkeypatch.setattr("tillwatch.control.FIRST_PAUSE_SECONDS", 0)
