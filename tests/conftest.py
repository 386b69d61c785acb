"""Shared fixtures: the Spark session and the sample and edge-case input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adsift.cli import SESSION_SETTINGS
from adsift.functions import selectors
from adsift.operators import blocks
from tests import odd_rows
from tests.support import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    settings |= {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = (
        SparkSession.builder.master("local[4,2]")
        .config(map=SESSION_SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables(request):
    return InputTables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample")
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("odd tables")).add(
        **odd_rows.generate_all_tables()
    )


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_tables(tmp_path):
    return InputTables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "job output"


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic cluster-scale plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    """Shrink blocks and Arrow batches so chains span multiple blocks while tables stay broadcastable."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def parsed_bodies(spark, monkeypatch):
    """Return an accumulator that counts the page bodies sent to Python workers for scraping."""
    counter = spark.sparkContext.accumulator(0)
    map_pages = selectors.map_pages

    def map_pages_spy(bodies, reader_factory):
        counter.add(len(bodies) - bodies.null_count)
        return map_pages(bodies, reader_factory)

    monkeypatch.setattr(selectors, "map_pages", map_pages_spy)
    return counter
