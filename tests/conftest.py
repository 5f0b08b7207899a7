"""Shared fixtures.

Most tests run once per dataset named in ``TEST_DATASETS``. ``handmade`` is built by the tests; any
other name is a folder under ``TEST_DATA_DIR``.
"""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import apply_defaults
from tests.support import handmade
from tests.support.samples import Sample

DATASETS = os.environ.get("TEST_DATASETS", "handmade").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g -Xms2g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a large UTC offset with daylight saving to catch results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Build the small ``handmade`` dataset, which consists mostly of edge cases."""
    return Sample.write(tmp_path_factory.mktemp("handmade"), handmade.tables())


@pytest.fixture(scope="session")
def given():
    """Return a function that loads a dataset by name from ``TEST_DATA_DIR``."""
    return lambda name: Sample(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session", params=DATASETS)
def sample(request, odd, given):
    return odd if request.param == "handmade" else given(request.param)
