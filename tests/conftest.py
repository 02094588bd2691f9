"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from paylens.session import prepare


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="paylens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("paylens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", work)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session
    session.stop()
