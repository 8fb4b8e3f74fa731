import os

import pytest
from pyspark.sql import SparkSession

from market import small_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.tickerlake.asOf", "2026-12-31")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 snapshots (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tables(spark):
    return small_tables(spark)
