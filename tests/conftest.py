"""Shared fixtures: one local Spark session for the suite."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession



@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shiprisk-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .appName("shiprisk-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


