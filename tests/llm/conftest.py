"""One local session for the tests of the training-data operators, and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"




@pytest.fixture()
def scratch_path() -> str:
    """A path in a fresh folder, at which nothing exists yet."""
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "new")
