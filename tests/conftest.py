"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from nextbrand.operators import sequences as sq
from nextbrand.operators import split as sp
from nextbrand.plans import modeling
from tests.planted import CONFIG, planted_shop


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("nextbrand-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nextbrand-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(prefix="nextbrand-test-")


@pytest.fixture(scope="session")
def planted(spark):
    """The tables of the planted shop."""
    return planted_shop(spark)


@pytest.fixture(scope="session")
def run(planted, tmp_path_factory):
    """(training run, labelled rows, folder) of a model of the planted shop."""
    labelled = sp.three_way_split(sq.training_table(planted, CONFIG), config=CONFIG).cache()
    root = str(tmp_path_factory.mktemp("run"))
    return modeling.train_and_save(labelled, root, CONFIG), labelled, root
