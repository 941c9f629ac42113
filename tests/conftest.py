"""Shared fixtures: one local Spark session and the folder of test tables.

The tables' folder comes from the TEST_DATA_DIR environment variable (the folder holding
sf0.001, sf0.01 and sf0.1); tests that need it fail when it is unset.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = str(Path(__file__).resolve().parents[1])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import the library from the repository folder.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)
    if REPO not in sys.path:
        sys.path.insert(0, REPO)
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flowsni-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys, kept beside
    the scale folders; tests using it are skipped when it is absent."""
    path = data_root / "odd"
    if not path.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(path)
