"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from acctlens.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (e.g. ``sf0.01``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = build_session("acctlens-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    })
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
