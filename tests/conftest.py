"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1; it has
no default.
"""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from loanroll.schemas import INPUTS
from loanroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        "loanroll-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    """Small tables with nulls, repeated rows and repeated keys, where present."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def make(spark, name: str, rows: list[dict]):
    """A DataFrame of input ``name`` from dicts; absent fields are null."""
    schema = INPUTS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema
    )


def day(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)
