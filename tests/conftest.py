"""Shared fixtures: one local Spark session and the ledger folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyworks.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def ledger(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="tallyworks-tests")
    session.sparkContext.setLogLevel("ERROR")
    # Lineage cuts need a checkpoint folder; use the configured one, else a fresh one for the run.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="tallyworks-out-")
