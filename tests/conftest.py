"""Shared fixtures: one local Spark session and the folder of sample tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1 table
sets; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ.setdefault("PYTHONPATH", ROOT)
if ROOT not in os.environ["PYTHONPATH"].split(os.pathsep):
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ["PYTHONPATH"]


def data_dir() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return base


@pytest.fixture(scope="session")
def spark():
    from glowcart.session import local_session

    scratch = tempfile.mkdtemp(prefix="glowcart-tests-")
    session = local_session("glowcart-tests", cores=4, partitions=4,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="glowcart-run-")
