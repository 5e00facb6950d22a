"""Shared fixtures for the Spark session and the two test data directories."""

from contextlib import chdir

import pytest

from gleaner.session import build_session
from tests.odd_rows import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temporary directory so that, as on a cluster, tasks can't import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("tests", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of small, handwritten edge-case tables."""
    tables_dir = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["generated", "odd"])
def tables(request, odd_tables):
    """Parametrize a test over the generated tables and the edge-case tables."""
    return odd_tables if request.param == "odd" else data_dir("sf0.01")
