"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from shelfwise.session import build_session
from tests import awkward_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """The sample shop dataset, with 1,500 labelled products."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=2)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small synthetic dataset with nulls, ties, duplicates and malformed pages."""
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset whose tables are all empty."""
    return awkward_shop.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["shop_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over all datasets, including the empty one."""
    return request.getfixturevalue(request.param)
