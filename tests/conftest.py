import os
from pathlib import Path

import pytest

from chartlake.session import build_session
from chartlake.sources.warehouse import Warehouse
from tests import awkward
from tests.support import LARGE_SCALE_SETTINGS, Snapshot, settings


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        action="append",
        help="data for the snapshot tests: a folder in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "snapshot" in metafunc.fixturenames:
        names = metafunc.config.getoption("--snapshot", None) or ["sf0.01", "awkward"]
        metafunc.parametrize("snapshot", names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def open_snapshot(spark, tmp_path_factory):
    table_factories = {"awkward": awkward.tables, "empty": dict}
    cache = {}

    def get_snapshot(name):
        if name not in cache and name in table_factories:
            cache[name] = Snapshot.of(
                spark, tmp_path_factory.mktemp(name), **table_factories[name]()
            )
        elif name not in cache:
            cache[name] = Snapshot(spark, Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return get_snapshot


@pytest.fixture
def snapshot(request, spark, open_snapshot):
    """Yield a shared or synthetic snapshot. "awkward" also exercises the large-scale code paths."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "awkward" else {}):
        yield open_snapshot(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
