"""Shared Spark session and data set fixtures."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from templatelens.session import build_session
from templatelens.sources.store import Store
from tests.builders import write_tables
from tests.comparing import DataSet
from tests.messy_templates import generate_messy_templates
from tests.messy_warehouses import generate_messy_warehouses


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="messy-1,sf0.01",
        help="comma-separated folders under TEST_DATA_DIR, or messy-<seed> for generated data",
    )
    parser.addoption(
        "--thorough", action="store_true", help="run everything; see the markers"
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data-sets").split(",")
        is_costly = metafunc.definition.get_closest_marker("costly")
        if is_costly and not metafunc.config.getoption("--thorough"):
            names = names[:1]
        metafunc.parametrize("data", names, indirect=True, scope="session")


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        deselected = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch dependencies on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample():
    """Return the medium-sized sample data set."""
    return DataSet(get_sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Load or generate each data set listed in ``--data-sets``."""
    kind, _, seed = request.param.partition("-")
    if kind != "messy":
        return DataSet(get_sample_folder(request.param))
    folder = tmp_path_factory.mktemp(request.param)
    write_tables(
        folder,
        **generate_messy_templates(int(seed)),
        **generate_messy_warehouses(int(seed)),
    )
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 500),
        datetime(1969, 1, 1, 0, 0, 0, 499),
    ] * 2
    pq.write_table(
        pa.table({"o_orderdate": [date(2024, 3, 10), None]}), folder / "orders.parquet"
    )
    pq.write_table(pa.table({"l_shipdate": timestamps}), folder / "lineitem.parquet")
    pq.write_table(pa.table({"ts": timestamps}).slice(0, 0), folder / "events.parquet")
    return DataSet(folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "output")
