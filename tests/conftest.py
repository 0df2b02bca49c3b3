import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import settings, write_dataset
from trackflow.session import (
    BROADCAST_BYTES,
    FILE_BYTES,
    GROUP_ROWS,
    TASK_ROWS,
    build_session,
)

TINY_LIMITS = {
    GROUP_ROWS.setting: 24,
    TASK_ROWS.setting: 400,
    FILE_BYTES.setting: 200,
    BROADCAST_BYTES.setting: 0,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_dataset(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_plans(spark):
    """Lower the size limits so that small test inputs use the query plans for large groups."""
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["whole", "split"])
def any_plan(request, spark):
    """Run a test with both the default limits and the ``split_plans`` limits."""
    with settings(spark, TINY_LIMITS if request.param == "split" else {}):
        yield request.param
