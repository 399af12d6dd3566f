import os

import pytest

from tallyhouse.runtime import build_session
from tests.helpers import FORCE_SPLIT_SETTINGS, settings, write_data_dir
from tests.odd_tables import make_edge_case_tables

# Test jobs are too short to benefit from the optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must be in UTC regardless of the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at several sizes."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def split_hot_keys(spark):
    """Force slicing, salting, tiling and multiple Arrow batches even for small tables."""
    with settings(spark, FORCE_SPLIT_SETTINGS):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    """Run a test once with the default query plans and once with hot-key splitting."""
    if request.param == "split groups":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    """Return small, skewed tables of edge-case rows, keyed by table name."""
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    """Return a data directory containing the edge-case tables from the `odd` fixture."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), odd)
