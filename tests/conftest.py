import os

import pytest

from tests import made_up
from tests.support import CLUSTER_LIKE_CONF, settings
from tillroll.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        8,
        {
            # Use a zone with a large UTC offset and DST to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cluster_like(spark):
    """Simulate large-scale query plans with many partitions and no automatic broadcast joins."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
